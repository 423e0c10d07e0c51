"""File system clients built from a session's Hadoop settings.

Python workers cannot read the JVM's configuration, so storage endpoints and credentials are
captured from the session and sent to the executors with each task.
"""

from __future__ import annotations

import re
import weakref
from contextvars import ContextVar
from functools import lru_cache
from urllib.parse import quote, unquote

from py4j.java_gateway import JavaObject
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

Settings = frozenset[tuple[str, str]]

URI = re.compile(r"([a-zA-Z][a-zA-Z0-9+.-]*):(?=/)(?://([^/]*))?(.*)", re.DOTALL)

# Maps Hadoop option names (after "fs.s3a." or "fs.s3a.bucket.<name>.") to their Arrow equivalents.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_S3_USES_TLS = "connection.ssl.enabled"
_RELEVANT = (
    r"^(fs\.defaultFS|fs\.viewfs\.mounttable\..*|dfs\..*|hadoop\.security\.authentication"
    rf"|fs\.s3a\.(bucket\..+\.)?({'|'.join([*_S3_OPTIONS, _S3_USES_TLS])})"
    r"|fs\.azure\.account\.key\..*)$"
)

_settings_by_session: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()
active_settings: ContextVar[Settings] = ContextVar(
    "file system settings", default=frozenset()
)


def get_session_settings(spark: SparkSession) -> Settings:
    """Return the cluster's file system settings with session overrides, cached on first use."""
    if spark not in _settings_by_session:
        cluster_conf = spark.sparkContext._jsc.hadoopConfiguration().getValByRegex(
            _RELEVANT
        )
        overrides = {
            key: value
            for key, value in spark.conf.getAll.items()
            if re.match(_RELEVANT, key)
        }
        _settings_by_session[spark] = frozenset(
            (dict(cluster_conf) | overrides).items()
        )
    return _settings_by_session[spark]


def cluster_root(spark: SparkSession) -> str:
    """Return the URI of the cluster's default file system, ignoring session overrides."""
    return spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")


def resolve_hadoop_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``. Neither is usable in tasks."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def as_uri(path: str) -> str:
    """Convert a qualified path to a percent-encoded URI with a scheme, as used in settings."""
    return quote(path if URI.fullmatch(path) else f"file://{path}", safe="/:@")


def resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system for ``path`` and the path within it.

    The client is configured from :data:`active_settings`.
    """
    uri = URI.fullmatch(path)
    scheme, authority, uri_path = uri.groups("") if uri else ("file", "", path)
    if scheme == "viewfs":
        return resolve_filesystem(_resolve_mount(authority or "default", uri_path))
    filesystem, base_path = _connect(scheme, authority, active_settings.get())
    return filesystem, base_path + uri_path or "/"


def _resolve_mount(table: str, path: str) -> str:
    """Resolve ``path`` through the ViewFS mount table ``table``."""
    for mount_point, target in _links(table, active_settings.get()):
        if f"{path}/".startswith(f"{mount_point}/"):
            return target + path.removeprefix(mount_point)
    raise FileNotFoundError(f"The mount table {table} has no link for {path or '/'}")


@lru_cache
def _links(table: str, settings: Settings) -> list[tuple[str, str]]:
    link_pattern = re.compile(
        rf"fs\.viewfs\.mounttable\.{re.escape(table)}\.link(?:\.(/.*)|Fallback)"
    )
    links = [
        ((match[1] or "").rstrip("/"), unquote(target).removesuffix("/"))
        for name, target in settings
        if (match := link_pattern.fullmatch(name))
    ]
    return sorted(links, reverse=True)


@lru_cache
def _connect(
    scheme: str, authority: str, settings: Settings
) -> tuple[arrow_fs.FileSystem, str]:
    conf = {name: value for name, value in settings if value}
    if scheme == "hdfs":
        address = f"hdfs://{authority}" if authority else "default"
        return arrow_fs.HadoopFileSystem(address, 0, extra_conf=conf), ""
    if scheme in ("s3", "s3a", "s3n"):
        return arrow_fs.S3FileSystem(**_s3_options(authority, conf)), authority
    container, _, host = authority.partition("@")
    if account_key := conf.get(f"fs.azure.account.key.{host}"):
        return (
            arrow_fs.AzureFileSystem(host.partition(".")[0], account_key=account_key),
            container,
        )
    filesystem, base_path = arrow_fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, base_path.rstrip("/")


def _s3_options(bucket: str, conf: dict[str, str]) -> dict[str, str]:
    def get_setting(name: str) -> str | None:
        return conf.get(f"fs.s3a.bucket.{bucket}.{name}", conf.get(f"fs.s3a.{name}"))

    options = {
        option: get_setting(name)
        for name, option in _S3_OPTIONS.items()
        if get_setting(name)
    }
    if not options.keys() & {"region", "endpoint_override"}:
        options["region"] = arrow_fs.resolve_s3_region(bucket)
    return options | {
        "scheme": "http" if get_setting(_S3_USES_TLS) == "false" else "https"
    }

"""Basic file system operations that can be used inside Spark tasks.

Paths are plain strings without percent-encoding: either a URI such as ``hdfs://host:8020/data`` or
``s3a://bucket/data``, or an absolute local path. Operations use the Hadoop configuration of the
session that last qualified a path on this thread, or of the session that launched this task.
"""

from __future__ import annotations

import errno
import io
import logging
import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager, suppress
from typing import BinaryIO, NamedTuple

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from kvflow.sources import connections
from kvflow.sources.connections import URI, resolve_filesystem

log = logging.getLogger(__name__)

FILE = "file"
DIRECTORY = "directory"
SUCCESS_MARKER = "_SUCCESS"
HIDDEN_PREFIXES = ("_", ".")
CHUNK_BYTES = 1 << 20

_STORES_WITHOUT_FOLDER_RENAME = ("s3", "gcs")


class Entry(NamedTuple):
    """A file or directory; ``modified`` is in milliseconds since the Unix epoch."""

    path: str
    kind: str
    size: int
    modified: int | None


def default_root(spark: SparkSession) -> str:
    """Return the URI of the session's default file system, or "" for the local file system."""
    settings = connections.get_session_settings(spark)
    connections.active_settings.set(settings)
    root = dict(settings)["fs.defaultFS"]
    return "" if root.startswith("file:") else root.rstrip("/")


def qualify(spark: SparkSession, path: str | os.PathLike) -> str:
    """Fully qualify ``path`` so that every task resolves it to the same location as Spark would."""
    path = os.fspath(path)
    if not path:
        raise ValueError("A path must not be empty")
    root = default_root(spark)
    if uri := URI.fullmatch(path):
        is_default_fs = not uri[2] and (root or "file:").startswith(f"{uri[1]}:")
        return root + uri[3] if is_default_fs else path
    return root + posixpath.join(home_directory(spark, root), path)


def home_directory(spark: SparkSession, root: str) -> str:
    """Return the base for relative paths: the user's home, or the working directory if local."""
    return f"/user/{spark.sparkContext.sparkUser()}" if root else os.getcwd()


def below(root: str, path: str) -> str:
    """Append a ``path`` read from a table to ``root``, rejecting path traversal out of ``root``."""
    if not path or not path.startswith("/") or ".." in path.split("/"):
        raise ValueError(f"{path!r} is not a path below {root}")
    return root + path.rstrip("/")


def _to_entry(path: str, info: arrow_fs.FileInfo) -> Entry:
    modified = None if info.mtime_ns is None else info.mtime_ns // 1_000_000
    if info.type == arrow_fs.FileType.Directory:
        return Entry(path, DIRECTORY, 0, modified)
    return Entry(path, FILE, info.size or 0, modified)


def status(path: str) -> Entry | None:
    """Return the entry at ``path``, or None if it does not exist or the name is invalid."""
    if "\0" in path:
        return None
    filesystem, fs_path = resolve_filesystem(path)
    try:
        info = filesystem.get_file_info(fs_path)
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG:
            return None
        raise
    return None if info.type == arrow_fs.FileType.NotFound else _to_entry(path, info)


def is_directory(path: str) -> bool:
    entry = status(path)
    return entry is not None and entry.kind == DIRECTORY


def is_complete(folder: str) -> bool:
    return status(f"{folder}/{SUCCESS_MARKER}") is not None


def children(folder: str) -> list[Entry]:
    """List ``folder`` non-recursively. Return an empty list if it is missing or is a file."""
    if not is_directory(folder):
        return []
    filesystem, fs_path = resolve_filesystem(folder)
    infos = filesystem.get_file_info(
        arrow_fs.FileSelector(fs_path, allow_not_found=True)
    )
    return [_to_entry(f"{folder.rstrip('/')}/{info.base_name}", info) for info in infos]


def require_absent(path: str) -> None:
    if status(path) is not None:
        raise FileExistsError(f"Refusing to overwrite {path}")


def make_folder(path: str) -> None:
    filesystem, fs_path = resolve_filesystem(path)
    filesystem.create_dir(fs_path, recursive=True)


def open_input(path: str) -> BinaryIO:
    filesystem, fs_path = resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), CHUNK_BYTES)


def open_output(path: str) -> BinaryIO:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_output_stream(fs_path, compression=None)


def read_bytes(path: str) -> bytes:
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as stream:
        return stream.read()


def write_bytes(path: str, content: bytes) -> None:
    with open_output(path) as stream:
        stream.write(content)


def read_range(path: str, start: int, stop: int) -> Iterator[bytes]:
    """Yield the byte range ``[start, stop)`` in chunks, stopping early at the end of the file."""
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as stream:
        stop = min(stop, stream.size())
        for offset in range(start, stop, CHUNK_BYTES):
            yield stream.read_at(min(CHUNK_BYTES, stop - offset), offset)


def writes_in_place(path: str) -> bool:
    """Return whether ``path`` supports random-access writes, letting tasks share one output file.

    HDFS and object stores only support sequential writes.
    """
    return store_type(path) == "local"


def write_at(
    path: str, offset: int, chunks: Iterable[bytes], ends_file: bool = False
) -> None:
    """Write ``chunks`` in place at ``offset``, truncating the file after them if ``ends_file``."""
    if not writes_in_place(path):
        raise OSError(f"The store of {path} cannot change a part of a file")
    with open(
        os.open(resolve_filesystem(path)[1], os.O_WRONLY | os.O_CREAT, 0o666), "wb"
    ) as stream:
        stream.seek(offset)
        stream.writelines(chunks)
        if ends_file:
            stream.truncate()


def move(source: str, target: str, make_parents: bool = True) -> None:
    """Rename ``source`` within one file system, failing if ``target`` already exists."""
    require_absent(target)
    if make_parents:
        make_folder(posixpath.dirname(target))
    filesystem, fs_path = resolve_filesystem(source)
    filesystem.move(fs_path, resolve_filesystem(target)[1])


def has_same_content(first: str, second: str) -> bool:
    """Return whether ``first`` is a file with the same bytes as the file ``second``."""
    entry = status(first)
    if entry is None or entry.kind != FILE:
        return False
    with open_input(first) as first_stream, open_input(second) as second_stream:
        while chunk := first_stream.read(CHUNK_BYTES):
            if chunk != second_stream.read(CHUNK_BYTES):
                return False
        return not second_stream.read(1)


def commit_file(attempt: str, target: str) -> None:
    """Idempotent :func:`move` for tasks: accept an identical ``target`` from another attempt."""
    try:
        move(attempt, target)
    except FileExistsError:
        if not has_same_content(attempt, target):
            raise


def store_type(path: str) -> str:
    """Return the file system type of ``path``: "local", "hdfs", "s3", "gcs" or "abfs"."""
    return resolve_filesystem(path)[0].type_name


def supports_atomic_rename(path: str) -> bool:
    """Return whether renames at ``path`` are atomic. Object stores can only copy and delete."""
    return store_type(path) not in _STORES_WITHOUT_FOLDER_RENAME


def set_local_modified(path: str, milliseconds: int) -> None:
    os.utime(resolve_filesystem(path)[1], ns=(milliseconds * 1_000_000,) * 2)


class StagingDirectory:
    """A new hidden directory next to ``target``, from which finished files are renamed into place.

    It is deleted on close. If the process is killed it is left behind, but readers ignore it.
    """

    def __init__(self, target: str):
        parent = posixpath.dirname(target.rstrip("/"))
        self.path = posixpath.join(parent, f".scratch-{uuid.uuid4().hex}")
        make_folder(self.path)

    def close(self) -> None:
        filesystem, fs_path = resolve_filesystem(self.path)
        # Tasks of a failed job may still be writing here; cleanup must not mask the job's error.
        with suppress(OSError):
            filesystem.delete_dir(fs_path)


@contextmanager
def scratch_beside(target: str) -> Iterator[str]:
    with closing(StagingDirectory(target)) as staging_dir:
        yield staging_dir.path


@contextmanager
def new_folder(target: str, marker: bool = True) -> Iterator[str]:
    """Yield an output directory that is committed as ``target`` with a ``_SUCCESS`` marker on exit.

    Object stores cannot rename directories, so there the output is written directly to ``target``
    and only the marker indicates that it is complete.
    """
    target = target.rstrip("/")
    require_absent(target)
    in_place = not supports_atomic_rename(target)
    with scratch_beside(target) as staging_dir:
        output_dir = target if in_place else f"{staging_dir}/draft"
        make_folder(output_dir)
        yield output_dir
        if marker and not is_complete(output_dir):
            write_bytes(f"{output_dir}/{SUCCESS_MARKER}", b"")
        if not in_place:
            move(output_dir, target)
    log.info("Wrote %s", target)

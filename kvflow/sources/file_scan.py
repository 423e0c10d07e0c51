"""Read exactly the listed files with Spark's built-in file sources, adding a source path column."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kvflow.functions.types import quoted
from kvflow.operators.copying import copy_entries
from kvflow.session import work_path
from kvflow.sources import globs
from kvflow.sources.filesystem import FILE
from kvflow.sources.inputs import Listing, Paths, has_suffix, list_inputs

SOURCE_PATH = "_source_path"

# Spark skips hidden and partially copied files. It also parses a path segment with a colon as a URI
# if it is the file name, or if the path contains a wildcard character and has to be traversed.
_UNREACHABLE = (
    r"/[_.][^/]*\z|\._COPYING_\z|:[^/]*\z|(?s)\A(?=.*[*?\[\]{}\\]).*(?<![:/])/[^/:]*:"
)


@dataclass(frozen=True)
class FileScan:
    """A scan of the files in ``listing``, or of the partitioned ``tables`` if any are given.

    A file that Spark cannot read directly is read from a copy under ``mirror``, where every path
    segment is URL-encoded and prefixed with "v".
    """

    listing: Listing
    mirror: str
    tables: Sequence[str] = ()

    def narrowed_to(self, suffixes: Sequence[str]) -> FileScan:
        """Return a scan of only the files that end in one of the ``suffixes``, ignoring case."""
        files_df = self.listing.files.where(has_suffix(suffixes))
        return replace(self, listing=self.listing._replace(files=files_df))

    def with_folder_columns(self) -> Listing:
        """Return the listing with any partition columns of ``tables`` in a ``folders`` struct."""
        if not self.tables:
            return self.listing
        files_df = self.load("binaryFile", None, {}).drop(
            "path", "modificationTime", "content"
        )
        partition_struct = F.struct(
            *map(quoted, files_df.drop(SOURCE_PATH, "length").columns)
        )
        files_df = files_df.select(SOURCE_PATH, "length", partition_struct).toDF(
            "path", "size", "folders"
        )
        return (
            self.listing._replace(files=files_df)
            if files_df.schema[-1].dataType
            else self.listing
        )

    @cached_property
    def _names(self) -> list[str]:
        """The glob-escaped paths to load, after copying unreachable files to ``mirror``.

        Collecting them is acceptable because Spark's file index holds them on the driver anyway.
        """
        files_df, mirror = self.listing.files, self.mirror
        encoded = F.replace(F.url_encode("path"), F.lit("%2F"), F.lit("/v"))
        mirror_path = F.when(
            F.col("path").rlike(_UNREACHABLE), F.concat(F.lit(f"{mirror}/v"), encoded)
        )
        paths = sorted(
            path
            for (path,) in files_df.select(F.coalesce(mirror_path, "path")).collect()
        )
        if any(path.startswith(mirror) for path in paths):
            manifest_df = files_df.where(mirror_path.isNotNull()).select(
                "path", mirror_path, F.lit(FILE), "size"
            )
            copy_entries(
                manifest_df.toDF("source", "target", "kind", "size"), near=mirror
            )
        return list(map(globs.escape, paths))

    def load(self, source: str, schema: StructType | None, options: dict) -> DataFrame:
        """Read the files with the Spark data source ``source``, adding ``SOURCE_PATH``."""
        reader = self.listing.files.sparkSession.read
        df = reader.load(list(self.tables) or self._names, source, schema, **options)
        uri = df.metadataColumn("_metadata")["file_path"]
        path = _uri_to_path(uri)
        mirror_marker = f"{posixpath.basename(self.mirror)}/v"
        encoded = F.replace(
            F.substring_index(path, mirror_marker, -1), F.lit("/v"), F.lit("%2F")
        )
        original_path = F.when(
            uri.contains(mirror_marker), F.url_decode(encoded)
        ).otherwise(path)
        return df.withColumn(SOURCE_PATH, original_path)


def _uri_to_path(uri: Column) -> Column:
    """Convert a URI to a path. This runs for every row, so only URIs with escapes are decoded."""
    local_path = F.concat(
        F.lit("/"), F.ltrim(F.substr(uri, F.lit(len("file:") + 1)), F.lit("/"))
    )
    path = F.when(uri.startswith("file:"), local_path).otherwise(uri)
    # Preserve literal plus signs, which form decoding would turn into spaces.
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(path)


def scan_files(spark: SparkSession, paths: Paths, **reach) -> FileScan:
    """List ``paths`` once, passing ``reach`` to :func:`~kvflow.sources.inputs.list_inputs`."""
    return FileScan(list_inputs(spark, paths, **reach), work_path(spark, "reachable"))

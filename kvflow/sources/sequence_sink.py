"""Atomic writer for directories of key/value files (typed-bytes SequenceFiles)."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.formats.cells import CELL_TYPE
from kvflow.formats.codecs import CHECKSUMMED_CODECS
from kvflow.formats.sequence_format import COMPRESSIONS, Writer
from kvflow.formats.typed_bytes import encode_string
from kvflow.formats.typed_columns import check_column, encode_column
from kvflow.functions.types import as_pairs, normalize_types, pair_schema, quoted
from kvflow.session import map_batches
from kvflow.sources import connections, filesystem
from kvflow.sources.file_lists import FileList
from kvflow.sources.filesystem import HIDDEN_PREFIXES, SUCCESS_MARKER
from kvflow.sources.inputs import InputSplits

PART_NAME = "part-r-%05d"

_NOTES_FILE = "_logs/notes.json"
_PARALLEL_RENAMES = 32


class CommittedOutput(NamedTuple):
    """A committed output directory and its data file sizes, keyed by relative path."""

    path: str
    sizes: dict[str, int]

    def shares(self, spark: SparkSession) -> InputSplits:
        sizes = {
            posixpath.join(self.path, name): size for name, size in self.sizes.items()
        }
        return InputSplits(spark, FileList.of(spark, sizes))


@dataclass(frozen=True)
class FileLayout:
    """Encoding and compression options for output files; see :func:`write_pairs`."""

    compression: str = "block"
    codec: str = "zlib"
    null_text: str | None = None
    raw: bool = False

    def __post_init__(self):
        if self.compression not in COMPRESSIONS or self.codec not in CHECKSUMMED_CODECS:
            raise ValueError(
                f"Unknown compression {self.compression!r} or codec {self.codec!r}"
            )

    def cells(self, column: pa.Array) -> pa.Array:
        """Encode a key or value column as typed bytes, or validate it if already encoded."""
        encoded_null = None if self.null_text is None else encode_string(self.null_text)
        if not self.raw:
            return encode_column(column, encoded_null)
        encoded = column.cast(CELL_TYPE).fill_null(encoded_null or b"")
        check_column(encoded)
        return encoded

    def write_attempt(
        self,
        batches: Iterator[pa.RecordBatch],
        attempts_dir: str,
        divided: bool = False,
    ) -> dict[str, str]:
        """Write a task's records to ``attempts_dir``, one uniquely named file per output folder."""
        attempt_paths: dict[str, str] = {}
        writers: dict[str, Writer] = {}
        with ExitStack() as stack:

            def get_writer(folder: str) -> Writer:
                if folder not in writers:
                    attempt_paths[folder] = f"{attempts_dir}/{uuid.uuid4().hex}"
                    stream = stack.enter_context(
                        filesystem.open_output(attempt_paths[folder])
                    )
                    writers[folder] = Writer(stream, self.compression, self.codec)
                return writers[folder]

            if not divided:
                get_writer("")
            for batch in batches:
                if divided:
                    # Encode the whole batch before splitting it, since per-call overhead dominates.
                    columns = [self.cells(batch[0]), self.cells(batch[1]), batch[2]]
                    for folder, records in _split_by_folder(
                        pa.record_batch(columns, batch.schema.names)
                    ):
                        get_writer(folder).write(records[0], records[1])
                else:
                    get_writer("").write(self.cells(batch[0]), self.cells(batch[1]))
        return attempt_paths


def write_pairs(
    pairs: DataFrame,
    path: str,
    *,
    compression: str = "block",
    codec: str = "zlib",
    null_text: str | None = None,
    raw: bool = False,
    folder_column: str | None = None,
    notes: Callable[[], dict] | None = None,
) -> str:
    """Write a key/value DataFrame to a new directory at ``path`` and return its qualified path.

    Each partition becomes one file, ``part-r-00000`` and so on. The directory is committed
    atomically with a ``_SUCCESS`` marker, so a failed write is safe to retry. Raises
    ``FileExistsError`` if the target already exists.

    ``compression`` is "none", "record" or "block", and ``codec`` is "zlib", "gzip" or "bzip2". The
    format cannot represent nulls, so they fail the write unless ``null_text`` gives a placeholder.
    With ``raw``, both columns already hold typed bytes, which are validated and written unchanged.
    ``folder_column`` names a third column whose values partition the output into subdirectories.
    ``notes`` is called after the records are written and returns metadata to store with them;
    read it back with :func:`read_output_metadata`.
    """
    layout = FileLayout(compression, codec, null_text, raw)
    return commit_pairs(pairs, path, layout, folder_column, notes).path


def commit_pairs(
    pairs: DataFrame,
    path: str,
    layout: FileLayout,
    folder_column: str | None = None,
    notes: Callable[[], dict] | None = None,
) -> CommittedOutput:
    """Like :func:`write_pairs`, but also return file names and sizes so callers can skip listing."""
    output_path = filesystem.qualify(pairs.sparkSession, path)
    records_df = _validate_records(pairs, folder_column)

    with filesystem.new_folder(output_path) as staging_dir, filesystem.scratch_beside(
        staging_dir
    ) as attempts_dir:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if attempt_paths := layout.write_attempt(
                batches, attempts_dir, divided=bool(folder_column)
            ):
                sizes = [
                    filesystem.status(attempt_path).size
                    for attempt_path in attempt_paths.values()
                ]
                columns = [list(attempt_paths), list(attempt_paths.values()), sizes]
                yield pa.record_batch(columns, names=["folder", "attempt", "size"])

        # Collect one row per file, and only from the task attempts that Spark accepted.
        parts = map_batches(
            records_df, write_partition, "folder string, attempt string, size long"
        ).collect()
        part_names = commit_parts([part[:2] for part in parts], staging_dir)
        if notes:
            write_output_metadata(staging_dir, notes())
    return CommittedOutput(
        output_path, {name: part.size for name, part in zip(part_names, parts)}
    )


def write_output_metadata(staging_dir: str, notes: dict) -> None:
    filesystem.make_folder(posixpath.dirname(f"{staging_dir}/{_NOTES_FILE}"))
    filesystem.write_bytes(
        f"{staging_dir}/{_NOTES_FILE}", json.dumps(notes, indent=2).encode()
    )


def read_output_metadata(spark: SparkSession, path: str) -> dict:
    """Read the metadata committed with the output at ``path``."""
    return json.loads(
        filesystem.read_bytes(f"{filesystem.qualify(spark, path)}/{_NOTES_FILE}")
    )


def export_pairs(pairs: DataFrame, path: str, set_aside: str, **write_options) -> str:
    """Write with :func:`write_pairs`, quarantining rows that have a null key or value.

    The quarantined rows are written to a new Parquet table at ``set_aside``.
    """
    spark = pairs.sparkSession
    records_df = as_pairs(pairs)
    set_aside = filesystem.qualify(spark, set_aside)
    filesystem.require_absent(filesystem.qualify(spark, path))
    has_null = F.col("key").isNull() | F.col("value").isNull()
    with filesystem.new_folder(set_aside) as staging_dir:
        records_df.where(has_null).toDF(*pairs.columns).write.mode("append").parquet(
            staging_dir
        )
        return write_pairs(records_df.where(~has_null), path, **write_options)


def _validate_records(pairs: DataFrame, folder_column: str | None) -> DataFrame:
    """Validate and normalize the key and value columns, appending any folder column as a string."""
    if folder_column is None:
        return as_pairs(normalize_types(pairs))
    records_df = pairs.drop(folder_column)
    pair_schema(records_df.schema)
    folder = F.col(quoted(folder_column)).cast("string")
    return normalize_types(pairs.select(*map(quoted, records_df.columns), folder))


def _split_by_folder(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for folder in pc.unique(batch[2]).tolist():
        if not folder or "/" in folder or folder.startswith(HIDDEN_PREFIXES):
            raise ValueError(f"{folder!r} cannot be the name of an output folder")
        yield folder, batch.filter(pc.equal(batch[2], folder))


def commit_parts(parts: list[tuple[str, str]], staging_dir: str) -> list[str]:
    """Rename attempt files to sequential part names in each folder and return the relative paths."""
    part_counts: dict[str, int] = defaultdict(int)
    part_names = {}
    for folder, attempt_path in parts:
        part_names[attempt_path] = posixpath.join(
            folder, PART_NAME % part_counts[folder]
        )
        part_counts[folder] += 1
    propagate_settings = partial(
        connections.active_settings.set, connections.active_settings.get()
    )
    with ThreadPoolExecutor(_PARALLEL_RENAMES, initializer=propagate_settings) as pool:
        list(
            pool.map(
                filesystem.move,
                part_names,
                (f"{staging_dir}/{name}" for name in part_names.values()),
            )
        )
    for folder in filter(None, part_counts):
        filesystem.write_bytes(f"{staging_dir}/{folder}/{SUCCESS_MARKER}", b"")
    return list(part_names.values())

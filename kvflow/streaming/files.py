"""Streaming ingestion and export of key/value files."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kvflow.functions.numbers import exact_sum
from kvflow.functions.paths import has_hidden_part, is_descendant, name_from_end
from kvflow.sources import filesystem, globs
from kvflow.sources.filesystem import HIDDEN_PREFIXES
from kvflow.sources.sequence_audit import STATUS_SOUND, audit_splits
from kvflow.sources.sequence_scan import read_pairs, scan_splits
from kvflow.sources.sequence_sink import write_pairs
from kvflow.streaming.batches import AppendTable, for_each_batch
from kvflow.streaming.deliveries import HitDeduplicator


class FileIngest:
    """Ingests a stream of (term, count) files, as ``seq_files`` rows, into the ``records`` table.

    Only non-hidden files under ``source_folders`` are processed. A file that fails validation adds
    no records and is listed in the ``quarantine`` table with the reason.
    """

    _RECORD_SCHEMA = "key string, value long"

    def __init__(self, folder: str, source_folders: Sequence[str] = ("/",)):
        self._checkpoint = f"{folder}/checkpoint"
        self._source_folders = list(source_folders)
        self._accepted = AppendTable(f"{folder}/accepted", "file_path string")
        self.records = AppendTable(
            f"{folder}/records", f"file_path string, {self._RECORD_SCHEMA}"
        )
        self.quarantine = AppendTable(
            f"{folder}/quarantine", "file_path string, status string, reason string"
        )

    def writer(self, files_df: DataFrame) -> DataStreamWriter:
        path = F.col("file_path")
        in_source_folder = F.exists(
            F.lit(self._source_folders), lambda folder: is_descendant(path, folder)
        )
        selected_df = files_df.where(in_source_folder & ~has_hidden_part(path))
        splits_df = selected_df.selectExpr(
            "file_path", "file_path AS path", "file_bytes AS content"
        )
        audited_df = audit_splits(splits_df, self._RECORD_SCHEMA, keep_content=True)
        return for_each_batch(audited_df, self._checkpoint, self._store)

    def _store(self, files_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("status") == STATUS_SOUND
        valid_df = files_df.where(is_valid).select("file_path", "path", "content")
        rejected_df = files_df.where(~is_valid).select("file_path", "status", "reason")
        self.records.append(
            scan_splits(valid_df, self._RECORD_SCHEMA, keep=["file_path"]), batch_id
        )
        self._accepted.append(valid_df.select("file_path"), batch_id)
        self.quarantine.append(rejected_df, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        """Return each processed file's ``accepted`` flag, ``records`` count and value ``total``."""
        accepted_df = self._accepted.read(spark).selectExpr(
            "file_path", "true AS accepted"
        )
        rejected_df = self.quarantine.read(spark).selectExpr(
            "file_path", "false AS accepted"
        )
        by_file = self.records.read(spark).groupBy("file_path")
        stats_df = by_file.agg(
            F.count("*").alias("records"), exact_sum("value").alias("total")
        )
        return (
            accepted_df.union(rejected_df).join(stats_df, "file_path", "left").fillna(0)
        )


class DailyPairExport:
    """Exports deduplicated hits as (hit_id, bytes_sent) to key/value files in ``days/<log day>``.

    Each batch is fully written to a hidden staging directory and then renamed into place. An
    interrupted commit resumes after a restart. Committed files are immutable.
    """

    COLUMNS = ("hit_id", "logged_at", "bytes_sent")

    def __init__(self, folder: str):
        self._folder = folder
        self._seen = HitDeduplicator(f"{folder}/ids")
        self.days = f"{folder}/days"

    def writer(self, hits_df: DataFrame) -> DataStreamWriter:
        filesystem.make_folder(filesystem.qualify(hits_df.sparkSession, self.days))
        checkpoint = f"{self._folder}/checkpoint"
        return self._seen.writer(hits_df.select(*self.COLUMNS), checkpoint, self._store)

    def _store(self, hits_df: DataFrame, batch_id: int) -> None:
        folder = filesystem.qualify(hits_df.sparkSession, self._folder)
        staging_dir = f"{folder}/_prepared/{batch_id}"
        if not filesystem.is_complete(staging_dir):
            records_df = hits_df.selectExpr(
                "hit_id", "coalesce(bytes_sent, 0)", "date(logged_at) AS day"
            )
            write_pairs(records_df, staging_dir, folder_column="day")
        _move_data_files(staging_dir, f"{folder}/days", f"batch-{batch_id:08d}-")

    def result(self, spark: SparkSession) -> DataFrame:
        """Read back all exported records as ``hit_id``, ``log_day`` and ``bytes_sent``."""
        log_day = name_from_end(F.col("path"), 2).cast("date").alias("log_day")
        records_df = read_pairs(
            spark,
            globs.escape(self.days),
            "key long, value long",
            file_columns=[log_day],
            recursive=True,
        )
        return records_df.selectExpr("key AS hit_id", "log_day", "value AS bytes_sent")


def _move_data_files(source: str, target: str, prefix: str) -> None:
    """Move the data files in each subdirectory of ``source`` to the matching one in ``target``."""
    for subdir in filesystem.children(source):
        destination = f"{target}/{posixpath.basename(subdir.path)}"
        for file in filesystem.children(subdir.path):
            name = posixpath.basename(file.path)
            if not name.startswith(HIDDEN_PREFIXES):
                filesystem.move(file.path, f"{destination}/{prefix}{name}")

"""Ingestion of plain or gzipped web access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.times import from_epoch_seconds
from kvflow.operators.counters import Counters
from kvflow.session import materialize, write_new_table
from kvflow.sources import filesystem
from kvflow.sources.file_scan import SOURCE_PATH, scan_files
from kvflow.sources.inputs import Paths
from kvflow.sources.text_records import read_lines

# Epoch seconds, address, method, URL, status, and bytes sent or "-".
_VALID_LINE_PATTERN = r"\A[0-9]{1,10} [^ ]+ [^ ]+ [^ ]+ [0-9]{3} (?:[0-9]{1,18}|-)\z"


def read_access_logs(
    spark: SparkSession, paths: Paths, quarantine_path: str
) -> tuple[DataFrame, Counters]:
    """Parse all ``.log`` and ``.log.gz`` files under ``paths``, returning hits and line counters.

    File extensions must be lowercase. Empty lines and comments count as "skipped". Malformed lines
    count as "bad" and are written, with their ``file_path``, to a new Parquet table at
    ``quarantine_path``. The logs are decompressed and validated only once.
    """
    quarantine_path = filesystem.qualify(spark, quarantine_path)
    filesystem.require_absent(quarantine_path)
    scan = scan_files(
        spark, paths, suffixes=(".log", ".log.gz"), recursive=True, include_hidden=True
    )
    line = F.col("value")
    line_status = F.col("verdict")
    is_log = F.col(SOURCE_PATH).endswith(".log") | F.col(SOURCE_PATH).endswith(
        ".log.gz"
    )
    classified = (
        read_lines(scan)
        .where(is_log)
        .select(
            F.col(SOURCE_PATH).alias("file_path"),
            line.alias("line"),
            F.when((line == "") | line.startswith("#"), "skipped")
            .when(line.rlike(_VALID_LINE_PATTERN), "good")
            .otherwise("bad")
            .alias("verdict"),
        )
    )
    counters = Counters(spark)
    counts = {
        name: F.count_if(line_status == name) for name in ("good", "bad", "skipped")
    }
    lines = materialize(counters.observe(classified, "lines", **counts))
    write_new_table(lines.where(line_status == "bad").drop("verdict"), quarantine_path)

    fields = F.split("line", " ")
    hits = lines.where(line_status == "good").select(
        "file_path",
        from_epoch_seconds(F.get(fields, 0).try_cast("long")).alias("hit_time"),
        F.get(fields, 1).alias("address"),
        F.get(fields, 2).alias("method"),
        F.get(fields, 3).alias("url"),
        F.get(fields, 4).try_cast("int").alias("http_status"),
        F.get(fields, 5).try_cast("long").alias("bytes_sent"),
    )
    return hits, counters

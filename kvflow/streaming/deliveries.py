"""Deduplicate hits across micro-batches, however late the original or its duplicates arrive."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kvflow.functions.times import DAY, HOUR, period_number
from kvflow.session import materialize_with_metrics, release
from kvflow.sources import filesystem, globs


@dataclass(frozen=True)
class HitDeduplicator:
    """Deduplicates hits against the ids stored under ``path``, partitioned by first arrival day.

    A watermark would drop all late data, including first deliveries. A duplicate has the same
    ``logged_at`` as its original, so each batch is only checked against ids in its own time range.
    """

    path: str

    def writer(
        self,
        hits_df: DataFrame,
        checkpoint: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> DataStreamWriter:
        """Return a writer that passes distinct, previously unseen hits to ``write_batch``.

        A replayed batch produces the same hits.
        """

        def write_new_hits(batch_df: DataFrame, batch_id: int) -> None:
            path = filesystem.qualify(batch_df.sparkSession, self.path)
            new_hits_df, metrics = materialize_with_metrics(
                _filter_unseen_hits(batch_df, path, batch_id), n=F.count("*")
            )
            try:
                if metrics["n"]:
                    write_batch(new_hits_df, batch_id)
                    _store_seen_ids(new_hits_df, path, batch_id)
            finally:
                release(new_hits_df)

        return hits_df.writeStream.option(
            "checkpointLocation", checkpoint
        ).foreachBatch(write_new_hits)


def _period(period_length: int, name: str) -> Column:
    return F.coalesce(period_number(F.col("logged_at"), period_length), F.lit(0)).alias(
        name
    )


def _filter_unseen_hits(hits_df: DataFrame, path: str, batch_id: int) -> DataFrame:
    day = _period(DAY, "day")
    hour = _period(HOUR, "hour")
    days, min_hour, max_hour = hits_df.agg(
        F.collect_set(day), F.min(hour), F.max(hour)
    ).first()
    partition_dirs = [f"{path}/day={day}" for day in days]
    if not (
        existing_dirs := list(
            map(globs.escape, filter(filesystem.children, partition_dirs))
        )
    ):
        return hits_df.distinct()
    reader = hits_df.sparkSession.read.schema(
        "hit_id long, hour long, day long, batch_id long"
    )
    stored_df = reader.option("basePath", path).parquet(*existing_dirs)
    seen_df = stored_df.where(
        (F.col("batch_id") < batch_id) & F.col("hour").between(min_hour, max_hour)
    )
    # Avoid an anti-join, which the optimizer might push below the distinct().
    joined_df = hits_df.distinct().join(
        seen_df.select("hit_id", "batch_id"), "hit_id", "left"
    )
    return joined_df.where("batch_id IS NULL").select(hits_df.columns)


def _store_seen_ids(new_hits_df: DataFrame, path: str, batch_id: int) -> None:
    ids_df = new_hits_df.select("hit_id", _period(HOUR, "hour"), _period(DAY, "day"))
    with filesystem.scratch_beside(path) as staging_dir:
        ids_df.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(
            staging_dir
        )
        for entry in filesystem.children(staging_dir):
            target = f"{path}/{posixpath.basename(entry.path)}/batch_id={batch_id}"
            if entry.kind == filesystem.DIRECTORY and not filesystem.is_directory(
                target
            ):
                filesystem.move(entry.path, target)

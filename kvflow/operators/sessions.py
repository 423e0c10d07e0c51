"""Sessionize events by key without sorting all events of a hot key in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvflow.functions.times import period_number, seconds


def build_session_fragments(
    events: DataFrame,
    key_col: str,
    time_col: str,
    gap_seconds: int,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate events into one span (``session_start``, ``session_end``) per key and time bucket.

    Buckets are ``gap_seconds`` wide, so all events in a bucket belong to the same session. This is
    a plain aggregation that reduces even a hot key to one row per bucket.
    """
    return (
        events.groupBy(
            key_col, period_number(F.col(time_col), gap_seconds).alias("_period")
        )
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            *aggregates,
        )
        .drop("_period")
    )


def number_sessions(spans: DataFrame, key_col: str, gap_seconds: int) -> DataFrame:
    """Add a ``session_number`` (1-based per key) and a ``starts_session`` flag to each span.

    Spans that overlap or are at most ``gap_seconds`` apart belong to the same session.
    """
    window = Window.partitionBy(key_col).orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("session_start") > prev_max_end + seconds(gap_seconds), F.lit(True)
    )
    return spans.withColumn("starts_session", is_new_session).withColumn(
        "session_number", F.count_if("starts_session").over(window)
    )


def merge_spans(
    spans: DataFrame, key_col: str, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Merge spans into complete sessions, combining their other columns with ``aggregates``."""
    return (
        number_sessions(spans, key_col, gap_seconds)
        .groupBy(key_col, "session_number")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *aggregates,
        )
        .drop("session_number")
    )

"""Streaming jobs over ``web_hits`` rows, which may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kvflow.functions.numbers import sum_or_zero
from kvflow.functions.times import DAY, HOUR, period_start, seconds
from kvflow.functions.web import SESSION_GAP_SECONDS, is_error, is_valid_visit
from kvflow.operators.sessions import merge_spans, build_session_fragments
from kvflow.sources.catalog import SCHEMAS
from kvflow.streaming.batches import AppendTable, UpsertTable
from kvflow.streaming.deliveries import HitDeduplicator

WINDOW_SLIDE_SECONDS = 900


def _is_late(delay_seconds: int) -> Column:
    return F.col("logged_at") > F.col("hit_time") + seconds(delay_seconds)


class WindowedTraffic:
    """Aggregates hits, errors and bytes over one-hour windows that slide every 15 minutes.

    Hits with a null ``hit_time``, or logged more than an hour late, go to the ``set_aside`` table.
    Each batch stores 15-minute partial aggregates, which are summed into windows on read, including
    windows that are still open.
    """

    def __init__(self, folder: str):
        self._checkpoint = f"{folder}/checkpoint"
        self._seen = HitDeduplicator(f"{folder}/ids")
        self._quarters = AppendTable(
            f"{folder}/quarters",
            "quarter timestamp_ntz, hits long, errors long, byte_total long",
        )
        self.set_aside = AppendTable(f"{folder}/set_aside", SCHEMAS["web_hits"])

    def writer(self, hits_df: DataFrame) -> DataStreamWriter:
        return self._seen.writer(hits_df, self._checkpoint, self._store)

    def _store(self, hits_df: DataFrame, batch_id: int) -> None:
        is_rejected = F.col("hit_time").isNull() | _is_late(HOUR)
        quarter_hour_df = (
            hits_df.where(~is_rejected)
            .groupBy(
                period_start(F.col("hit_time"), WINDOW_SLIDE_SECONDS).alias("quarter")
            )
            .agg(
                F.count("*").alias("hits"),
                F.count_if(is_error()).alias("errors"),
                sum_or_zero("bytes_sent").alias("byte_total"),
            )
        )
        self.set_aside.append(hits_df.where(is_rejected), batch_id)
        self._quarters.append(quarter_hour_df, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        window = F.window(
            "quarter", f"{HOUR} seconds", f"{WINDOW_SLIDE_SECONDS} seconds"
        )
        return (
            self._quarters.read(spark)
            .withColumn("window_start", window["start"])
            .groupBy("window_start")
            .agg(
                *(F.sum(name).alias(name) for name in ("hits", "errors", "byte_total"))
            )
        )


class VisitorSessions:
    """Sessionizes hits by cookie, including open sessions. Late hits may extend or merge sessions.

    Hits logged more than a day late go to the ``too_late`` table. Each batch reads only the stored
    sessions it could affect: those for its cookies that end no more than one session gap before its
    earliest hit.
    """

    def __init__(self, folder: str):
        self._checkpoint = f"{folder}/checkpoint"
        self._seen = HitDeduplicator(f"{folder}/ids")
        self._sessions = UpsertTable(
            f"{folder}/sessions",
            "cookie string, session_start timestamp_ntz, session_end timestamp_ntz, hits long",
            keys=["cookie", "session_start", "session_end"],
        )
        self.too_late = AppendTable(f"{folder}/too_late", SCHEMAS["web_hits"])

    def writer(self, hits_df: DataFrame) -> DataStreamWriter:
        return self._seen.writer(hits_df, self._checkpoint, self._store)

    def _store(self, hits_df: DataFrame, batch_id: int) -> None:
        self.too_late.append(hits_df.where(_is_late(DAY)), batch_id)
        visits_df = hits_df.where(is_valid_visit() & ~_is_late(DAY))
        cutoff_expr = F.min("hit_time") - seconds(SESSION_GAP_SECONDS)
        (cutoff,) = visits_df.agg(cutoff_expr.cast("string")).first()
        fragments_df = build_session_fragments(
            visits_df,
            "cookie",
            "hit_time",
            SESSION_GAP_SECONDS,
            F.count("*").alias("hits"),
        )
        existing_df = (
            self._sessions.read(hits_df.sparkSession)
            .where(F.col("session_end") >= F.lit(cutoff).cast("timestamp_ntz"))
            .join(fragments_df, "cookie", "semi")
        )
        stored_span = F.when(
            F.col("is_stored"), F.struct("session_start", "session_end")
        )
        merged_df = merge_spans(
            existing_df.withColumn("is_stored", F.lit(True)).unionByName(
                fragments_df, allowMissingColumns=True
            ),
            "cookie",
            SESSION_GAP_SECONDS,
            F.sum("hits").alias("hits"),
            F.collect_list(stored_span).alias("absorbed"),
        )
        # Upsert each session under its merged span, and write tombstones for the spans it replaces.
        merged_span = F.struct("session_start", "session_end")
        changes_df = merged_df.withColumn(
            "span", F.explode(F.array_union(F.array(merged_span), "absorbed"))
        )
        changes_df = changes_df.select(
            "cookie",
            "span.*",
            "hits",
            (F.col("span") != merged_span).alias("is_deleted"),
        )
        self._sessions.upsert(changes_df, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self._sessions.read(spark)


class LatestHits:
    """Maintains one record per cookie with its first-seen time and latest hit.

    Only min and max aggregates are used, so late or duplicate hits cannot make a record stale.
    """

    COLUMNS = ("hit_id", "cookie", "hit_time", "logged_at", "page_id", "platform")

    def __init__(self, folder: str):
        self._checkpoint = f"{folder}/checkpoint"
        self._visitors = UpsertTable(
            f"{folder}/visitors",
            "cookie string, first_seen timestamp_ntz, last_seen timestamp_ntz, "
            "hit_id long, page_id long, platform string",
            keys=["cookie"],
        )

    def writer(self, hits_df: DataFrame) -> DataStreamWriter:
        hit = F.struct(
            F.col("hit_time").alias("last_seen"), "hit_id", "page_id", "platform"
        )
        visitors_df = (
            hits_df.where(is_valid_visit())
            .groupBy("cookie")
            .agg(F.min("hit_time").alias("first_seen"), F.max(hit).alias("latest"))
            .select("cookie", "first_seen", "latest.*")
        )
        return self._visitors.writer(visitors_df, self._checkpoint)

    def result(self, spark: SparkSession) -> DataFrame:
        return self._visitors.read(spark)

"""Running per-key totals over a stream of key/value pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kvflow.functions.numbers import exact_sum
from kvflow.streaming.batches import UpsertTable


class KeyTotals:
    """Tracks the record count, exact total and latest load day per key in a ``count_pairs`` stream.

    There is no watermark, so late rows always count. Like the result, the state has one row per key.
    """

    def __init__(self, folder: str):
        self._checkpoint = f"{folder}/checkpoint"
        self._totals = UpsertTable(
            f"{folder}/totals",
            "pair_key string, records long, total long, last_day date",
            ["pair_key"],
        )

    def writer(self, pairs_df: DataFrame) -> DataStreamWriter:
        totals_df = (
            pairs_df.dropna(subset=["pair_key", "pair_value"])
            .groupBy("pair_key")
            .agg(
                F.count("*").alias("records"),
                exact_sum("pair_value").alias("total"),
                F.max("load_day").alias("last_day"),
            )
        )
        return self._totals.writer(totals_df, self._checkpoint)

    def result(self, spark: SparkSession) -> DataFrame:
        return self._totals.read(spark)

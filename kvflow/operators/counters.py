"""Named job-level counters that count each record exactly once, even when tasks are rerun."""

from __future__ import annotations

import operator
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Accumulator, AccumulatorParam, TaskContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kvflow.session import create_local_df

DEFAULT_GROUP = "default"

CounterKey = tuple[str, str]

# A Python worker runs one step of one task at a time, so this holds only the current step's counts.
_counter_totals: dict[CounterKey, int] = defaultdict(int)


def increment_counter(name: str, amount: int = 1, group: str = DEFAULT_GROUP) -> None:
    """Increment a counter of the running job from within a map or reduce function."""
    _counter_totals[group, name] += operator.index(amount)


class _DedupAccumulatorParam(AccumulatorParam):
    """Merges (partitions, totals) updates, ignoring duplicate updates from the same partition.

    A plain accumulator double-counts whenever Spark recomputes a lost partition.
    """

    def zero(self, value):
        return set(), Counter()

    def addInPlace(self, acc, update):
        if acc[0].isdisjoint(update[0]):
            acc[0].update(update[0])
            acc[1].update(update[1])
        return acc


class Counters:
    """Counters for a single job run. Read them after the action that produces the run's output."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._observations: list[tuple[str, Observation]] = []
        self.accumulator = spark.sparkContext.accumulator(
            (set(), Counter()), _DedupAccumulatorParam()
        )

    def observe(
        self, rows: DataFrame, group: str = DEFAULT_GROUP, **metrics: Column
    ) -> DataFrame:
        """Attach aggregate expressions to ``rows`` as observed metrics, reported as counters.

        Call this after the last shuffle: Spark only deduplicates metrics from rerun tasks in the
        final stage.
        """
        observation = Observation()
        self._observations.append((group, observation))
        return rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )

    def totals(self) -> dict[CounterKey, int]:
        """Return the total of each recorded counter, keyed by (group, name)."""
        totals = self.accumulator.value[1].copy()
        for group, observation in self._observations:
            totals.update(
                {(group, name): n or 0 for name, n in observation.get.items()}
            )
        return dict(totals)

    def rows(self) -> list[tuple[str, str, int]]:
        return sorted(
            (group, name, total) for (group, name), total in self.totals().items()
        )

    def to_df(self) -> DataFrame:
        schema = "counter_group string, counter_name string, total long"
        return create_local_df(self._spark, self.rows(), schema)


@contextmanager
def counting(accumulator: Accumulator | None, step: str) -> Iterator[None]:
    """Flush this task's counts for the enclosed step to ``accumulator`` if the step completes."""
    _counter_totals.clear()
    yield
    if accumulator is not None and _counter_totals:
        accumulator.add(
            ({(step, TaskContext.get().partitionId())}, dict(_counter_totals))
        )

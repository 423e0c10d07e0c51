"""User-defined folds over each key's rows in event-time order, with per-key state and timeouts.

The same definition runs in batch, through :func:`fold_table`, and in streaming, through
:class:`~kvflow.streaming.folds.FoldJob`, and both produce the same records.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from kvflow.functions.times import as_instant
from kvflow.functions.types import Schema, as_struct_type, quoted
from kvflow.operators.steps import reduce_pairs

# (event time in epoch microseconds, event ID, values of all the row's columns)
Event = tuple[int, Any, tuple]

event_sort_key = itemgetter(0, 1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_EPOCH_NAIVE = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


@dataclass
class KeyState:
    """Per-key state of a fold: any picklable ``value`` and the ``deadline`` when it expires."""

    value: Any = None
    deadline: datetime | None = None

    def clear(self) -> None:
        self.value = self.deadline = None

    def expires_at(self) -> float:
        """Return the deadline in epoch microseconds, treating a naive datetime as UTC."""
        if self.deadline is None:
            return math.inf
        epoch = _EPOCH if self.deadline.tzinfo else _EPOCH_NAIVE
        return (self.deadline - epoch) // _MICROSECOND


@dataclass(frozen=True)
class Fold:
    """A stateful fold over rows grouped by ``key`` and ordered by ``time``, then ``identity``.

    Rows are deduplicated on these three columns. ``step(row, state)`` receives each row as a dict
    and may update the key's :class:`KeyState`. When event time reaches the state's deadline, the
    state is cleared and ``expire(key, value)`` is called, before any row with that timestamp is
    processed. All remaining state expires at the end of the input. Both callbacks yield tuples
    that match ``schema``.
    """

    key: str
    time: str
    identity: str
    step: Callable[[dict, KeyState], Iterable[tuple] | None]
    expire: Callable[[Any, Any], Iterable[tuple] | None]
    schema: Schema

    def event(self, df: DataFrame) -> Column:
        """Build a struct column that represents each row as an ``Event``."""
        event_time = F.col(quoted(self.time))
        if df.schema[self.time].dataType == TimestampNTZType():
            event_time = as_instant(event_time)
        row = F.struct(*map(quoted, df.columns)).alias("row")
        event_id = F.col(quoted(self.identity)).alias("identity")
        return F.struct(F.unix_micros(event_time).alias("time"), event_id, row)

    def take(self, state: KeyState, event_time: int, row: dict) -> Iterator[tuple]:
        """Expire the state if due by ``event_time``, then process ``row``, yielding all output."""
        yield from self.pass_time(row[self.key], state, event_time)
        yield from self.step(row, state) or ()

    def pass_time(
        self, key: Any, state: KeyState, event_time: float
    ) -> Iterable[tuple]:
        if state.expires_at() > event_time or (
            state.value is None and state.deadline is None
        ):
            return ()
        value = state.value
        state.clear()
        return self.expire(key, value) or ()


def fold_table(df: DataFrame, fold: Fold) -> DataFrame:
    """Apply ``fold`` to a batch DataFrame. Rows with a null time or identity are dropped."""
    column_names = df.columns

    def fold_events(key: Any, events: Iterator[Event]) -> Iterator[tuple]:
        state = KeyState()
        for (event_time, _), duplicates in groupby(events, event_sort_key):
            yield from fold.take(
                state, event_time, dict(zip(column_names, next(duplicates)[2]))
            )
        yield from fold.pass_time(key, state, math.inf)

    valid_df = df.dropna(subset=[quoted(fold.time), quoted(fold.identity)])
    return reduce_pairs(
        valid_df.select(quoted(fold.key), fold.event(df)),
        lambda key, events: ((None, record) for record in fold_events(key, events)),
        StructType().add("key", "boolean").add("value", as_struct_type(fold.schema)),
        value_order=["value.time", "value.identity"],
    ).select("value.*")

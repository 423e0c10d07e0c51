"""Run a user-defined :class:`~kvflow.operators.folding.Fold` over a stream.

Per-key state is kept in Spark's state store, and a watermark on the fold's event time triggers
timeouts for keys whose deadline has passed. Rows are buffered in the state until no earlier row can
be accepted, so the output is unaffected by batch boundaries, or by ties and duplicates across them.

Passing a state store entry to Python is far more expensive than folding a row. Keys can therefore
be hashed into groups that share an entry, while each key keeps its own state, clock and deadline.
"""

from __future__ import annotations

import heapq
import math
import pickle
import posixpath
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kvflow.functions.types import as_struct_type, quoted
from kvflow.operators.folding import Event, Fold, KeyState, event_sort_key
from kvflow.operators.python_values import snapshot, to_python
from kvflow.operators.steps import batch_records
from kvflow.session import map_batches, shuffle_partitions
from kvflow.sources import connections, filesystem
from kvflow.streaming.batches import AppendTable, for_each_batch

# Either (output record, None) or (None, rejected input row).
FoldResult = tuple[tuple | None, tuple | None]

# An event's fields, followed by the index of its key within the key group for this batch.
_Event = tuple[int, Any, tuple, int]

_RESULTS_PER_BATCH = 4096
_KEYS_PER_GROUP = 1000

_get_key_index = itemgetter(3)
_get_event_sort_key = itemgetter(3, 0, 1)


def estimate_key_groups(history_df: DataFrame, fold: Fold) -> int:
    """Estimate ``key_groups`` from ``history_df``, aiming for several small groups per task."""
    num_keys = history_df.agg(F.approx_count_distinct(quoted(fold.key))).first()[0]
    return max(
        4 * shuffle_partitions(history_df.sparkSession),
        math.ceil(num_keys / _KEYS_PER_GROUP),
    )


class FoldJob:
    """Applies ``fold`` to a stream with ``schema`` and appends the output to the ``records`` table.

    Rows may arrive up to ``max_delay_seconds`` behind the latest event time seen. No row is dropped:
    rows too late to process in order, or with a null time or identity, go to the ``set_aside`` table.

    For high-cardinality keys, set ``key_groups`` (see :func:`estimate_key_groups`) to hash the keys
    into that many groups. By default each key is its own group. The output is the same either way,
    but a job must be resumed with the value it started with. A group with more than
    ``rows_in_memory`` rows in one batch is sorted by spilling to files.
    """

    def __init__(
        self,
        folder: str,
        fold: Fold,
        schema: StructType,
        max_delay_seconds: int = 0,
        rows_in_memory: int = 500_000,
        key_groups: int | None = None,
    ):
        self._folder = folder
        self._checkpoint = f"{folder}/checkpoint"
        self._key_groups = key_groups
        self._runner = _KeyGroupProcessor(
            fold, schema.names, max_delay_seconds * 1_000_000, rows_in_memory
        )
        output_schema = as_struct_type(fold.schema).toNullable()
        input_schema = schema.toNullable()
        self._outcomes = (
            StructType().add("record", output_schema).add("row", input_schema)
        )
        self.records = AppendTable(f"{folder}/records", output_schema.toDDL())
        self.set_aside = AppendTable(f"{folder}/set_aside", input_schema.toDDL())

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        spark = stream_df.sparkSession
        processor = self._runner
        checkpoint = self._checkpoint
        settings = connections.get_session_settings(spark)
        checkpoint_path = filesystem.qualify(spark, checkpoint)
        self._keep_grouping(checkpoint_path)

        def update_group(
            _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator:
            connections.active_settings.set(settings)
            pickled = chain.from_iterable(pdf["event"].tolist() for pdf in pdfs)
            results = map(
                snapshot,
                processor.update(map(pickle.loads, pickled), state, checkpoint_path),
            )
            while chunk := list(islice(results, _RESULTS_PER_BATCH)):
                yield pd.DataFrame({"outcomes": [pickle.dumps(chunk)]})

        timeout = GroupStateTimeout.EventTimeTimeout
        grouped = self._events(stream_df.select(*map(quoted, processor.names))).groupBy(
            "key"
        )
        serialized_df = grouped.applyInPandasWithState(
            update_group, "outcomes binary", "memory binary", "append", timeout
        )
        return for_each_batch(
            self._unpacked(serialized_df, iter), checkpoint, self._store
        )

    def result(self, spark: SparkSession) -> DataFrame:
        """Return the stored records plus those that would be emitted if the stream ended now.

        The state as of the last committed batch is read but not modified, so the job can be resumed.
        """
        checkpoint = filesystem.qualify(spark, self._checkpoint)
        names = (
            posixpath.basename(e.path)
            for e in filesystem.children(f"{checkpoint}/commits")
        )
        last_batch_id = max(map(int, filter(str.isdigit, names)), default=-1)
        stored_df = (
            self.records.read(spark)
            .where(F.col("batch_id") <= last_batch_id)
            .drop("batch_id")
        )
        if last_batch_id < 0:
            return stored_df
        state_df = spark.read.format("statestore").load(
            checkpoint, batchId=last_batch_id
        )
        flushed_df = self._unpacked(
            state_df.select("value.groupState.memory"), self._runner.finish
        )
        return stored_df.union(flushed_df.select("record.*"))

    def _keep_grouping(self, checkpoint: str) -> None:
        """Record ``key_groups`` and reject changes, which would silently orphan the stored state."""
        path = f"{checkpoint}/key_groups"
        requested_groups = str(self._key_groups)
        if not filesystem.children(f"{checkpoint}/offsets"):
            filesystem.make_folder(checkpoint)
            filesystem.write_bytes(path, requested_groups.encode())
        stored_groups = (
            filesystem.read_bytes(path).decode() if filesystem.status(path) else "None"
        )
        if requested_groups != stored_groups:
            raise ValueError(
                f"The job in {self._folder} began with key_groups={stored_groups}"
            )

    def _events(self, df: DataFrame) -> DataFrame:
        """Return each row's group as ``key`` and its ``event``, pickled to avoid pandas coercion."""
        fold = self._runner.fold
        delay = self._runner.delay

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for groups, events in batches:
                pickled = pa.array(map(pickle.dumps, to_python(events)), pa.binary())
                yield pa.record_batch(
                    [groups, pickled, events.field("time")], names=schema.names
                )

        key = F.col(quoted(fold.key))
        group_key = (
            F.pmod(F.xxhash64(key), F.lit(self._key_groups))
            if self._key_groups
            else key
        )
        keyed_df = df.select(group_key, fold.event(df))
        schema = StructType().add("key", keyed_df.schema[0].dataType)
        schema = schema.add("event", "binary").add("time", "long")
        serialized_df = map_batches(keyed_df, serialize, schema)
        # Spark silently drops rows behind the watermark unless their event time is null. Emit each
        # row twice: with its timestamp to advance the watermark, and with null for processing.
        timestamps = F.array_distinct(F.array(F.timestamp_micros("time"), F.lit(None)))
        event_time = F.explode(timestamps).alias("clock")
        watermarked_df = serialized_df.select("key", "event", event_time).withWatermark(
            "clock", f"{delay} microseconds"
        )
        return watermarked_df.where(F.col("clock").isNull())

    def _unpacked(
        self,
        serialized_df: DataFrame,
        get_results: Callable[[Any], Iterable[FoldResult]],
    ) -> DataFrame:
        schema = to_arrow_schema(self._outcomes)

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            values = (
                pickle.loads(cell.as_py()) for batch in batches for cell in batch[0]
            )
            return batch_records(
                map(snapshot, chain.from_iterable(map(get_results, values))), schema
            )

        return map_batches(serialized_df, deserialize, self._outcomes)

    def _store(self, results_df: DataFrame, batch_id: int) -> None:
        for table, column in ((self.records, "record"), (self.set_aside, "row")):
            table.append(
                results_df.where(F.col(column).isNotNull()).select(f"{column}.*"),
                batch_id,
            )


@dataclass
class _KeyState:
    """Per-key state. Rows before ``clock`` are folded into ``state``; the rest are buffered."""

    key: Any = None
    clock: float = -math.inf
    state: KeyState = field(default_factory=KeyState)
    waiting: Sequence[Event] = ()

    def wakes_at(self) -> float:
        next_event_time = self.waiting[0][0] if self.waiting else math.inf
        return min(self.state.expires_at(), next_event_time + 1)


@dataclass(frozen=True)
class _KeyGroupProcessor:
    """Processes one key group on an executor. Times are in microseconds."""

    fold: Fold
    names: list[str]
    delay: int
    rows_in_memory: int

    def update(
        self, events: Iterator[Event], group_state: GroupState, spill_sibling: str
    ) -> Iterator[FoldResult]:
        key_states = (
            self._by_key(pickle.loads(group_state.get[0])) if group_state.exists else {}
        )
        # Spark's watermark is 0 until it has seen an event time.
        watermark = group_state.getCurrentWatermarkMs() * 1000 or -math.inf
        if not group_state.hasTimedOut:
            for key, key_events in self._per_key(events, spill_sibling):
                key_state = key_states[key] = key_states.get(key) or _KeyState()
                key_state.clock = max(key_state.clock, watermark)
                yield from self._admit(key_state, key_events)

        active_states, next_timeout = {}, math.inf
        for key, key_state in key_states.items():
            if (deadline := key_state.wakes_at()) <= watermark:
                key_state.clock = max(key_state.clock, watermark)
                yield from self._advance(key_state, key_state.waiting)
                deadline = key_state.wakes_at()
            if deadline < math.inf or key_state.state.value is not None:
                active_states[key], next_timeout = key_state, min(
                    next_timeout, deadline
                )
        if not active_states:
            group_state.remove()
            return
        group_state.update((pickle.dumps(active_states),))
        if next_timeout < math.inf:
            # A timeout fires only once the watermark, in whole milliseconds, exceeds it.
            group_state.setTimeoutTimestamp(max(1, (next_timeout - 1) // 1000))

    def finish(self, entry: dict[Any, _KeyState] | _KeyState) -> Iterator[FoldResult]:
        for key_state in self._by_key(entry).values():
            key_state.clock = math.inf
            yield from self._advance(key_state, key_state.waiting)

    def _by_key(self, entry: dict[Any, _KeyState] | _KeyState) -> dict[Any, _KeyState]:
        """Return the states by key. Checkpoints that predate key groups hold one key per entry."""
        if isinstance(entry, dict):
            return entry
        key_position = self.names.index(self.fold.key)
        return {
            _to_hashable_key(
                entry.waiting[0][2][key_position] if entry.waiting else entry.key
            ): entry
        }

    def _per_key(
        self, events: Iterator[Event], spill_sibling: str
    ) -> Iterator[tuple[Any, Iterator[Event]]]:
        """Yield each key with its sorted events. Those with a null time or identity sort first."""
        key_position = self.names.index(self.fold.key)
        index_by_key = {}
        keys = []

        def add_key_index() -> Iterator[_Event]:
            for time, identity, values in events:
                if (
                    key_index := index_by_key.get(
                        key := _to_hashable_key(values[key_position])
                    )
                ) is None:
                    key_index = index_by_key[key] = len(keys)
                    keys.append(key)
                if time is None or identity is None:
                    time, identity = -math.inf, 0
                yield time, identity, values, key_index

        for key_index, key_events in groupby(
            _external_sort(add_key_index(), self.rows_in_memory, spill_sibling),
            _get_key_index,
        ):
            yield keys[key_index], map(itemgetter(0, 1, 2), key_events)

    def _admit(
        self, key_state: _KeyState, events: Iterator[Event]
    ) -> Iterator[FoldResult]:
        for event in events:
            if event[0] >= key_state.clock and event[0] > -math.inf:
                events = chain([event], events)
                break
            yield None, event[2]
        if key_state.waiting:
            events = heapq.merge(key_state.waiting, events, key=event_sort_key)
        yield from self._advance(key_state, events)

    def _advance(
        self, key_state: _KeyState, events: Iterable[Event]
    ) -> Iterator[FoldResult]:
        """Fold the ``events`` that are ready, then expire the state if its deadline has passed."""
        fold = self.fold
        column_names = self.names
        state = key_state.state
        for time, _, values in self._ready(key_state, events):
            row = dict(zip(column_names, values))
            key_state.key = row[fold.key]
            for record in fold.take(state, time, row):
                yield record, None
        for record in fold.pass_time(key_state.key, state, key_state.clock):
            yield record, None

    def _ready(self, key_state: _KeyState, events: Iterable[Event]) -> Iterator[Event]:
        """Deduplicate ``events``, advance the clock, yield those before it and buffer the rest."""
        buffer: deque[Event] = deque()
        clock, prev_sort_key = key_state.clock, None
        for event in events:
            if (sort_key := event_sort_key(event)) != prev_sort_key:
                buffer.append(event)
                clock = max(clock, event[0] - self.delay)
                prev_sort_key = sort_key
                while buffer and buffer[0][0] < clock:
                    yield buffer.popleft()
        key_state.clock, key_state.waiting = clock, tuple(buffer)


def _to_hashable_key(key: Any) -> Any:
    """Normalize a key for dict lookups, including keys that contain lists or NaN."""
    if isinstance(key, (list, tuple)):
        return tuple(map(_to_hashable_key, key))
    return key if key == key else "NaN"


def _external_sort(
    events: Iterator[_Event], max_run_size: int, spill_sibling: str
) -> Iterator[_Event]:
    """Sort events in Python, since Spark cannot sort a stream.

    At ``max_run_size`` events or more, sorted runs are spilled to a temporary directory next to
    ``spill_sibling`` and then merged.
    """

    def read_run(path: str) -> Iterator[_Event]:
        with filesystem.open_input(path) as stream:
            while chunk := pickle.load(stream):
                yield from chunk

    run = sorted(islice(events, max_run_size), key=_get_event_sort_key)
    if len(run) < max_run_size:
        yield from run
        return
    with filesystem.scratch_beside(spill_sibling) as spill_dir:
        paths = []
        while run:
            paths.append(f"{spill_dir}/{len(paths)}")
            chunks = (run[start : start + 256] for start in range(0, len(run), 256))
            filesystem.write_bytes(
                paths[-1], b"".join(map(pickle.dumps, [*chunks, []]))
            )
            run = sorted(islice(events, max_run_size), key=_get_event_sort_key)
        yield from heapq.merge(*map(read_run, paths), key=_get_event_sort_key)

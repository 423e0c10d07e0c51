"""End-to-end map-reduce jobs over key/value DataFrames or key/value files."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from kvflow.formats.codecs import CHECKSUMMED_CODECS
from kvflow.functions.types import Schema, as_pairs, record_type
from kvflow.operators.counters import Counters
from kvflow.operators.dynamic_values import wrap_dynamic_mapper, wrap_dynamic_reducer
from kvflow.operators.pairs import (
    Inputs,
    aggregate_pairs,
    key_order,
    partition_pairs,
    to_pairs,
    union_pairs,
)
from kvflow.operators.sorting import sort_pairs
from kvflow.operators.steps import (
    MapFunction,
    ReduceFunction,
    combine_pairs,
    map_pairs,
    reduce_pairs,
    try_map_pairs,
)
from kvflow.session import temporary_tables
from kvflow.sources import filesystem
from kvflow.sources.sequence_scan import scan_splits
from kvflow.sources.sequence_sink import FileLayout, CommittedOutput, commit_pairs
from kvflow.sources.sorted_files import commit_indexed_pairs

Mapper = tuple[Column | str, Column | str] | MapFunction | None
Reducer = Column | ReduceFunction | None


@dataclass(frozen=True)
class JobResult:
    """The output location, record schema and counters of a completed job."""

    spark: SparkSession
    output: CommittedOutput
    schema: StructType
    counters: Counters
    mixed_types: bool = False
    failed_records: int = 0

    @property
    def path(self) -> str:
        return self.output.path

    def read(self) -> DataFrame:
        """Read the job's committed data files. Mixed-type records are returned as typed bytes."""
        schema = None if self.mixed_types else self.schema
        return scan_splits(self.output.shares(self.spark), schema, raw=self.mixed_types)


def map_reduce(
    pairs: DataFrame,
    mapper: Mapper,
    reducer: Reducer,
    *,
    map_schema: Schema | None = None,
    schema: Schema | None = None,
    combiner: Reducer = None,
    partitions: int | None = None,
    value_order: Sequence[Column | str] = (),
    total_order: bool = False,
    raw: bool = False,
    counters: Counters | None = None,
) -> DataFrame:
    """Lazily map, group and reduce a key/value DataFrame, so chained jobs form one Spark plan.

    ``mapper`` is a (key, value) tuple of Columns or a function; ``reducer`` is an aggregate Column
    or a function. None passes records through. Prefer Columns: they stay in the JVM and aggregate
    before the shuffle. A function that changes the types must declare its output schema, in
    ``map_schema`` for the mapper and ``schema`` for the reducer. ``combiner`` pre-aggregates so
    that a reduce function does not receive every value of a hot key. ``partitions`` sets the
    number of reduce tasks.

    Each key is reduced in one partition, and a partition's keys are processed in storage order.
    ``value_order`` is a secondary sort, given as sort Columns over ``value``: a reduce function
    receives each key's values in that order, and without a reducer they stay in that order. With
    ``total_order`` the result is instead sorted globally by
    :func:`~kvflow.operators.sorting.sort_pairs`, where ``raw`` indicates that keys are encoded.
    """
    if value_order and isinstance(reducer, Column):
        raise TypeError(
            "An aggregate takes its values in any order: reduce with a function"
        )
    pairs = as_pairs(pairs)
    if isinstance(mapper, tuple):
        pairs = to_pairs(pairs, *mapper)
    elif mapper is not None:
        pairs = map_pairs(pairs, mapper, map_schema or pairs.schema, counters)
    if combiner is not None:
        pairs = combine_pairs(pairs, combiner, counters)

    if reducer is None and total_order:
        return sort_pairs(pairs, partitions, value_order, raw)
    if reducer is None:
        return partition_pairs(pairs, partitions, value_order)
    if not isinstance(reducer, Column):
        options = {"partitions": partitions, "value_order": value_order}
        reduced_df = reduce_pairs(
            pairs, reducer, schema or pairs.schema, counters, **options
        )
        return (
            sort_pairs(reduced_df, partitions, raw=raw) if total_order else reduced_df
        )
    aggregated_df = aggregate_pairs(pairs, reducer)
    if total_order:
        return sort_pairs(aggregated_df, partitions, raw=raw)
    if partitions:
        return partition_pairs(aggregated_df, partitions)
    return aggregated_df.sortWithinPartitions(*key_order(aggregated_df))


def run_job(
    spark: SparkSession,
    name: str,
    inputs: Inputs,
    output: str,
    mapper: Mapper,
    reducer: Reducer,
    *,
    input_schema: Schema | None = None,
    codecs: Collection[str] = CHECKSUMMED_CODECS,
    mixed_types: bool = False,
    total_order: bool = False,
    failures: str | None = None,
    compression: str = "block",
    notes: dict | None = None,
    **step_options,
) -> JobResult:
    """Run :func:`map_reduce` over ``inputs`` and write the result to the new directory ``output``.

    Nothing is written if an input matches no files or the output already exists. The output is
    committed atomically, so an interrupted job can simply be rerun. The job name, counters and any
    ``notes`` are stored as output metadata. ``step_options`` are passed to :func:`map_reduce`;
    each reduce task writes one output file. Input files may use any of the ``codecs``.

    With ``total_order``, the output files are evenly sized and globally sorted, and include a key
    index for :class:`~kvflow.sources.sorted_files.SortedPairs`.

    With ``mixed_types``, no schemas are declared. The steps must be functions, which receive and
    emit values of any type as described in :mod:`~kvflow.operators.dynamic_values`, and DataFrame
    inputs must hold typed bytes.

    An exception in a user function fails the job, unless ``failures`` gives the path of a new
    Parquet dead-letter table. In that case a map function error aborts only that call, and the
    record's key and the error are written to the table.
    """
    filesystem.require_absent(filesystem.qualify(spark, output))
    if failures and not callable(mapper):
        raise TypeError("Only the errors of a map function can be set aside")
    if mixed_types:
        mapper = wrap_dynamic_mapper(mapper)
        reducer = wrap_dynamic_reducer(reducer)
        step_options["combiner"] = wrap_dynamic_reducer(step_options.get("combiner"))

    counters = Counters(spark)
    metadata = {"job": name, **(notes or {})}
    with _job_description(spark, name), temporary_tables(), ExitStack() as side_outputs:
        pairs = union_pairs(spark, inputs, input_schema, raw=mixed_types, codecs=codecs)
        if failures:
            failures = filesystem.qualify(spark, failures)
            staging_dir = side_outputs.enter_context(filesystem.new_folder(failures))
            map_schema = step_options.pop("map_schema", None) or pairs.schema
            pairs, failed_df = try_map_pairs(pairs, mapper, map_schema, counters)
            failed_df.write.mode("append").parquet(staging_dir)
            mapper, metadata["failed_records"] = None, failed_df.count()
        step_options |= {
            "counters": counters,
            "total_order": total_order,
            "raw": mixed_types,
        }
        result_df = map_reduce(pairs, mapper, reducer, **step_options)
        commit = commit_indexed_pairs if total_order else commit_pairs
        layout = FileLayout(compression, raw=mixed_types)
        committed = commit(
            result_df,
            output,
            layout,
            notes=lambda: metadata | {"counters": counters.rows()},
        )
    schema = record_type(result_df.schema, "record")
    return JobResult(
        spark,
        committed,
        schema,
        counters,
        mixed_types,
        metadata.get("failed_records", 0),
    )


@contextmanager
def _job_description(spark: SparkSession, name: str) -> Iterator[None]:
    """Temporarily set the Spark job description to ``name``, preserving the caller's job group."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(name)
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)

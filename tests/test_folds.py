"""Test user-defined stateful folds in streaming and batch mode."""

import math
import pickle
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from kvflow import Fold, fold_table
from kvflow.functions.web import has_cookie
from kvflow.operators.python_values import to_python
from kvflow.plans import streams
from kvflow.session import create_local_df, write_new_table
from kvflow.sources.catalog import load_table
from kvflow.streaming.backfill import start_job
from kvflow.streaming.folds import FoldJob
from tests.support.tables import assert_matches_sql, assert_same_rows

HITS_SCHEMA = "hit_id long, cookie string, logged_at timestamp_ntz, bytes_sent long"


def at(seconds):
    return datetime(2024, 3, 10, 1, 30) + timedelta(seconds=seconds)


@pytest.fixture
def deliver(spark, tmp_path, configure):
    """Return a function that appends input rows and runs a job from its checkpoint to process them."""
    configure("spark.sql.shuffle.partitions", "2")

    def write_and_process(job, rows, schema=HITS_SCHEMA):
        input_index = len(list(tmp_path.glob("inbox/*")))
        write_new_table(
            create_local_df(spark, rows, schema).coalesce(1),
            f"{tmp_path}/inbox/{input_index}",
        )
        stream_df = spark.readStream.schema(schema).parquet(f"{tmp_path}/inbox/*")
        start_job(job, stream_df, availableNow=True).awaitTermination()

    return write_and_process


def test_batch_fold_matches_streaming_reference_sql(spark, data_dir):
    hits_df = load_table(spark, data_dir, "web_hits").where(has_cookie())
    assert_matches_sql(
        fold_table(hits_df, streams.make_bundle_fold()),
        streams.STREAM_USER_FOLD_SQL,
        data_dir,
    )


def test_handles_ties_duplicates_timeouts_and_late_rows_across_restarts(
    spark, tmp_path, deliver
):
    job = FoldJob(
        f"{tmp_path}/job",
        streams.make_bundle_fold(),
        create_local_df(spark, [], HITS_SCHEMA).schema,
    )
    deliver(
        job, [(1, "gone", at(0), 5), (2, "a", at(0), 1), (9, "a", at(10), 2**53 + 1)]
    )
    deliver(
        job, [(9, "a", at(10), 2**53 + 1), (8, "a", at(10), None), (10, "a", at(10), 7)]
    )
    # Simulate a crash between writing a micro-batch and committing it, so Spark replays the batch.
    commits_dir = tmp_path / "job/checkpoint/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()
    deliver(
        job,
        [(11, "a", at(3609.999999), 1), (12, "a", at(3610), 3), (13, "b", at(3700), 4)],
    )
    late_rows = [(14, "gone", at(20), 1), (15, "b", None, 1)]
    deliver(job, late_rows)

    closed_bundles = [
        (1, "gone", at(0), 1, 5, "expired"),
        (2, "a", at(0), 3, 2**53 + 2, "full"),
        (10, "a", at(10), 2, 8, "expired"),
    ]
    open_bundles = [
        (12, "a", at(3610), 1, 3, "expired"),
        (13, "b", at(3700), 1, 4, "expired"),
    ]
    assert_same_rows(job.records.read(spark).drop("batch_id"), closed_bundles)
    assert_same_rows(job.result(spark), closed_bundles + open_bundles)
    assert_same_rows(job.set_aside.read(spark).drop("batch_id"), late_rows)
    state_df = spark.read.format("statestore").load(f"{tmp_path}/job/checkpoint")
    assert_same_rows(state_df.select("key.*"), [("a",), ("b",)])


def test_out_of_order_hot_key_matches_batch_fold(spark, tmp_path, deliver):
    def emit_with_previous(hit, state):
        yield hit["hit_id"], state.value
        state.value = hit["hit_id"]

    def emit_on_timeout(cookie, last_hit_id):
        yield None, last_hit_id

    fold = Fold(
        "cookie",
        "logged_at",
        "hit_id",
        emit_with_previous,
        emit_on_timeout,
        "hit_id long, previous long",
    )
    rng = random.Random(0)
    rows = [
        (n, rng.choice(["robot", "robot", None]), at(n // 3), 1) for n in range(900)
    ]
    out_of_order_rows = sorted(
        rows + rows[::7], key=lambda row: row[0] + rng.randrange(60)
    )
    hits_df = create_local_df(spark, out_of_order_rows, HITS_SCHEMA)
    job = FoldJob(
        f"{tmp_path}/job", fold, hits_df.schema, max_delay_seconds=21, rows_in_memory=50
    )
    deliver(job, out_of_order_rows[:500])
    deliver(job, out_of_order_rows[500:])
    expected = fold_table(hits_df, fold).toArrow()
    assert len(expected) == 902
    assert_same_rows(job.result(spark), expected)


def test_many_visitors_share_few_state_store_entries(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(streams, "work_path", lambda *_: f"{tmp_path}/stream")
    rows = [(n, f"visitor {n}", at(n), n) for n in range(600)]
    create_local_df(spark, rows, HITS_SCHEMA).write.parquet(
        f"{tmp_path}/web_hits.parquet"
    )
    bundles_df = streams.stream_user_fold(spark, str(tmp_path))
    assert_same_rows(
        bundles_df,
        [(*first_hit, 1, bytes_sent, "expired") for *first_hit, bytes_sent in rows],
    )
    assert (
        spark.read.format("statestore")
        .load(f"{tmp_path}/stream/job/checkpoint")
        .count()
        == 8
    )


def test_keys_in_same_group_have_independent_state_and_timeouts(
    spark, tmp_path, deliver
):
    def read_state_keys():
        state_df = spark.read.format("statestore").load(f"{tmp_path}/job/checkpoint")
        return [
            set(pickle.loads(row.value.groupState.memory)) for row in state_df.collect()
        ]

    schema = create_local_df(spark, [], HITS_SCHEMA).schema
    job = FoldJob(
        f"{tmp_path}/job",
        streams.make_bundle_fold(),
        schema,
        rows_in_memory=2,
        key_groups=1,
    )
    deliver(job, [(1, "gone", at(0), 5), (9, "a", at(10), 100_000), (2, "a", at(0), 1)])
    assert read_state_keys() == [{"gone", "a"}]
    late_rows = [(14, "new", at(5), 1), (15, "b", None, 1)]
    deliver(
        job,
        [
            (9, "a", at(10), 100_000),
            (8, "a", at(10), 2),
            (9, "b", at(10), 4),
            *late_rows,
        ],
    )
    deliver(job, [(16, None, at(3600), 6)])
    assert read_state_keys() == [{"b", None}]

    closed_bundles = [
        (1, "gone", at(0), 1, 5, "expired"),
        (2, "a", at(0), 3, 100_003, "full"),
    ]
    open_bundles = [
        (9, "b", at(10), 1, 4, "expired"),
        (16, None, at(3600), 1, 6, "expired"),
    ]
    assert_same_rows(job.records.read(spark).drop("batch_id"), closed_bundles)
    assert_same_rows(job.result(spark), closed_bundles + open_bundles)
    assert_same_rows(job.set_aside.read(spark).drop("batch_id"), late_rows)
    with pytest.raises(ValueError, match="began with key_groups=1"):
        deliver(
            FoldJob(
                f"{tmp_path}/job", streams.make_bundle_fold(), schema, key_groups=2
            ),
            late_rows,
        )


def test_key_group_matches_array_and_nan_keys_across_batches(spark, tmp_path, deliver):
    def count_hits(hit, state):
        state.value = (state.value or 0) + 1

    fold = Fold(
        "grid",
        "logged_at",
        "hit_id",
        count_hits,
        lambda _, num_hits: [(num_hits,)],
        "hits long",
    )
    schema = "hit_id long, grid array<double>, logged_at timestamp_ntz"
    job = FoldJob(
        f"{tmp_path}/job", fold, create_local_df(spark, [], schema).schema, key_groups=1
    )
    deliver(
        job, [(1, [math.nan], at(1)), (2, [math.nan], at(2)), (3, [0.0], at(3))], schema
    )
    deliver(job, [(4, [math.nan], at(4)), (5, [-0.0], at(5)), (6, [], at(6))], schema)
    assert_same_rows(job.result(spark), [(3,), (2,), (1,)])


def test_timestamp_conversion_is_lossless_or_raises():
    timestamps = [datetime.min, None, at(0.000001), datetime.max]
    assert to_python(pa.array(timestamps, pa.timestamp("us"))) == timestamps
    with pytest.raises(OverflowError):
        to_python(pa.array([2**62], pa.timestamp("us")))

"""Tests that streaming jobs match their batch results across restarts and replayed batches."""

from datetime import datetime, timedelta

import pytest

from kvflow.plans import streams
from kvflow.sources import filesystem
from kvflow.sources.catalog import SCHEMAS, load_table
from kvflow.streaming import files, totals, traffic
from kvflow.streaming.backfill import STATE_STORE_CONFIG, backfill, start_job
from kvflow.streaming.batches import UpsertTable
from tests.support import naive_files
from tests.support.stored_files import parse_matching_files
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_table_rows,
    write_tables,
)
from tests.support.trees import snapshot_tree

NOON = datetime(2024, 3, 1, 12)


class StreamFeeder:
    """Feeds rows to a streaming job, running it with an availableNow trigger for each delivery."""

    def __init__(self, spark, folder, table, job_class):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.job = job_class(str(folder / "job"))
        self.deliveries = 0

    def deliver(self, rows):
        write_tables(self.folder / f"inbox/{self.deliveries}", **{self.table: rows})
        self.deliveries += 1
        self.run()

    def run(self):
        stream_df = self.spark.readStream.schema(SCHEMAS[self.table]).parquet(
            f"{self.folder}/inbox/*"
        )
        start_job(self.job, stream_df, availableNow=True).awaitTermination()

    def deliver_with_a_crash(self, rows, monkeypatch, after_moves=1):
        """Deliver rows and crash the job right after it publishes some of the batch's output."""
        published_paths = []
        original_move = filesystem.move

        def move_then_crash(source, target):
            original_move(source, target)
            published_paths.extend([target] * ("/." not in target))
            if len(published_paths) == after_moves:
                raise OSError("the process is killed")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="process is killed"
        ):
            patch.setattr(filesystem, "move", move_then_crash)
            self.deliver(rows)

    def deliver_in_thirds(self, rows, monkeypatch, **crash_options):
        batch_size = len(rows) // 3
        self.deliver(rows[:batch_size])
        self.deliver_with_a_crash(
            rows[batch_size : 2 * batch_size], monkeypatch, **crash_options
        )
        self.deliver(rows[2 * batch_size :])
        return self.job.result(self.spark)


@pytest.fixture
def hits(odd_dir):
    return read_table_rows(odd_dir, "web_hits")


def sort_by_arrival(hits):
    return sorted(hits, key=lambda hit: hit[3])


def get_late_hit_ids(hits, max_delay):
    return {
        (hit_id,)
        for hit_id, _, event_time, logged_at, *_ in hits
        if event_time and logged_at > event_time + max_delay
    }


def test_key_totals(spark, odd_dir, tmp_path, monkeypatch):
    feeder = StreamFeeder(spark, tmp_path, "count_pairs", totals.KeyTotals)
    result_df = feeder.deliver_in_thirds(
        read_table_rows(odd_dir, "count_pairs")[::-1], monkeypatch
    )
    assert_matches_sql(result_df, streams.STREAM_KEY_TOTALS_SQL, odd_dir)


def test_latest_hits(spark, odd_dir, hits, tmp_path, monkeypatch):
    feeder = StreamFeeder(spark, tmp_path, "web_hits", traffic.LatestHits)
    result_df = feeder.deliver_in_thirds(hits[::-1], monkeypatch)
    assert_matches_sql(result_df, streams.STREAM_LATEST_HIT_UPSERT_SQL, odd_dir)


def test_windowed_traffic(spark, odd_dir, hits, tmp_path, monkeypatch):
    feeder = StreamFeeder(spark, tmp_path, "web_hits", traffic.WindowedTraffic)
    result_df = feeder.deliver_in_thirds(sort_by_arrival(hits) + hits[:50], monkeypatch)
    assert_matches_sql(result_df, streams.STREAM_WINDOWED_TRAFFIC_SQL, odd_dir)
    rejected_ids = get_late_hit_ids(hits, timedelta(hours=1)) | {
        hit[:1] for hit in hits if not hit[2]
    }
    assert_same_rows(feeder.job.set_aside.read(spark).select("hit_id"), rejected_ids)


def test_visitor_sessions(spark, odd_dir, hits, tmp_path, monkeypatch):
    feeder = StreamFeeder(spark, tmp_path, "web_hits", traffic.VisitorSessions)
    result_df = feeder.deliver_in_thirds(
        sort_by_arrival(hits) + hits[:50], monkeypatch, after_moves=2
    )
    assert_matches_sql(result_df, streams.STREAM_VISITOR_SESSIONS_SQL, odd_dir)
    late_ids = get_late_hit_ids(hits, timedelta(days=1))
    assert_same_rows(feeder.job.too_late.read(spark).select("hit_id"), late_ids)


def test_late_hit_merges_two_sessions(spark, tmp_path):
    def make_hit(minutes):
        return (
            minutes,
            "c",
            NOON + timedelta(minutes=minutes),
            NOON + timedelta(hours=9),
            *[None] * 7,
        )

    feeder = StreamFeeder(spark, tmp_path, "web_hits", traffic.VisitorSessions)
    feeder.deliver([make_hit(0), make_hit(60)])
    assert feeder.job.result(spark).count() == 2
    feeder.deliver([make_hit(30), make_hit(60)])
    assert collect_rows(feeder.job.result(spark)) == [
        ("c", NOON, NOON + timedelta(hours=1), 3)
    ]


def test_out_of_order_hits_are_counted_exactly_once(spark, tmp_path, monkeypatch):
    event_times = [
        datetime(1970, 1, 1),
        NOON,
        NOON - timedelta(hours=5),
        datetime(1969, 12, 31),
    ]
    hits = [
        (n, "c", event_time, event_time, *[None] * 7)
        for n, event_time in enumerate(event_times)
    ]
    for job_class, rows_per_hit in (
        (traffic.WindowedTraffic, 4),
        (traffic.VisitorSessions, 1),
    ):
        feeder = StreamFeeder(
            spark, tmp_path / job_class.__name__, "web_hits", job_class
        )
        feeder.deliver(hits[:2])
        feeder.deliver_with_a_crash(hits[1:], monkeypatch, after_moves=3)
        feeder.deliver(hits)
        assert collect_rows(feeder.job.result(spark).select("hits")) == [
            (1,)
        ] * rows_per_hit * len(hits)


@pytest.mark.parametrize(("delivery_bytes", "batches"), [(1 << 30, 3), (20_000, 4)])
def test_backfill_splits_identical_same_day_rows_across_batches(
    spark, tmp_path, delivery_bytes, batches
):
    tables_dir = write_tables(tmp_path, count_pairs=[("k", 1, NOON.date())] * 3000)
    job = totals.KeyTotals(f"{tmp_path}/job")
    history_df = load_table(spark, tables_dir, "count_pairs")
    backfill(
        job, history_df, "load_day", f"{tmp_path}/inbox", delivery_bytes=delivery_bytes
    )
    assert collect_rows(job.result(spark)) == [("k", 3000, 3000, NOON.date())]
    assert len(list(tmp_path.glob("job/totals/changes/batch_id=*"))) == batches
    assert (
        len(list(tmp_path.glob("inbox/*/*.parquet")))
        >= spark.sparkContext.defaultParallelism
    )
    assert "RocksDB" in (tmp_path / "job/checkpoint/offsets/0").read_text()
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONFIG)


def test_daily_export_recovers_from_crash_during_publish(
    spark, odd_dir, hits, tmp_path, monkeypatch
):
    feeder = StreamFeeder(spark, tmp_path, "web_hits", files.DailyPairExport)
    result_df = feeder.deliver_in_thirds(hits[::-1], monkeypatch, after_moves=3)
    assert_matches_sql(result_df, streams.STREAM_EXPORT_PAIRS_SQL, odd_dir)
    before_replay = snapshot_tree(tmp_path / "job/days")
    feeder.deliver(hits)
    assert snapshot_tree(tmp_path / "job/days") == before_replay


def expected_ingest_report(data_dir, path_pattern):
    return [
        (
            (path, True, len(parsed.records), sum(n for _, n in parsed.records))
            if naive_files.is_valid_count_file(parsed)
            else (path, False, 0, 0)
        )
        for path, parsed in parse_matching_files(data_dir, path_pattern).items()
    ]


def test_file_ingest_reads_only_its_source_directories(spark, data_dir):
    expected = expected_ingest_report(data_dir, "/data/(counts|inbox)/.*")
    assert_same_rows(streams.stream_sequence_file_ingest(spark, data_dir), expected)


def test_file_ingest(spark, odd_dir, tmp_path, monkeypatch):
    feeder = StreamFeeder(spark, tmp_path, "seq_files", files.FileIngest)
    result_df = feeder.deliver_in_thirds(
        read_table_rows(odd_dir, "seq_files"), monkeypatch
    )
    expected = expected_ingest_report(odd_dir, ".*")
    assert_same_rows(result_df, expected)
    quarantined_df = (
        feeder.job.quarantine.read(spark).where("reason != ''").select("file_path")
    )
    assert_same_rows(quarantined_df, [row[:1] for row in expected if not row[1]])


def test_upsert_table_reads_only_latest_snapshot_and_later_changes(spark, tmp_path):
    table = UpsertTable(
        str(tmp_path), "key string, value long", ["key"], snapshot_every=2
    )
    assert table.read(spark).collect() == []
    batches = [
        [("a", 1, False), ("b", 1, False), ("c", 1, False)],
        [("a", 0, True)],
        [("b", None, False)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(
            spark.createDataFrame(rows, "key string, value long, is_deleted boolean"),
            batch_id,
        )
    assert_same_rows(table.read(spark), [("b", None), ("c", 1)])
    scanned_dirs = {
        tuple(path.split("/")[-3:-1]) for path in table.read(spark).inputFiles()
    }
    assert scanned_dirs == {("snapshots", "batch_id=1"), ("changes", "batch_id=2")}

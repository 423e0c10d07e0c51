"""Tests for reading and writing SequenceFiles through Spark. All corrupt files are synthetic."""

import os
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from kvflow import audit_files, export_pairs, read_pairs, read_sound_pairs, write_pairs
from kvflow.formats.codecs import ALL_CODECS, CODEC_CLASSES
from kvflow.formats.sequence_format import READABLE_CLASSES, TYPED_BYTES
from kvflow.operators import maintenance
from kvflow.sources import filesystem, inputs, sequence_sink
from kvflow.sources.sequence_audit import read_numbered_pairs
from tests.support import naive_files
from tests.support.naive_files import Map, build_sequence_file, encode
from tests.support.tables import assert_same_rows, physical_plan, collect_rows
from tests.support.trees import fail_first_task_attempt, make_tree, snapshot_tree

COUNTS_SCHEMA = "key string, value long"
LETTER_COUNTS = [("a", 10), ("b", 7), ("c", 15), ("d", 11)]


@pytest.fixture
def letters(spark):
    return spark.createDataFrame(LETTER_COUNTS, COUNTS_SCHEMA).coalesce(2)


def read_stored_records(directory):
    parts = [
        naive_files.parse(path.read_bytes())
        for path in sorted(directory.glob("part-*"))
    ]
    assert {part.status for part in parts} == {"sound"}
    return [record for part in parts for record in part.records]


def test_round_trip(spark, letters, tmp_path):
    assert write_pairs(letters, tmp_path / "out") == str(tmp_path / "out")
    assert sorted(os.listdir(tmp_path / "out")) == [
        "_SUCCESS",
        "part-r-00000",
        "part-r-00001",
    ]
    assert os.listdir(tmp_path) == ["out"]
    assert read_stored_records(tmp_path / "out") == LETTER_COUNTS
    assert_same_rows(read_pairs(spark, f"file://{tmp_path}/out"), LETTER_COUNTS)


def test_numbers_are_widened_and_structs_become_lists(spark, tmp_path):
    schema = "key struct<a:byte,b:float>, value map<string,array<decimal(10,2)>>"
    write_pairs(
        spark.createDataFrame([((1, 1.5), {"x": [Decimal("1.25")]})], schema),
        tmp_path / "out",
    )
    assert read_stored_records(tmp_path / "out") == [([1, 1.5], Map([("x", [1.25])]))]


def test_empty_dataframe_round_trip(spark, letters, tmp_path):
    assert (
        read_pairs(spark, write_pairs(letters.limit(0), tmp_path / "out")).collect()
        == []
    )


@pytest.mark.parametrize(
    ("columns", "error", "message"),
    [
        (["key", "value", "1"], ValueError, "exactly a key and a value"),
        (["key"], ValueError, "exactly a key and a value"),
        (["key", "array(struct(now() AS seen)) AS visits"], TypeError, "visits.seen"),
        (["key", "array(nullif(value, 7))"], PythonException, "cannot hold null"),
    ],
)
def test_rejected_write_leaves_no_output(letters, tmp_path, columns, error, message):
    with pytest.raises(error, match=message):
        write_pairs(letters.selectExpr(*columns), tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_existing_target_is_not_overwritten(letters, tmp_path):
    before = snapshot_tree(
        make_tree(tmp_path, {"out/old": b"old", "file": b"", "empty": None})
    )
    for name in ("out", "file", "empty"):
        with pytest.raises(FileExistsError, match=name):
            export_pairs(letters, tmp_path / name, set_aside=tmp_path / "aside")
    assert snapshot_tree(tmp_path) == before


def test_rows_with_nulls_can_be_quarantined(spark, tmp_path):
    pairs_df = spark.createDataFrame([("a", 1), (None, 2), ("c", None)], COUNTS_SCHEMA)
    export_pairs(pairs_df, tmp_path / "out", set_aside=tmp_path / "aside")
    assert read_stored_records(tmp_path / "out") == [("a", 1)]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "aside")), [(None, 2), ("c", None)]
    )


@pytest.mark.parametrize("stores_without_rename", [(), ("local",)])
def test_retried_tasks_write_each_record_once(
    spark, tmp_path, monkeypatch, stores_without_rename
):
    monkeypatch.setattr(
        filesystem, "_STORES_WITHOUT_FOLDER_RENAME", stores_without_rename
    )
    pairs_df = spark.range(0, 45_000, 1, 3).selectExpr("id", "-id AS negated")
    write_pairs(fail_first_task_attempt(pairs_df), tmp_path / "out")
    assert len(os.listdir(tmp_path / "out")) == 4
    assert read_stored_records(tmp_path / "out") == [(n, -n) for n in range(45_000)]


def test_large_file_is_split_across_tasks_and_numbered_in_order(spark, tmp_path):
    records = [(f"key {n}", n) for n in range(1, 500)]
    make_tree(tmp_path, {"large/part-r-00007": build_sequence_file(records, "record")})
    pairs_df = read_pairs(spark, tmp_path / "large", COUNTS_SCHEMA, range_bytes=1000)
    assert_same_rows(pairs_df, records)
    assert pairs_df.select(F.spark_partition_id()).distinct().count() > 1
    numbered_df = read_numbered_pairs(
        spark, tmp_path / "large", COUNTS_SCHEMA, range_bytes=1000
    )
    assert_same_rows(numbered_df, [(7, n, key, n) for key, n in records])


def test_large_input_uses_more_partitions_than_default_parallelism(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(inputs, "BYTES_PER_TASK", 500)
    records = [
        (f"key {n}", n) for n in range(30 * spark.sparkContext.defaultParallelism)
    ]
    pairs_df = read_pairs(
        spark,
        make_tree(tmp_path, {"large": build_sequence_file(records)}),
        COUNTS_SCHEMA,
    )
    assert pairs_df.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
    assert_same_rows(pairs_df, records)


def test_reads_files_directories_and_globs(spark, tmp_path):
    names = ["a/1", "a/2", "a/_3", "a/.4", "a/below/5", "b/6", "_c/7"]
    make_tree(tmp_path, {name: build_sequence_file([(name, 0)]) for name in names})
    pairs_df = read_pairs(
        spark,
        [tmp_path / "*", tmp_path / "{a,b}/[!2-5b]", tmp_path / "a/2"],
        COUNTS_SCHEMA,
    )
    assert sorted(key for key, _ in collect_rows(pairs_df)) == [
        "a/1",
        "a/1",
        "a/2",
        "a/2",
        "b/6",
        "b/6",
    ]
    with pytest.raises(FileNotFoundError, match="gone"):
        read_pairs(spark, [tmp_path / "a", tmp_path / "gone*"], COUNTS_SCHEMA)


def test_small_file_listing_does_not_trigger_broadcast_join(spark, tmp_path, configure):
    # The file listing is below the broadcast threshold, but the record data exceeds it.
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    make_tree(
        tmp_path, {"file": build_sequence_file([(f"key {n}", n) for n in range(3000)])}
    )
    joined_df = read_pairs(spark, tmp_path, COUNTS_SCHEMA).join(
        read_pairs(spark, tmp_path, COUNTS_SCHEMA), "key"
    )
    assert "Broadcast" not in physical_plan(joined_df)
    assert len(joined_df.collect()) == 3000
    assert "Broadcast" not in physical_plan(joined_df)


@pytest.mark.parametrize(
    "content",
    [
        b"",
        build_sequence_file(LETTER_COUNTS)[:-1],
        build_sequence_file([("a", 1.5)]),
        build_sequence_file([], classes=(naive_files.TEXT_WRITABLE,) * 2),
    ],
)
def test_invalid_file_fails_job_with_file_name_in_error(spark, tmp_path, content):
    make_tree(
        tmp_path, {"good": build_sequence_file(LETTER_COUNTS), "culprit": content}
    )
    with pytest.raises(PythonException, match="culprit"):
        read_pairs(spark, tmp_path, COUNTS_SCHEMA).count()


def test_error_in_last_split_quarantines_whole_file(spark, tmp_path):
    valid_content = build_sequence_file(LETTER_COUNTS * 20)
    make_tree(
        tmp_path,
        {
            "in/good": valid_content,
            "in/cut": valid_content[:-1],
            "in/real": build_sequence_file([*LETTER_COUNTS * 20, ("a", 0.5)]),
        },
    )
    overlapping_paths = [tmp_path / "in", tmp_path / "in/good"]
    valid_df = read_sound_pairs(
        spark,
        overlapping_paths,
        COUNTS_SCHEMA,
        tmp_path / "quarantine",
        range_bytes=300,
    )
    assert_same_rows(valid_df.drop("path"), LETTER_COUNTS * 40)
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).where(
        "reason != ''"
    )
    expected = [
        (f"{tmp_path}/in/cut", "damaged"),
        (f"{tmp_path}/in/real", "other_types"),
    ]
    assert_same_rows(quarantined_df.drop("reason"), expected)
    audit_df = audit_files(spark, overlapping_paths, range_bytes=300).select(
        "status", "records"
    )
    assert_same_rows(audit_df, [("sound", 80), ("sound", 81), ("damaged", None)])


@pytest.mark.parametrize(
    ("stored", "inferred", "read"),
    [
        ([1, 2**40], "bigint", [1, 2**40]),
        ([1, 2.5], "double", [1.0, 2.5]),
        ([[[1, 2], Map([])], Map([])], "array<array<bigint>>", [[[1, 2], []], []]),
        (
            [["a", 1], ["b", 0.5]],
            "struct<_1:string,_2:double>",
            [("a", 1.0), ("b", 0.5)],
        ),
        (
            [Map([("x", True), ("x", False)]), []],
            "map<string,boolean>",
            [[("x", False)], []],
        ),
    ],
)
def test_schema_is_inferred_from_all_files(spark, tmp_path, stored, inferred, read):
    make_tree(
        tmp_path,
        {str(n): build_sequence_file([(n, value)]) for n, value in enumerate(stored)},
    )
    pairs_df = read_pairs(spark, tmp_path)
    assert pairs_df.dtypes == [("key", "bigint"), ("value", inferred)]
    assert_same_rows(pairs_df, enumerate(read))


def test_mixed_key_types_require_raw_mode(spark, tmp_path):
    make_tree(tmp_path, {"mixed": build_sequence_file([(1, 0), ("1", 0), (1, 0)])})
    with pytest.raises(TypeError, match="raw=True"):
        read_pairs(spark, tmp_path)
    counts_df = read_pairs(spark, tmp_path, raw=True).groupBy("key").count()
    assert_same_rows(counts_df, [(encode(1), 2), (encode("1"), 1)])


LAYOUTS = [
    ("none", "zlib"),
    ("record", "zlib"),
    ("record", "gzip"),
    ("block", "zlib"),
    ("block", "bzip2"),
]
FRAMED_LAYOUTS = [
    ("record", "snappy"),
    ("block", "snappy"),
    ("record", "lz4"),
    ("block", "lz4"),
]


@pytest.mark.parametrize(("compression", "codec"), LAYOUTS)
def test_hadoop_reads_files_written_by_kvflow(
    spark, letters, tmp_path, compression, codec
):
    # Alias the typed-bytes class to BytesWritable, which has the same framing and is available locally.
    jvm = spark._jvm
    bytes_class = jvm.java.lang.Class.forName("org.apache.hadoop.io.BytesWritable")
    jvm.org.apache.hadoop.io.WritableName.addName(bytes_class, TYPED_BYTES)
    path = write_pairs(letters, tmp_path / "out", compression=compression, codec=codec)
    raw_records = spark.sparkContext.sequenceFile(path).collect()
    assert sorted(raw_records) == [
        (encode(key), encode(value)) for key, value in LETTER_COUNTS
    ]


@pytest.mark.parametrize(("compression", "codec"), LAYOUTS + FRAMED_LAYOUTS)
def test_kvflow_reads_files_written_by_hadoop(spark, tmp_path, compression, codec):
    records = [("é" * (n % 150), n / 2) for n in range(2000)] + [
        ("long " * 150_000, 0.0)
    ]
    compress_key = "mapreduce.output.fileoutputformat.compress"
    spark.sparkContext.parallelize(records, 1).saveAsNewAPIHadoopFile(
        str(tmp_path / "out"),
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        conf={
            compress_key: str(compression != "none").lower(),
            f"{compress_key}.type": compression.upper(),
            f"{compress_key}.codec": CODEC_CLASSES[codec],
            "io.seqfile.compress.blocksize": "20000",
        },
    )
    read_options = {"classes": READABLE_CLASSES, "codecs": ALL_CODECS}
    assert_same_rows(
        read_pairs(spark, tmp_path / "out", range_bytes=3000, **read_options), records
    )


# Encoded values whose bytes would change if they were decoded and re-encoded.
RAW_CELLS = [
    encode(2**53 + 1),
    encode(0.5),
    encode(Map([("b", 1), ("a", 2), ("b", 3)])),
    *map(
        bytes.fromhex,
        ["01 07", "02 09", "05 3fc00000", "06 fff8000000000123", "09 0100 ff"],
    ),
]


@pytest.mark.parametrize("rewrite", ["round trip", "compaction", "conversion"])
def test_rewriting_files_preserves_record_bytes(spark, tmp_path, rewrite):
    records = list(zip(RAW_CELLS, reversed(RAW_CELLS)))
    source, target = tmp_path / "in", tmp_path / "out"
    make_tree(source, {"part": naive_files.build_file_from_encoded(records)})
    if rewrite == "round trip":
        write_pairs(read_pairs(spark, source, raw=True), target, raw=True)
    elif rewrite == "compaction":
        maintenance.compact_files(spark, source, target, F.lit("all"))
    else:
        maintenance.convert_to_typed_bytes(spark, source, target)
    parts = (
        naive_files.read_raw_records(part.read_bytes())
        for part in target.rglob("part-*")
    )
    assert sorted(record for part in parts for record in part) == sorted(records)


def test_raw_mode_rejects_malformed_values_on_read_and_write(spark, tmp_path):
    make_tree(
        tmp_path,
        {"culprit": naive_files.build_file_from_encoded([(encode(1), b"\x03\x00")])},
    )
    with pytest.raises(PythonException, match="culprit"):
        read_pairs(spark, tmp_path, raw=True).count()
    with pytest.raises(PythonException, match="cut short"):
        write_pairs(spark.sql("SELECT X'0201', X'0300'"), tmp_path / "out", raw=True)


def test_large_directory_is_compacted_into_multiple_files(spark, tmp_path):
    content = build_sequence_file(LETTER_COUNTS * 5)
    files = {f"in/big/{n}": content for n in range(30)} | {"in/small/0": content}
    before = snapshot_tree(make_tree(tmp_path, files) / "in")
    partition_col = F.split_part("path", F.lit("/"), F.lit(-2))
    maintenance.compact_files(
        spark,
        tmp_path / "in/*",
        tmp_path / "out",
        partition_col,
        COUNTS_SCHEMA,
        5 * len(content),
    )
    assert 1 < len(list(tmp_path.glob("out/big/part-*"))) <= 6
    assert sorted(read_stored_records(tmp_path / "out/big")) == sorted(
        LETTER_COUNTS * 150
    )
    assert sorted(os.listdir(tmp_path / "out/small")) == ["_SUCCESS", "part-r-00000"]
    assert snapshot_tree(tmp_path / "in") == before


def test_small_directories_share_compaction_tasks(spark, tmp_path, monkeypatch):
    task_counts = []

    def record_task_count(splits, num_tasks, *group_cols):
        task_counts.append(num_tasks)
        return inputs.deal_out(splits, num_tasks, *group_cols)

    monkeypatch.setattr(maintenance, "deal_out", record_task_count)
    files = {
        f"in/{n}/{name}": build_sequence_file([("a", n)])
        for n in range(100)
        for name in "xy"
    }
    make_tree(tmp_path, files | {"in/no_records/x": build_sequence_file([])})
    partition_col = F.split_part("path", F.lit("/"), F.lit(-2))
    maintenance.compact_files(
        spark, tmp_path / "in/*", tmp_path / "out", partition_col, COUNTS_SCHEMA
    )
    assert task_counts == [max(4, spark.sparkContext.defaultParallelism)]
    assert len(list(tmp_path.glob("out/*/part-*"))) == 100
    assert not (tmp_path / "out/no_records").exists()
    assert all(
        read_stored_records(tmp_path / f"out/{n}") == 2 * [("a", n)] for n in range(100)
    )


def write_partitioned_batch(output_dir, keys, values, partitions, **layout_options):
    """Write one batch as a single task attempt and return the stored records by partition."""
    batch = pa.record_batch({"key": keys, "value": values, "folder": partitions})
    files = sequence_sink.FileLayout(**layout_options).write_attempt(
        [batch], str(output_dir), divided=True
    )
    return {
        name: naive_files.parse(filesystem.read_bytes(path)).records
        for name, path in files.items()
    }


def test_batch_is_validated_once_regardless_of_partition_count(tmp_path, monkeypatch):
    validated_lengths = []
    monkeypatch.setattr(
        sequence_sink,
        "check_column",
        lambda column: validated_lengths.append(len(column)),
    )
    keys = [encode("a")] * 60
    values = [encode(n % 20) for n in range(60)]
    stored = write_partitioned_batch(
        tmp_path, keys, values, [str(n % 20) for n in range(60)], raw=True
    )
    assert stored == {str(n): 3 * [("a", n)] for n in range(20)}
    assert validated_lengths == [60, 60]


def test_partitioned_write_preserves_null_empty_and_duplicate_records(tmp_path):
    keys = [None, "", "a", "a"]
    values = [1 << 40, None, 1, 1]
    stored = write_partitioned_batch(
        tmp_path, keys, values, ["x", "y", "x", "x"], null_text="NA"
    )
    assert stored == {"x": [("NA", 1 << 40), ("a", 1), ("a", 1)], "y": [("", "NA")]}


@pytest.mark.parametrize(
    ("value", "name", "fault"),
    [(encode(1), None, ValueError)],
)
def test_single_invalid_record_fails_partitioned_write(tmp_path, value, name, fault):
    with pytest.raises(fault):
        write_partitioned_batch(
            tmp_path, [encode("a")] * 2, [encode(1), value], ["x", name], raw=True
        )


def test_load_overwrites_only_matching_partition_and_backs_up_old_files(
    spark, tmp_path
):
    table_path = tmp_path / "table"
    schema = "n long, day string"
    maintenance.load_partitions(
        spark.createDataFrame([(1, "a"), (2, "b")], schema), table_path, "day"
    )
    day_a_before = snapshot_tree(table_path / "day=a")
    day_b_before = snapshot_tree(table_path / "day=b")
    maintenance.load_partitions(
        spark.createDataFrame([(3, "b")], schema), table_path, "day"
    )
    assert_same_rows(spark.read.parquet(str(table_path)), [(1, "a"), (3, "b")])
    assert snapshot_tree(table_path / "day=a") == day_a_before
    assert [
        snapshot_tree(backup) for backup in table_path.glob("_replaced/*/day=b")
    ] == [day_b_before]


def test_each_delivery_is_merged_once_regardless_of_arrival_order(spark, tmp_path):
    def merge(rows, output, previous=None):
        deliveries_df = spark.createDataFrame(rows, f"{COUNTS_SCHEMA}, delivery int")
        return maintenance.merge_totals(
            deliveries_df, tmp_path / output, previous and previous.path
        )

    first = merge([("a", 1, 2), ("b", 1, 2)], "first")
    second = merge([("a", 1, 2), ("b", 5, 1), ("c", 0, 1)], "second", first)
    expected = [
        ("a", (1, 1, "kept")),
        ("b", (2, 6, "updated")),
        ("c", (1, 0, "inserted")),
    ]
    assert_same_rows(second.read(), expected)
    assert first.read().count() == 2

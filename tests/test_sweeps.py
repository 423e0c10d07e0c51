"""Tests for jobs over parameter sweep files, checked against the reference reader."""

import gc
import hashlib
import math
import re

from kvflow.operators.steps import combine_pairs
from kvflow.plans import sweeps
from tests.support import naive_files
from tests.support.stored_files import group_values_by_key
from tests.support.tables import assert_same_rows, read_table_rows


def load_sweep_cells(data_dir):
    return [
        (path.split("/")[3], key, value)
        for path, _, content in read_table_rows(data_dir, "sweep_files")
        if re.fullmatch("/data/sweeps/[^/_.][^/]*/[^/_.][^/]*", path)
        for key, value in naive_files.read_raw_records(content)
    ]


def test_recompression_preserves_record_bytes(spark, data_dir):
    expected = [
        (sweep, k.hex(), hashlib.sha256(v).hexdigest())
        for sweep, k, v in load_sweep_cells(data_dir)
    ]
    assert_same_rows(sweeps.recompress_sequence_files(spark, data_dir), expected)


def test_equivalent_nested_key_encodings_are_grouped_together(spark, data_dir):
    def normalize_float(x):
        return math.nan if math.isnan(x) else x + 0.0

    def normalize_key(model, grid, settings):
        entries = sorted(
            (name, normalize_float(x)) for name, x in dict(settings.entries).items()
        )
        return (
            model,
            tuple(map(normalize_float, grid if isinstance(grid, list) else [])),
            tuple(entries),
        )

    runs_by_key = group_values_by_key(
        (normalize_key(*naive_files.decode(key)), naive_files.decode(value))
        for _, key, value in load_sweep_cells(data_dir)
    )
    expected = []
    for key, runs in runs_by_key.items():
        best_score = max(
            (score for _, score, _ in runs if score == score), default=math.nan
        )
        best_run = min(
            run
            for run, score, _ in runs
            if score == best_score or best_score != best_score
        )
        expected.append((*key, len(runs), normalize_float(best_score), best_run))
    result = sweeps.reduce_function_by_nested_key(spark, data_dir).toArrow()
    assert_same_rows(result, expected, 0)
    assert not re.search(r"-0\.0\b", str(result.drop_columns("model").to_pylist()))


def test_combiner_limits_nested_keys_held_as_python_objects(spark):
    def count_live_keys(key, values):
        first_items = (obj[0] for obj in gc.get_objects() if type(obj) is list and obj)
        yield key, sum(type(item) is float and item == 0.25 for item in first_items)

    pairs_df = spark.range(0, 50_000, 1, 1).selectExpr("array(0.25D, id % 2)", "id")
    assert (
        0
        < max(row.value for row in combine_pairs(pairs_df, count_live_keys).collect())
        < 10_000
    )

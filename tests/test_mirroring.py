"""Tests for syncing a backup directory tree with its source."""

import hashlib
import os

import pytest

from kvflow import apply_plan, compare_trees
from kvflow.plans import listings
from kvflow.session import materialize
from tests.support.tables import assert_same_rows, read_table_rows
from tests.support.trees import make_tree, snapshot_tree


def test_backup_job_matches_in_memory_reference(spark, data_dir):
    source, backup = (
        {
            path: (kind, mtime, data or b"")
            for path, kind, mtime, data in read_table_rows(data_dir, name)
        }
        for name in ("dfs_files", "backup_files")
    )

    def action_for(path):
        kind, mtime, data = source[path]
        if path not in backup:
            return "copy" if kind == "file" else "create"
        if kind != backup[path][0]:
            return "conflict"
        is_stale = backup[path][1] < mtime or len(backup[path][2]) != len(data)
        return "replace" if kind == "file" and is_stale else "keep"

    expected = [
        (path, "extra", "none", None, None, None)
        for path in backup.keys() - source.keys()
    ]
    for path in source:
        kind, _, data = (backup if action_for(path) == "keep" else source)[path]
        digest = hashlib.sha256(data).hexdigest() if kind == "file" else None
        expected.append((path, action_for(path), kind, len(data), digest, "keep"))
    assert_same_rows(listings.apply_backup_copy_plan(spark, data_dir), expected)


def test_apply_plan_archives_displaced_entries_and_is_idempotent(spark, tmp_path):
    source = make_tree(
        tmp_path / "source", {"a/b": b"new", "c": b"file", "d": b"longer"}
    )
    target = make_tree(
        tmp_path / "target", {"a": b"file", "c/x/y": b"deep", "d": b"old", "e": b""}
    )
    expected = snapshot_tree(source)
    original_target = snapshot_tree(target)
    plan = materialize(compare_trees(spark, source, target))
    with pytest.raises(ValueError, match="outside"):
        apply_plan(plan, source, target, target / "displaced")
    for _ in range(2):
        apply_plan(plan, source, target, tmp_path / "displaced")
        assert snapshot_tree(source) == snapshot_tree(target) == expected
        assert snapshot_tree(tmp_path / "displaced") == original_target
    assert sorted(os.listdir(tmp_path)) == ["displaced", "source", "target"]

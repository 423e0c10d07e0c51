"""Tests for manifest-driven renames: chains, swaps, rejected requests, and crash recovery."""

import os
import random

import pytest

from kvflow import rename_paths, resume_renames
from kvflow.operators import renaming
from kvflow.operators.renaming import RenameJournal
from kvflow.session import for_each_row, create_local_df
from kvflow.sources import filesystem
from tests.support.tables import assert_same_rows
from tests.support.trees import make_tree, snapshot_tree


def manifest(spark, requests):
    return create_local_df(
        spark, [request[:2] for request in requests], "source string, target string"
    )


def make_named_files(root, names):
    return make_tree(root, {name: name.encode() for name in names})


def test_chains_and_swaps_move_whole_directories_without_copying(spark, tmp_path):
    entries = {
        "a/.hidden": b"1",
        "a/empty": None,
        "b": b"2",
        "v1": b"3",
        "v2": b"4",
        "same": b"5",
    }
    root = make_tree(tmp_path / "tree", entries)
    before = (root / "b").stat()
    requests = [("/a", "/b"), ("/b/", "/x/../a"), ("/v1", "/v2"), ("/v2", "/old/v3")]
    requests += [("/same", "/same"), ("/a", "/b")]
    outcomes = rename_paths(manifest(spark, requests), tmp_path / "journal", root)
    assert [row.outcome for row in outcomes.collect()] == ["renamed"] * 5
    assert snapshot_tree(root) == {
        **{"a": b"2", "b": None, "b/.hidden": b"1", "b/empty": None},
        **{"v2": b"3", "old": None, "old/v3": b"4", "same": b"5"},
    }
    after = (root / "a").stat()
    assert (after.st_ino, after.st_mtime_ns) == (before.st_ino, before.st_mtime_ns)


def test_rejected_requests_leave_files_unchanged(spark, tmp_path):
    root = make_named_files(tmp_path, [*"abcdefghijklm", "dir/inner", "other/inner"])
    before = snapshot_tree(root)
    requests = [
        (None, "/n0", "invalid"),
        ("/a", None, "invalid"),
        ("/", "/n1", "invalid"),
        ("/a", "/journal", "invalid"),
        ("/gone", "/a", "missing_source"),
        ("/b", "/a/below", "bad_target"),
        ("/dir", "/dir/itself", "bad_target"),
        ("/b", "/" + "n" * 256, "bad_target"),
        ("/c", "/dir", "target_exists"),
        ("/d", "/c", "target_exists"),
        ("/e", "/n2", "conflict"),
        ("/e", "/n3", "conflict"),
        ("/f", "/e", "target_exists"),
        ("/g", "/n4", "conflict"),
        ("/h", "/n4", "conflict"),
        ("/other/inner", "/n5", "conflict"),
        ("/i", "/moved/i", "conflict"),
        ("/other", "/moved", "renamed"),
        ("/dir/inner", "/dir/INNER", "renamed"),
    ]
    assert_same_rows(
        rename_paths(manifest(spark, requests), root / "journal", root), requests
    )
    moved = {"other": "moved", "other/inner": "moved/inner", "dir/inner": "dir/INNER"}
    after = {
        name: content
        for name, content in snapshot_tree(root).items()
        if "journal" not in name
    }
    assert after == {moved.get(name, name): content for name, content in before.items()}


def test_long_chains_and_cycles_match_sequential_reference(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(renaming, "ENTRIES_PER_LOT", 7)
    rng = random.Random(4)
    names = [f"f{n}" for n in range(300)]
    existing = set(rng.sample(names, 294))
    requested = dict(rng.sample(list(zip(names, rng.sample(names, 300))), 294))
    accepted = {
        source: target for source, target in requested.items() if source in existing
    }
    while blocked := [
        s for s, t in accepted.items() if t in existing and t not in accepted
    ]:
        del accepted[blocked[0]]
    assert 30 < len(accepted) < 260

    root = make_named_files(tmp_path / "tree", existing)
    manifest_df = manifest(
        spark, [(f"/{source}", f"/{target}") for source, target in requested.items()]
    )
    renamed_df = rename_paths(manifest_df, tmp_path / "journal", root).where(
        "outcome = 'renamed'"
    )
    assert_same_rows(
        renamed_df.select("source"), [(f"/{source}",) for source in accepted]
    )
    assert snapshot_tree(root) == {
        accepted.get(name, name): name.encode() for name in existing
    }


def test_resume_renames_exactly_once_after_interruption_in_either_pass(
    spark, tmp_path, monkeypatch
):
    root = make_named_files(tmp_path / "tree", map(str, range(20)))
    moves = {n: (n + 1) % 10 if n < 10 else n + 1 for n in range(20)}
    manifest_df = manifest(
        spark, [(f"/{source}", f"/{target}") for source, target in moves.items()]
    )
    journal = RenameJournal.begin(manifest_df, tmp_path / "journal", root)
    rows_before_interrupt = [7, 99, None, 9, 99, None]
    recorded_calls = []

    def interrupting_for_each_row(rows, action):
        recorded_calls.append((rows, action))
        row_limit = rows_before_interrupt.pop(0)
        for_each_row(rows.limit(row_limit or 99), action)
        if row_limit:
            raise InterruptedError

    monkeypatch.setattr(renaming, "for_each_row", interrupting_for_each_row)
    for _ in range(4):
        with pytest.raises(InterruptedError):
            resume_renames(spark, journal.folder)
    for _ in range(2):
        assert resume_renames(spark, journal.folder).count() == 20
    with pytest.raises(Exception, match="FileNotFoundError"):
        for_each_row(*recorded_calls[0])
    assert snapshot_tree(root) == {
        str(target): b"%d" % source for source, target in moves.items()
    }


def test_concurrently_created_target_is_not_overwritten(spark, tmp_path):
    root = make_named_files(tmp_path / "tree", "a")
    journal = RenameJournal.begin(
        manifest(spark, [("/a", "/b")]), tmp_path / "journal", root
    )
    before = snapshot_tree(make_named_files(root, "b"))
    with pytest.raises(Exception, match="Refusing to overwrite"):
        journal.finish()
    assert snapshot_tree(root) == before


def test_rejects_invalid_journal_paths_and_unsupported_stores(
    spark, tmp_path, monkeypatch
):
    with pytest.raises(FileExistsError):
        rename_paths(manifest(spark, []), tmp_path)
    with pytest.raises(FileNotFoundError, match="no journal"):
        resume_renames(spark, tmp_path)
    monkeypatch.setattr(filesystem, "store_type", lambda _: "s3")
    with pytest.raises(OSError, match="without copying"):
        rename_paths(manifest(spark, []), tmp_path / "journal")
    assert not os.listdir(tmp_path)

"""Tests for Merkle manifests against a naive reference implementation."""

from dataclasses import replace

import pytest

from kvflow.llm.jobs import read_table
from kvflow.llm.merkle import build_manifest, read_manifest
from kvflow.session import create_local_df, temporary_tables
from tests.llm import naive_merkle
from tests.llm.corpus import stored, with_conflicting_columns
from tests.llm.naive_merkle import digest
from tests.support.tables import assert_same_rows, collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def expected_proofs(rows, fanout=16):
    return [(row[0], *rest) for row, *rest in naive_merkle.manifest(rows, fanout)]


def test_proofs_match_reference(spark, corpus_dir):
    manifest = build_manifest(
        with_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    )
    expected = expected_proofs(stored(corpus_dir, "documents"))
    assert_same_rows(manifest.proofs(), expected)
    assert manifest.root() == (expected[0][3] if expected else None)


def test_single_leaf_equals_subroot_and_root(spark):
    manifest = build_manifest(create_local_df(spark, [(-7, "é", None, "", 1)], SCHEMA))
    leaf = digest("2:-7", "0:", "-", "1:1", "2:é")
    assert collect_rows(manifest.proofs()) == [(-7, leaf, leaf, leaf, [])]
    assert collect_rows(manifest.subroots()) == [("", leaf)]


@pytest.mark.parametrize("fanout", [2, 3])
def test_varying_tree_heights_with_skewed_source(spark, as_if_large, fanout):
    # The last two sources would sort in the opposite order if compared by UTF-16 code units.
    source_sizes = {None: 4, "": 1, "a": 3, "hot": 28, "～": 2, "\U0001f600": 9}
    rows = [
        (7 * n % 29, f"{n}", "aa", source, 1)
        for source in source_sizes
        for n in range(source_sizes[source])
    ]
    manifest = build_manifest(create_local_df(spark, rows, SCHEMA), fanout=fanout)
    assert_same_rows(manifest.proofs(), expected_proofs(rows, fanout))


def test_only_unchanged_rows_pass_verification(spark):
    rows = [(n % 30 or None, f"text {n}", "aa", f"s{n % 2}", 6) for n in range(40)]
    changed_rows = [
        (1, "Text 1", "aa", "s1", 6),
        (2, "text 2", None, "s0", 6),
        (3, "text 3", "aa", "s0", 6),
        (None, None, None, None, None),
        (99, "text 1", "aa", "s1", 6),
    ]
    manifest = build_manifest(create_local_df(spark, rows, SCHEMA))
    input_df = with_conflicting_columns(
        create_local_df(spark, [*rows, rows[5], *changed_rows], SCHEMA)
    )
    results = manifest.verify(input_df).collect()
    expected = [(row[0], True) for row in [*rows, rows[5]]] + [
        (row[0], False) for row in changed_rows
    ]
    assert_same_rows([(row.doc_id, row.verified) for row in results], expected)

    failures_by_id = {row.doc_id: row for row in results if not row.verified}
    assert failures_by_id[99][1:] == (*[None] * 5, False)
    for row in changed_rows[:-1]:
        failure = failures_by_id[row[0]]
        assert failure.folded_root == naive_merkle.fold(
            naive_merkle.leaf_of(row), failure.proof
        )
        assert failure.root == naive_merkle.fold(failure.leaf, failure.proof)


def test_written_manifest_is_readable_after_temporary_table_cleanup(spark, tmp_path):
    rows = [(n or None, f"text {n}", "aa", "s" if n % 3 else None, 6) for n in range(7)]
    with temporary_tables():
        manifest = build_manifest(create_local_df(spark, rows, SCHEMA), fanout=3)
        root = manifest.root()
        path = manifest.write(tmp_path / "version [1]")
        with pytest.raises(FileExistsError):
            manifest.write(path)
    assert_same_rows(
        read_manifest(spark, path, root).proofs(), expected_proofs(rows, 3)
    )
    with pytest.raises(ValueError, match=root):
        read_manifest(spark, path, digest("another dataset"))
    with pytest.raises(FileNotFoundError, match="no complete manifest"):
        read_manifest(spark, tmp_path)


def test_changes_between_two_versions(spark, tmp_path):
    def build_version(*rows):
        documents = [(doc_id, text, "aa", source, 1) for source, doc_id, text in rows]
        return build_manifest(
            with_conflicting_columns(create_local_df(spark, documents, SCHEMA))
        )

    shared_rows = [
        ("same", 1, "a"),
        ("same", 2, None),
        ("s", 3, "b"),
        (None, None, "c"),
    ]
    old = build_version(
        *shared_rows, ("s", 4, None), ("s", 5, "moved"), ("gone", 6, "d")
    )
    new = build_version(
        *shared_rows, *[shared_rows[3]] * 2, ("s", 4, ""), ("t", 5, "moved")
    )
    assert_same_rows(
        new.changes_since(old),
        [
            (None, None, 2, 0),
            ("s", 4, 1, 1),
            ("s", 5, 0, 1),
            ("t", 5, 1, 0),
            ("gone", 6, 0, 1),
        ],
    )
    assert new.changes_since(new).isEmpty()
    empty = read_manifest(spark, build_version().write(tmp_path / "empty"))
    assert empty.root() is None
    assert_same_rows(
        empty.changes_since(old).select("n_added", "n_removed"), [(0, 1)] * 7
    )
    with pytest.raises(ValueError, match="different columns"):
        new.changes_since(replace(old, columns=("text",)))

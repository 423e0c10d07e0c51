"""Tests for copying, verifying and repairing files by byte range. All corruption is synthetic."""

import os
import random
import zlib
from functools import reduce
from operator import xor

import numpy as np
import pytest

from kvflow import copy_tree, repair_copy, verify_copy
from kvflow.formats.checksums import crc_contributions
from kvflow.sources import filesystem
from tests.support.tables import assert_same_rows
from tests.support.trees import make_tree, snapshot_tree

SIZES = {
    "flipped": 1050,
    "short": 450,
    "long": 200,
    "d/gone": 150,
    ".empty": 0,
    "sound": 300,
}
FILES = {name: random.Random(name).randbytes(size) for name, size in SIZES.items()}


def test_range_crc_contributions_combine_to_file_crc():
    content = random.Random(0).randbytes(3_000_000)
    bounds = [0, 0, 1, 70_000, 2_999_999, len(content)]
    crcs = [zlib.crc32(content[start:stop]) for start, stop in zip(bounds, bounds[1:])]
    contributions = crc_contributions(
        np.array(crcs), len(content) - np.array(bounds[1:])
    )
    assert reduce(xor, contributions) == zlib.crc32(content)


def test_detects_and_repairs_only_corrupt_ranges(spark, tmp_path):
    source = make_tree(tmp_path / "source", FILES)
    target = tmp_path / "copy"
    source_snapshot = snapshot_tree(source)
    copy_tree(spark, source, target, range_bytes=100)
    assert snapshot_tree(target) == source_snapshot and sorted(
        os.listdir(tmp_path)
    ) == ["copy", "source"]

    flipped = bytearray(FILES["flipped"])
    flipped[299] ^= 1
    # Force a CRC collision: XOR with the CRC-32 polynomial changes range 7's bytes but not its CRC.
    flipped[710:715] = bytes(
        map(xor, flipped[710:715], (0x1DB710641).to_bytes(5, "little"))
    )
    assert zlib.crc32(flipped[700:800]) == zlib.crc32(FILES["flipped"][700:800])
    make_tree(
        target,
        {"flipped": flipped, "short": FILES["short"][:320], "long": FILES["long"] * 2},
    )
    (target / "d/gone").unlink()
    corrupt_ranges = {"flipped": [2, 7], "short": [3, 4], "long": [1], "d/gone": [0, 1]}
    corrupt_snapshot = snapshot_tree(target)
    intact_file_mtime = (target / "sound").stat().st_mtime_ns

    corrupt_df = verify_copy(spark, source, target, 100).where("damaged")
    assert_same_rows(
        corrupt_df.select("path", "range_index", "file_crc"),
        [
            (f"/{name}", index, zlib.crc32(flipped) if name == "flipped" else None)
            for name, indexes in corrupt_ranges.items()
            for index in indexes
        ],
    )
    assert snapshot_tree(target) == corrupt_snapshot

    expected = [
        (
            f"/{name}",
            index,
            index in corrupt_ranges.get(name, ()),
            len(chunk),
            *map(zlib.crc32, (chunk, content)),
        )
        for name, content in FILES.items()
        for index, chunk in enumerate(
            content[offset : offset + 100]
            for offset in range(0, len(content) or 1, 100)
        )
    ]
    assert_same_rows(repair_copy(spark, source, target, 100), expected)
    assert snapshot_tree(target) == snapshot_tree(source) == source_snapshot
    assert (target / "sound").stat().st_mtime_ns == intact_file_mtime


def test_resumed_copy_accepts_existing_large_file_only_if_identical(spark, tmp_path):
    make_tree(
        tmp_path,
        {"source": b"a" * 500, "equal": b"a" * 500, "other": b"a" * 499 + b"b"},
    )
    before = snapshot_tree(tmp_path)
    copy_tree(
        spark, tmp_path / "source", tmp_path / "equal", resume=True, range_bytes=100
    )
    assert verify_copy(spark, tmp_path / "source", tmp_path / "equal").first()[:3] == (
        "",
        0,
        False,
    )
    with pytest.raises(Exception, match="Refusing to overwrite"):
        copy_tree(
            spark, tmp_path / "source", tmp_path / "other", resume=True, range_bytes=100
        )
    assert snapshot_tree(tmp_path) == before


def test_verify_rejects_missing_paths_and_repair_rejects_hdfs(
    spark, tmp_path, monkeypatch
):
    for source, target in [
        (tmp_path / "gone", tmp_path),
        (tmp_path, tmp_path / "gone"),
    ]:
        with pytest.raises(FileNotFoundError, match="gone"):
            verify_copy(spark, source, target)
    monkeypatch.setattr(filesystem, "store_type", lambda _: "hdfs")
    with pytest.raises(OSError, match="a part of a file"):
        repair_copy(spark, tmp_path, tmp_path)

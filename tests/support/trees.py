"""Helpers for building small directory trees and injecting task failures."""

from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame


def make_tree(root: Path, entries: dict[str, bytes | None]) -> Path:
    """Create files under ``root`` from a path-to-content mapping; None creates a directory."""
    for name, content in entries.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        if content is None:
            path.mkdir(exist_ok=True)
        else:
            path.write_bytes(content)
    return root


def snapshot_tree(root: Path) -> dict[str, bytes | None]:
    """Return all files and directories under ``root``, in the format :func:`make_tree` accepts."""
    return {
        str(path.relative_to(root)): None if path.is_dir() else path.read_bytes()
        for path in root.rglob("*")
    }


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    return df.mapInArrow(yield_then_fail, df.schema)

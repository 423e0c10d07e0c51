"""A skew-resistant as-of join, matching each row to the latest preceding row of another table.

An inequality join would pair every row with all earlier rows for its key. Instead, both tables are
unioned and sorted by key and time, and right-side rows are forward-filled. The sorted data is split
into evenly sized partitions, so a hot key is spread across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvflow.functions.types import quoted
from kvflow.operators.ordering import fill_forward


def as_of_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    time_col: str,
    *,
    spread_by: str,
    ties: Sequence[str] = (),
    strict: bool = False,
    tolerance: Column | float | None = None,
    name: str = "match",
) -> DataFrame:
    """Add a struct column ``name`` to ``rows`` holding the as-of match from ``other``.

    The match has the same join keys ``on`` and the latest ``time_col`` at or before the row's own,
    or strictly before it if ``strict`` is set. Ties go to the greatest values in the ``ties``
    columns. The struct is null if there is no match or the match is older by more than
    ``tolerance``. Rows with a null key or time never match, on either side.

    Rows with the same key and time are still distributed across tasks by the ``spread_by`` column.
    """
    key_cols = [f"key{n}" for n in range(len(on))]
    tie_cols = [f"tie{n}" for n in range(len(ties))]
    join_cols = list(map(quoted, [*on, time_col]))
    left = rows.select(
        *join_cols, F.lit(not strict), F.hash(quoted(spread_by)), F.struct("*")
    )
    right = other.dropna(subset=join_cols)
    right = right.select(*join_cols, F.lit(strict), *map(quoted, ties), F.struct("*"))
    combined = left.toDF(*key_cols, "time", "goes_last", "spread", "row").unionByName(
        right.toDF(*key_cols, "time", "goes_last", *tie_cols, "partner"),
        allowMissingColumns=True,
    )
    filled = fill_forward(
        combined, key_cols, ["time", "goes_last", *tie_cols, "spread"], "partner"
    )

    matched_row = F.col("partner")
    if tolerance is not None:
        matched_row = F.when(
            F.col("time") - matched_row[time_col] <= tolerance, matched_row
        )
    return filled.where(F.col("row").isNotNull()).select(
        "row.*", matched_row.alias(name)
    )

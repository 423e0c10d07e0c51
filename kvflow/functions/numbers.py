"""Numeric expressions that behave the same whether or not the session runs in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(value: Column | str) -> Column:
    """Sum integers as a ``bigint``, failing the job if the total overflows 64 bits.

    Partial sums use a wider decimal type, so the result does not depend on row order.
    """
    value = F.col(value) if isinstance(value, str) else value
    total = F.sum(value.cast("decimal(38,0)"))
    overflow = F.raise_error(
        F.concat(F.lit("Sum does not fit 64 bits: "), total.cast("string"))
    )
    return F.when(total.isNotNull(), F.coalesce(total.try_cast("long"), overflow))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def is_finite(value: Column) -> Column:
    """Return whether the value is finite. Null, NaN and infinities give false."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

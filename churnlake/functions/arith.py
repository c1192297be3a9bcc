"""Null-safe arithmetic used by ratio features."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den) -> Column:
    """num / den as double; NULL when the divisor is zero or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def row_sum(cols, null_as_zero: bool = False) -> Column:
    """Sum of several columns in one row; NULLs count as 0 when asked."""
    parts = [F.coalesce(col_of(c), F.lit(0)) if null_as_zero else col_of(c) for c in cols]
    return reduce(lambda a, b: a + b, parts)

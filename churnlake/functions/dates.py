"""Date expressions for integer-encoded dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_yyyymmdd(col) -> Column:
    """``yyyyMMdd`` integer -> date; NULL when the value is no calendar date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c.cast("string"), "yyyyMMdd")


def is_valid_yyyymm(col) -> Column:
    """True when an integer reads as a real ``yyyyMM`` month."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.between(100001, 999912)
            & F.try_to_date(F.concat(c.cast("string"), F.lit("01")), "yyyyMMdd").isNotNull())


def month_key(col) -> Column:
    """Date -> integer ``yyyyMM``."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 100 + F.month(c)).cast("int")


def months_between_rounded(end, start) -> Column:
    """Calendar months between two dates, rounded half away from zero.

    Whole months when both days are equal or both are month ends, otherwise the
    month difference plus the day difference over 31 (Spark's
    ``months_between``), then rounded.
    """
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return F.round(F.months_between(e, s, roundOff=False), 0).cast("int")

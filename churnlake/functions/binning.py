"""Interval binning as a generated CASE expression.

``cut`` covers both closures a binning needs: right-closed intervals
``(a, b]`` and left-closed ones ``[a, b)``.  Values outside every interval
(and NULL) get ``other``.  Spark's ``Bucketizer`` is not used: it is always
left-closed and rejects out-of-range values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake.functions.arith import col_of


def cut(col, edges, labels, right: bool = True, other=None) -> Column:
    """Assign ``labels[i]`` to values in interval i between consecutive edges.

    An edge of ``None`` leaves that side of the interval unbounded.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    c = col_of(col)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        lower = None if lo is None else (c > F.lit(lo) if right else c >= F.lit(lo))
        upper = None if hi is None else (c <= F.lit(hi) if right else c < F.lit(hi))
        cond = lower if upper is None else (upper if lower is None else lower & upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))

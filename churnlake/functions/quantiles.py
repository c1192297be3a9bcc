"""Exact quantiles with linear interpolation, at any data size.

The quantile at probability p is the value at position (n - 1) p of the
sorted non-null values, interpolated linearly between the two neighbouring
order statistics (the definition pandas and DuckDB ``quantile_cont`` use).

Two exact strategies, chosen from a cheap first pass:

* few distinct values (play counts, ages, day counts): Spark's exact
  ``percentile`` aggregate, whose buffer is a value -> count map, so memory
  is bounded by the number of distinct values, not rows;
* many distinct values (seconds, scaled features): each needed order
  statistic is bracketed with ``percentile_approx`` and the bracket is
  narrowed recursively by counting; only a bracket of at most
  ``collect_limit`` values is ever brought to the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.ranking import rank_within_groups

DISTINCT_LIMIT = 2_000_000
COLLECT_LIMIT = 100_000
ACCURACY = 10_000


def _order_statistics(x: DataFrame, n: int, ranks: list[int],
                      collect_limit: int, accuracy: int) -> dict[int, float]:
    """Values at 0-based ``ranks`` of column ``x`` (n non-null rows)."""
    if n <= collect_limit:
        values = sorted(r[0] for r in x.collect())
        return {r: values[r] for r in ranks}
    margin = 3.0 / accuracy
    probs = []
    for r in ranks:
        p = r / max(n - 1, 1)
        probs += [max(0.0, p - margin), min(1.0, p + margin)]
    bounds = x.agg(F.percentile_approx("x", probs, accuracy).alias("b")).first()["b"]
    aggs = []
    for i in range(len(ranks)):
        lo, hi = bounds[2 * i], bounds[2 * i + 1]
        aggs += [F.count_if(F.col("x") < F.lit(lo)).alias(f"below{i}"),
                 F.count_if(F.col("x").between(F.lit(lo), F.lit(hi))).alias(f"inside{i}")]
    counts = x.agg(*aggs).first()
    out = {}
    for i, r in enumerate(ranks):
        lo, hi = bounds[2 * i], bounds[2 * i + 1]
        below, inside = counts[f"below{i}"], counts[f"inside{i}"]
        if not (below <= r < below + inside):
            # The sketch missed its guarantee; fall back to a one-sided bracket.
            lo_cond = F.lit(True) if r < below else F.col("x") >= F.lit(lo)
            hi_cond = F.lit(True) if r >= below + inside else F.col("x") <= F.lit(hi)
            sub = x.filter(lo_cond & hi_cond)
            sub_below = 0 if r < below else below
            sub_n = sub.count()
            out[r] = _order_statistics(sub, sub_n, [r - sub_below], collect_limit, accuracy)[r - sub_below]
            continue
        sub = x.filter(F.col("x").between(F.lit(lo), F.lit(hi)))
        if inside >= n:
            # Heavy ties at the ends of the bracket: count them and go on strictly between them.
            ties = sub.agg(F.count_if(F.col("x") == F.lit(lo)).alias("lo"), F.count_if(F.col("x") == F.lit(hi)).alias("hi")).first()
            if r - below < ties["lo"]:
                out[r] = float(lo)
            elif r - below >= inside - ties["hi"]:
                out[r] = float(hi)
            else:
                rank = r - below - ties["lo"]
                between = sub.filter((F.col("x") > F.lit(lo)) & (F.col("x") < F.lit(hi)))
                out[r] = _order_statistics(between, inside - ties["lo"] - ties["hi"], [rank], collect_limit, accuracy)[rank]
            continue
        out[r] = _order_statistics(sub, inside, [r - below], collect_limit, accuracy)[r - below]
    return out


def exact_quantiles(df: DataFrame, col: str, probs: list[float],
                    distinct_limit: int = DISTINCT_LIMIT,
                    collect_limit: int = COLLECT_LIMIT,
                    accuracy: int = ACCURACY) -> list[float | None]:
    """Exact linear-interpolation quantiles of ``col``; NULLs ignored.

    Returns ``None`` for every probability when the column has no values.
    """
    x = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    head = x.agg(F.count("*").alias("n"),
                 F.approx_count_distinct("x", 0.05).alias("d")).first()
    n, distinct = head["n"], head["d"]
    if n == 0:
        return [None] * len(probs)
    if distinct <= distinct_limit:
        row = x.agg(F.percentile("x", F.array(*[F.lit(float(p)) for p in probs])).alias("q")).first()
        return [float(v) for v in row["q"]]
    needed = sorted({int(math.floor((n - 1) * p)) for p in probs}
                    | {int(math.ceil((n - 1) * p)) for p in probs})
    stats = _order_statistics(x, n, needed, collect_limit, accuracy)
    out = []
    for p in probs:
        pos = (n - 1) * p
        lo, hi = int(math.floor(pos)), int(math.ceil(pos))
        out.append(stats[lo] + (stats[hi] - stats[lo]) * (pos - lo))
    return out


def size_aggregates(columns: list[str]) -> list:
    """Aggregates that size columns for ``exact_quantile_table`` (non-null and distinct counts)."""
    return [*[F.count(c).alias(f"n_{i}") for i, c in enumerate(columns)],
            *[F.approx_count_distinct(c, 0.05).alias(f"d_{i}") for i, c in enumerate(columns)]]


def exact_quantile_table(df: DataFrame, columns: list[str], probs: list[float],
                         distinct_limit: int = DISTINCT_LIMIT, sizes=None) -> dict[str, list]:
    """Exact quantiles of several columns: {column: [q(p) for p in probs]}.

    One pass sizes every column; one more pass computes all low-cardinality
    columns together.  Only high-cardinality columns take the bracket path.
    ``sizes`` is a row holding ``size_aggregates(columns)`` when a caller has
    already computed them in its own pass.
    """
    head = sizes if sizes is not None else df.agg(*size_aggregates(columns)).first()
    out: dict[str, list] = {}
    cheap = []
    for i, c in enumerate(columns):
        if head[f"n_{i}"] == 0:
            out[c] = [None] * len(probs)
        elif head[f"d_{i}"] <= distinct_limit:
            cheap.append((i, c))
        else:
            out[c] = exact_quantiles(df, c, probs, distinct_limit=distinct_limit)
    if cheap:
        parr = F.array(*[F.lit(float(p)) for p in probs])
        row = df.agg(*[F.percentile(F.col(c).cast("double"), parr).alias(f"q_{i}")
                       for i, c in cheap]).first()
        for i, c in cheap:
            out[c] = [float(v) for v in row[f"q_{i}"]]
    return out


def exact_quantiles_by_group(df: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """``keys`` and ``quantiles``, an array in the order of ``probs``, for all groups at once; NULLs ignored.

    Values are ranked within their groups over ranges of values, so no task holds a large group,
    and only the two rows around each position are kept.
    """
    rows = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("x"))
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    ranked = rank_within_groups(rows, keys, ["x"], "place").join(sizes, keys)
    position = lambda p: (F.col("n") - 1) * F.lit(float(p))
    at = lambda place: F.max(F.when(F.col("place") == place + 1, F.col("x")))
    found = ranked.groupBy(*keys, "n").agg(*[a for i, p in enumerate(probs) for a in (
        at(F.floor(position(p))).alias(f"low{i}"), at(F.ceil(position(p))).alias(f"high{i}"))])
    between = [F.col(f"low{i}") + (F.col(f"high{i}") - F.col(f"low{i}")) * (position(p) - F.floor(position(p))) for i, p in enumerate(probs)]
    return found.select(*keys, F.array(*between).alias("quantiles"))

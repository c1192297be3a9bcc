"""Data profiling: counts, null audits, value tables, distributions.

Every report is a single aggregate pass per table (many columns at once),
reshaped into long form with ``stack`` so that the report is one row per
(table, column) rather than one wide row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.dates import parse_yyyymmdd
from churnlake.functions.quantiles import exact_quantile_table, size_aggregates


def _stack(df_one_row: DataFrame, names: list[str], cols: list[str], key: str, value_cols: list[str]) -> DataFrame:
    """Turn one wide row into rows of (key, value...) with the SQL ``stack`` generator."""
    n = len(value_cols)
    parts = []
    for name, group in zip(names, cols):
        parts.append(f"'{name}'")
        parts += [f"`{c}`" for c in group]
    expr = f"stack({len(names)}, {', '.join(parts)}) as ({key}, {', '.join(value_cols)})"
    assert all(len(g) == n for g in cols)
    return df_one_row.selectExpr(expr)


def row_vs_distinct(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows against distinct msno per table."""
    frames = [df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
                     F.countDistinct("msno").alias("distinct_users"))
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count of every column of every table, with the table's row count."""
    out = None
    for name, df in tables.items():
        cols = df.columns
        wide = df.agg(F.count("*").alias("_rows"),
                      *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        long = _stack(wide, cols, [[f"_n{i}", "_rows"] for i in range(len(cols))],
                      "column_name", ["null_count", "rows"])
        long = long.select(F.lit(name).alias("table_name"), "column_name",
                           F.col("null_count").cast("bigint"), F.col("rows").cast("bigint"))
        out = long if out is None else out.unionByName(long)
    return out


def class_balance(labels: DataFrame) -> DataFrame:
    """Users per class and their percentage, rounded half away from zero."""
    counts = labels.groupBy("is_churn").agg(F.count("*").alias("users"))
    total = F.sum("users").over(Window.partitionBy())
    return counts.select("is_churn", "users",
                         F.round(100.0 * F.col("users") / total, 2).alias("pct"))


def sentinel_profile(members: DataFrame) -> DataFrame:
    """Members carrying placeholder or out-of-range values."""
    return members.agg(
        F.count("*").alias("members"),
        F.count_if(F.col("bd") == 0).alias("bd_zero"),
        F.count_if((F.col("bd") < 0) | (F.col("bd") >= 100)).alias("bd_out_of_range"),
        F.count_if(F.col("registered_via") == -1).alias("via_unknown"),
        F.count_if(F.col("gender").isNull()).alias("gender_null"))


def value_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """(table, column, value as text, rows) for every distinct value, NULL included."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as string)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, value)")
    return (long.groupBy("column_name", "value").agg(F.count("*").alias("rows"))
                .select(F.lit(table_name).alias("table_name"), "column_name", "value", "rows"))


def date_range(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Earliest and latest real date per yyyyMMdd column; unparsable values counted."""
    aggs = []
    for i, c in enumerate(columns):
        d = parse_yyyymmdd(c)
        aggs += [F.min(d).alias(f"lo{i}"), F.max(d).alias(f"hi{i}"),
                 F.count_if(F.col(c).isNotNull() & d.isNull()).alias(f"bad{i}")]
    wide = df.agg(*aggs)
    long = _stack(wide, columns, [[f"lo{i}", f"hi{i}", f"bad{i}"] for i in range(len(columns))],
                  "column_name", ["min_date", "max_date", "invalid"])
    return long.select(F.lit(table_name).alias("table_name"), "column_name", "min_date", "max_date",
                       F.col("invalid").cast("bigint"))


def describe(df: DataFrame, metrics: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles, max per metric."""
    moments = df.agg(*[a for i, c in enumerate(metrics) for a in (
        F.count(c).alias(f"n{i}"), F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}"),
        F.min(c).cast("double").alias(f"lo{i}"), F.max(c).cast("double").alias(f"hi{i}"))],
        *size_aggregates(metrics)).first()
    q = exact_quantile_table(df, metrics, [0.25, 0.5, 0.75], sizes=moments)
    rows = [(c, moments[f"n{i}"], moments[f"m{i}"], moments[f"s{i}"], moments[f"lo{i}"],
             *q[c], moments[f"hi{i}"]) for i, c in enumerate(metrics)]
    schema = ("metric string, n bigint, mean double, std double, min double, q1 double, "
              "median double, q3 double, max double")
    return df.sparkSession.createDataFrame(rows, schema)


def box_stats(df: DataFrame, metrics: list[str], k: float = 1.5) -> DataFrame:
    """Quartiles, fences, whisker ends and outlier counts per metric."""
    q = exact_quantile_table(df, metrics, [0.25, 0.5, 0.75])
    fences = {}
    aggs = []
    for i, c in enumerate(metrics):
        q1, md, q3 = q[c]
        if q1 is None:
            fences[c] = (None, None, None, None, None, None)
            continue
        iqr = q3 - q1
        lo, hi = q1 - k * iqr, q3 + k * iqr
        fences[c] = (q1, md, q3, iqr, lo, hi)
        x = F.col(c).cast("double")
        aggs += [F.min(F.when(x >= F.lit(lo), x)).alias(f"wl{i}"),
                 F.max(F.when(x <= F.lit(hi), x)).alias(f"wh{i}"),
                 F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"o{i}")]
    row = df.agg(*aggs).first() if aggs else None
    rows = []
    for i, c in enumerate(metrics):
        if fences[c][0] is None:
            rows.append((c, None, None, None, None, None, None, None, None, 0))
        else:
            rows.append((c, *fences[c], row[f"wl{i}"], row[f"wh{i}"], row[f"o{i}"]))
    schema = ("metric string, q1 double, median double, q3 double, iqr double, lower_fence double, "
              "upper_fence double, whisker_low double, whisker_high double, outliers bigint")
    return df.sparkSession.createDataFrame(rows, schema)


def approx_quantiles(df: DataFrame, metrics: list[str], accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate quartiles and fences (rank error well under 0.001 n)."""
    wide = df.agg(*[a for i, c in enumerate(metrics) for a in (
        F.count(c).alias(f"n{i}"),
        F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))])
    long = _stack(wide, metrics, [[f"n{i}", f"q{i}"] for i in range(len(metrics))],
                  "metric", ["n", "q"])
    iqr = F.col("q")[2] - F.col("q")[0]
    return long.select("metric", F.col("n").cast("bigint"), F.col("q")[0].alias("q1"),
                       F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), iqr.alias("iqr"),
                       (F.col("q")[0] - 1.5 * iqr).alias("lower_fence"),
                       (F.col("q")[2] + 1.5 * iqr).alias("upper_fence"))


def histogram(df: DataFrame, col: str, group: str, lo: float = 0.0, width: float = 5.0) -> DataFrame:
    """Counts per (bin, group) with bin = floor((x - lo) / width)."""
    b = F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).cast("bigint")
    return (df.filter(F.col(col).isNotNull()).groupBy(b.alias("bin"), F.col(group))
              .agg(F.count("*").alias("users"))
              .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).cast("double").alias("bin_start"),
                      group, "users"))


def kernel_density(df: DataFrame, col: str, group: str, grid: int = 200) -> DataFrame:
    """Gaussian KDE per group on a common grid, Scott-style bandwidth s n^(-1/5).

    The values are first collapsed to (group, value, count), so the work is
    proportional to distinct values; each distinct value then contributes to
    the ``grid`` points through a generated sequence, summed per grid point.
    The per-group statistics are bounded by the number of groups.
    """
    x = F.col(col).cast("double")
    data = df.filter(x.isNotNull()).select(F.col(group).alias("g"), x.alias("x"))
    stats = data.groupBy("g").agg(F.count("*").alias("n"), F.stddev_samp("x").alias("s"),
                                  F.min("x").alias("lo"), F.max("x").alias("hi")).collect()
    if not stats:
        return df.sparkSession.createDataFrame([], f"grid_index int, x double, {group} int, density double")
    lo = min(r["lo"] for r in stats)
    hi = max(r["hi"] for r in stats)
    step = (hi - lo) / (grid - 1) if grid > 1 else 0.0
    bw = {r["g"]: (r["s"] * r["n"] ** (-0.2) if r["s"] and r["n"] >= 2 else None) for r in stats}
    counts = {r["g"]: r["n"] for r in stats}
    h_expr = F.lit(None).cast("double")
    n_expr = F.lit(None).cast("double")
    for g, h in bw.items():
        h_expr = F.when(F.col("g") == F.lit(g), F.lit(h)).otherwise(h_expr)
        n_expr = F.when(F.col("g") == F.lit(g), F.lit(float(counts[g]))).otherwise(n_expr)
    distinct = data.groupBy("g", "x").agg(F.count("*").alias("c"))
    points = distinct.select("g", "x", "c", h_expr.alias("h"), n_expr.alias("n"),
                             F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("grid_index"))
    gx = F.lit(lo) + F.col("grid_index") * F.lit(step)
    z = (gx - F.col("x")) / F.col("h")
    contrib = F.col("c") * F.exp(-0.5 * z * z) / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    dens = points.groupBy("grid_index", "g").agg(F.sum(contrib).alias("density"))
    return dens.select(F.col("grid_index").cast("int"), (F.lit(lo) + F.col("grid_index") * F.lit(step)).alias("x"),
                       F.col("g").alias(group), "density")


def scatter_bins(df: DataFrame, x, y, wx: float, wy: float) -> DataFrame:
    """Two-dimensional bin counts: the scatter view of two measures at full scale."""
    return (df.select(F.floor(x / F.lit(wx)).cast("bigint").alias("bx"),
                      F.floor(y / F.lit(wy)).cast("bigint").alias("by"))
              .groupBy("bx", "by").agg(F.count("*").alias("rows")))


def join_coverage(labelled: DataFrame, sides: dict[str, DataFrame]) -> DataFrame:
    """Per side table: labelled users matched and unmatched, and side-only users."""
    lab = labelled.select("msno").filter(F.col("msno").isNotNull()).distinct() \
        .withColumn("_l", F.lit(1))
    out = None
    for name, side in sides.items():
        s = side.select("msno").filter(F.col("msno").isNotNull()).distinct().withColumn("_s", F.lit(1))
        j = lab.join(s, on="msno", how="full_outer")
        row = j.agg(F.lit(name).alias("side_table"),
                    F.count_if(F.col("_l").isNotNull()).alias("labelled"),
                    F.count_if(F.col("_l").isNotNull() & F.col("_s").isNotNull()).alias("matched"),
                    F.count_if(F.col("_l").isNotNull() & F.col("_s").isNull()).alias("unmatched"),
                    F.count_if(F.col("_l").isNull()).alias("side_only"))
        out = row if out is None else out.unionByName(row)
    return out


def top_k(df: DataFrame, n: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with ranks 1..n.

    ``orderBy().limit()`` runs as a per-partition top-n followed by one
    merge of n rows per partition; the rank window then sees only n rows.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(rank_col), "*")

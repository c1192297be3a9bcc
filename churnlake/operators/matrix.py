"""The wide training matrix and its restrictions.

Instead of joining one frame per feature variant, every variant is a column
of one wide frame: a variant is then just a choice of columns.  The frame is
built from three per-user sources (members, one transaction aggregate, the
log features), each already one row per user, joined to the label month on
``msno``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATRIX_COLUMNS = [
    "msno", "is_churn", "gender_code", "age_v1", "age_v2", "city", "city_is_1",
    "auto_renew_sum", "auto_renew_max", "payment_change", "payment_method", "discount",
    "registration_month", "registration_year", "delay_months", "duration_months",
    "is_cancel", "max_gap", "gap_category", "log_count", "total_secs", "per_25",
    "per_25_75", "per_100", "plays_per_unique", "log_rows", "total_periods",
    "active_per_periods",
]

FEATURE_COLUMNS = [c for c in MATRIX_COLUMNS if c not in ("msno", "is_churn")]

# Variant dimensions of the experiment grid: index -> the columns it uses.
VARIANTS = {
    "gender_v": [["gender_code"], []],
    "age_v": [["age_v1"], ["age_v2"], ["v1_band10"], ["v1_band5"], ["v1_young"],
              ["v2_band10"], ["v2_band5"], ["v2_young"]],
    "city_v": [["city"], ["city_is_1"]],
    "renew_v": [["auto_renew_sum"], ["auto_renew_max"]],
    "gap_v": [["max_gap"], ["gap_category"]],
    "registration_v": [["registration_month"], ["registration_year"]],
}
VARIANT_COLUMNS = sorted({c for opts in VARIANTS.values() for o in opts for c in o})
ALWAYS_USED = [c for c in FEATURE_COLUMNS if c not in VARIANT_COLUMNS]


def join_on_user(frames: list[DataFrame], how: str = "inner") -> DataFrame:
    """Fold a list of per-user frames into one by joining on msno."""
    return reduce(lambda a, b: a.join(b, on="msno", how=how), frames)


def population_filter(matrix: DataFrame, policy: str = "both") -> DataFrame:
    """Restrict the matrix: 'both' known gender and age 15..65, 'age' only, 'drop' none."""
    age_ok = F.col("age_v1").between(15, 65)
    if policy == "both":
        return matrix.filter((F.col("gender_code") != 0) & age_ok)
    if policy == "age":
        return matrix.filter(age_ok)
    if policy == "drop":
        return matrix
    raise ValueError(f"unknown policy {policy!r}")


def category_column_name(prefix: str, value) -> str:
    return f"{prefix}_{str(value).replace('-', 'm')}"


def one_hot(df: DataFrame, key: str, columns: dict[str, list], fixed: dict[str, dict]) -> DataFrame:
    """Indicator columns for categorical values.

    ``columns`` maps a column to its observed values (one indicator each);
    ``fixed`` maps a column to {indicator name: value or None for "other"}.
    """
    out = [F.col(key)]
    for col, spec in fixed.items():
        known = [v for v in spec.values() if v is not None]
        for name, v in spec.items():
            if v is None:
                cond = F.col(col).isNull() | ~F.col(col).isin(*known)
            else:
                cond = F.coalesce(F.col(col) == F.lit(v), F.lit(False))
            out.append(cond.cast("int").alias(name))
    for col, values in columns.items():
        for v in values:
            out.append(F.coalesce(F.col(col) == F.lit(v), F.lit(False)).cast("int")
                       .alias(category_column_name(col, v)))
    return df.select(*out)

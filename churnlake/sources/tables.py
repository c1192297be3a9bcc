"""Readers for the raw tables.

Each table lives as Parquet under ``<data_dir>/<name>.parquet`` (a file or
a folder of part files).  Reads use the declared schemas, so projections and
filters are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnlake.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(schemas.RAW[name]).parquet(table_path(data_dir, name))


def read_all_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name) for name in schemas.RAW}

"""Tables and models that outlive the session, named by what they are made from.

They lie below the shared work folder.  A name holds a hash of the input files (path, size and time
of change), the parameters and the library's version.  A later session with the same input thus
finds them, changed input gives new ones, and two data folders share nothing.  Whoever changes what a stored
result holds must raise ``churnlake.__version__``, or old results stay in use.  A table appears
under its name by one rename, once it is complete.  Nothing is ever deleted here: to free space,
remove ``churnlake-store`` below the folder of ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from churnlake import __version__
from churnlake.session import path_exists, work_dir
from churnlake.sources.tables import table_path

RAW_TABLES = ("members", "transactions", "user_logs", "churn_labels")
# Small row groups, so that several tasks can read one file.
FORMAT = {"compression": "zstd", "parquet.block.size": str(4 << 20)}
_FILE = re.compile(r"path=(.*?); isDirectory=(true|false)(?:; length=(\d+))?.*?; modification_time=(\d+)")


def input_files(spark: SparkSession, path: str) -> list[tuple[str, str, str]]:
    """Path, size and time of change of all files at or below ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    listed = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(place)
    found = []
    for name, folder, size, changed in _FILE.findall(jvm.org.apache.commons.lang3.ArrayUtils.toString(listed)):
        found += input_files(spark, name) if folder == "true" else [(name, size, changed)]
    return sorted(found)


def location(spark: SparkSession, name: str, data_dir: str, tables: tuple[str, ...] = RAW_TABLES, **params) -> str:
    """Where a result of these raw tables and parameters is kept."""
    made_from = [__version__, os.path.normpath(data_dir), sorted(params.items()),
                 [input_files(spark, table_path(data_dir, t)) for t in tables]]
    key = hashlib.sha256(json.dumps(made_from, default=str).encode()).hexdigest()[:20]
    return os.path.join(os.path.dirname(work_dir(spark).rstrip("/")), "churnlake-store", f"{name}-{key}")


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def stored(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the table at ``path``; build and write it first if no session has done so."""
    if not is_complete(spark, path):
        draft = f"{path}.{uuid4().hex}"
        build().write.options(**FORMAT).parquet(draft)
        if not is_complete(spark, path):  # else another session was faster, with the same rows
            jvm = spark.sparkContext._jvm
            source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (draft, path))
            source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target)
    return spark.read.parquet(path)

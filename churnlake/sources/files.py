"""Tables as CSV files, for hand-off to tools that only read CSV.

Writing is distributed: every task writes its own part file with a header,
so nothing passes through the Spark driver whatever the table's size.
Reading takes a declared schema, so no inference pass scans the files
first, and can drop a row-index column that some exporters add in front.
Quoted text may hold line breaks, so a file is parsed whole by one task;
the writer's part files are each one task's output, which bounds them.
Nulls are written as empty fields; as in most CSV readers, an empty text
value therefore reads back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {"header": "true", "escape": '"'}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as header CSV part files under ``path``."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType,
             index_column: str | None = None) -> DataFrame:
    """Read header CSV files written with ``schema``'s columns.

    With ``index_column``, the files carry that extra first column (an
    exported row index); it is read as text and dropped.
    """
    fields = list(schema.fields)
    if index_column is not None:
        fields = [StructField(index_column, StringType(), True)] + fields
    df = (spark.read.schema(StructType(fields)).options(**CSV_OPTIONS)
          .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
    return df.drop(index_column) if index_column is not None else df

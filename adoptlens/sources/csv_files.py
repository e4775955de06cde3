"""Typed CSV extracts in and out.

Extracts are UTF-8, comma-separated, LF-terminated, with a header line; an
empty field is null.  Loads use the declared schema and fail fast on a
malformed value instead of silently nulling it.  A large file is read by
many tasks.  Where quoted values hold line breaks, that load must ask for
`multiLine`, and each file is then read whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = dict(header="true", lineSep="\n", encoding="UTF-8", quote='"', escape='"',
                   nullValue="", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                   timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSS]")


def load_csv(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Typed read of CSV extracts; `multiLine="true"` for values with line breaks."""
    opts = {**CSV_OPTIONS, "mode": "FAILFAST", **options}
    return spark.read.schema(schema).options(**opts).csv(path)


def export_partitioned(df: DataFrame, path: str, by: list[str], **options: str) -> None:
    """One CSV extract folder per value of `by` (nulls get their own).

    Rows of one value are gathered, so small values get one file; adaptive
    execution splits a value with very many rows over several tasks and files."""
    opts = {**CSV_OPTIONS, **options}
    (df.hint("rebalance", *[F.col(c) for c in by])
     .write.mode("errorifexists").partitionBy(*by).options(**opts).csv(path))

"""Versioned table folders: full refresh without deleting anything.

A refresh writes a complete new version folder `<target>/v=<id>`; Spark's
commit protocol marks it with `_SUCCESS` only after every task has committed.
Readers take the newest marked version, so an interrupted load never exposes
a partial table and a rerun simply publishes another complete version.  Old
versions stay until an operator prunes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def filesystem(spark: SparkSession, path: str):
    """Hadoop file system of `path` and the path itself, for listings."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_run() -> str:
    """Identifier of a new run or version; they sort in creation order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def new_version(target: str) -> str:
    """Folder for a new version."""
    return f"{target.rstrip('/')}/{VERSION_PREFIX}{new_run()}"


def complete_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of the folders under `root` starting with `prefix` that hold a
    `_SUCCESS` marker, found with one glob listing (one request on object
    stores instead of one per folder)."""
    fs, base = filesystem(spark, root)
    if not fs.exists(base):
        return []
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(base, f"{prefix}*/_SUCCESS")) or []
    return sorted(status.getPath().getParent().getName() for status in found)


def versions(spark: SparkSession, target: str) -> list[str]:
    """Complete versions of a target, oldest first."""
    return [f"{target.rstrip('/')}/{name}" for name in complete_folders(spark, target, VERSION_PREFIX)]


def current_version(spark: SparkSession, target: str) -> str | None:
    found = versions(spark, target)
    return found[-1] if found else None


def write_version(df: DataFrame, target: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, **options: str) -> str:
    """Write `df` as a new complete version of `target` and return its folder."""
    path = new_version(target)
    writer = df.write.format(fmt).mode("errorifexists").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_current(spark: SparkSession, target: str, fmt: str = "parquet", schema=None,
                 **options: str) -> DataFrame:
    """The newest complete version of `target`."""
    path = current_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no complete version under {target}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))

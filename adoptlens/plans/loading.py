"""Load jobs: raw ERP extracts and platform user workbooks.

Both are full refreshes that write a complete new version of each table;
readers only ever see complete versions, so a rerun after an interrupted load
leaves whole tables.  Breaches of the declared constraints are reported, not
used to reject rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.operators import funnel, quality
from adoptlens.rules import DEFAULT_RULES, Rules
from adoptlens.session import job_dir
from adoptlens.sources import store
from adoptlens.sources.csv_files import load_csv
from adoptlens.sources.schemas import ERP_TABLES
from adoptlens.sources.tables import Tables
from adoptlens.sources.workbooks import read_workbook_folder


def conform(df: DataFrame, schema) -> DataFrame:
    """Columns of the declared schema, in order and type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def reload_tables(spark: SparkSession, frames: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """Write each raw table as a new complete version and read it back.

    Movements are sorted by issue time within each written file, so Parquet
    row-group statistics let a dated filter (the sales window) skip old data."""
    def write(spec) -> DataFrame:
        df = conform(frames[spec.name], spec.schema)
        if spec.name == "movements":
            df = df.sortWithinPartitions("issued_at")
        return spark.read.parquet(store.write_version(df, f"{target}/{spec.name}"))

    # The tables are independent: their writes run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(ERP_TABLES)) as pool:
        futures = {spec.name: pool.submit(write, spec) for spec in ERP_TABLES}
        return {name: f.result() for name, f in futures.items()}


def load_erp_extracts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the seven ERP tables of `folder` into raw tables by full refresh
    and report declared-constraint breaches per table."""
    target = target or job_dir(spark, "raw")
    loaded = reload_tables(spark, Tables(spark, folder).erp(), target)
    return quality.constraint_summary(loaded)


def load_erp_csv(spark: SparkSession, folder: str, target: str, **options: str) -> DataFrame:
    """The same load from CSV extract files `<folder>/<table>.csv`, with
    further read `options`."""
    frames = {s.name: load_csv(spark, f"{folder.rstrip('/')}/{s.name}.csv", s.schema, **options)
              for s in ERP_TABLES}
    return quality.constraint_summary(reload_tables(spark, frames, target))


def stage_and_write(spark: SparkSession, raw: DataFrame, target: str,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    path = store.write_version(funnel.stage_platform_users(raw, rules), target)
    return spark.read.parquet(path)


def load_platform_exports(spark: SparkSession, folder: str, target: str | None = None,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stage the decoded platform user rows of `folder` with a normalized
    tax ID and write the staged table."""
    target = target or job_dir(spark, "platform_users")
    return stage_and_write(spark, Tables(spark, folder).platform_users, target, rules)


def load_platform_workbooks(spark: SparkSession, folder: str, target: str,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Read every workbook in `folder` (other files skipped), stage and write."""
    return stage_and_write(spark, read_workbook_folder(spark, folder), target, rules)

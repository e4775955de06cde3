"""The scheduled refresh: raw tables, model, opportunities and action plan in
one run, each stage reading what the previous stage wrote.

Reading written tables cuts the lineage between stages, so a lost executor
late in the run recomputes from the last written table, not from the raw
extracts; and the sales fact is computed once for everything downstream.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.operators import funnel, model
from adoptlens.plans.adoption import export_action_plan
from adoptlens.plans.loading import reload_tables
from adoptlens.plans.star import build_star_schema, load_star_schema
from adoptlens.rules import DEFAULT_RULES, Rules
from adoptlens.session import job_dir
from adoptlens.sources import store
from adoptlens.sources.tables import Tables


def refresh_all(spark: SparkSession, folder: str, target: str | None = None,
                loaded_at: dt.datetime | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run the whole refresh over the extracts in `folder`; returns one row
    per written table with its stage and row count.

    1. Raw ERP tables are reloaded (movements sorted by issue time per file).
    2. The window anchor is read once from the stored movements and passed as
       a literal, so the fact's window filter skips old row groups.
    3. The star schema is built from the stored raw tables and published.
    4. Opportunities are built from the stored model and the platform rows.
    5. The action plan is written as one extract per supervisor."""
    target = target or job_dir(spark, "refresh")
    source = Tables(spark, folder)
    raw = reload_tables(spark, source.erp(), f"{target}/raw")
    stored = Tables.of(spark, raw, folder)
    anchor = model.anchor_value(raw["movements"])
    build_star_schema(spark, stored, f"{target}/model", loaded_at, rules, anchor=anchor)
    star = load_star_schema(spark, f"{target}/model")
    staged = funnel.stage_platform_users(source.platform_users, rules)
    opps = funnel.opportunities(staged, raw["customers"], star.dim_customer, raw["seller_links"],
                                raw["sellers"], star.last_purchase, rules)
    opps = spark.read.parquet(store.write_version(opps, f"{target}/opportunities"))
    plan = funnel.action_plan(opps, raw["sellers"], raw["supervisors"], rules)
    export_action_plan(spark, plan, f"{target}/action_plan")

    def count(stage: str, name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), F.lit(name).alias("table_name"), "rows")

    parts = [count("raw", n, df) for n, df in raw.items()]
    parts += [count("model", n, getattr(star, n)) for n in
              ("dim_customer", "dim_seller", "dim_branch", "bridge_customer_branch", "fact_sales",
               "last_purchase", "dim_calendar", "refresh_stamp")]
    parts.append(count("adoption", "opportunities", opps))
    return reduce(DataFrame.unionByName, parts)

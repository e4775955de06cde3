"""The tables behind the report pages, written and published together from one stored model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.operators import funnel, measures, periods
from adoptlens.plans.star import StarSchema, build_star_schema, load_star_schema, table_counts
from adoptlens.rules import DEFAULT_RULES, Rules
from adoptlens.session import job_dir
from adoptlens.sources import published
from adoptlens.sources.tables import Tables

PAGES = {
    "Cover": ("refresh_stamp",),
    "Executive view": ("channel_by_cycle", "adoption_funnel", "base_situation"),
    "Funnel and opportunities": ("opportunities_by", "opportunities_by_city", "portfolio_potential"),
    "Commercial result": ("channel_sales_by", "channel_sales_by_seller", "monthly_channel_trend"),
    "Evolution and comparisons": ("same_period_prior_cycle", "cycle_to_date", "period_variation"),
    "Action plan": ("action_plan",),
}


def page_tables(star: StarSchema, opps: DataFrame, supervisors: DataFrame,
                rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """Every page table from the stored model and its opportunities."""
    fact, sellers, start = star.fact_sales, star.dim_seller, rules.cycle_start_month
    by_period = measures.channel_by_period(fact, star.anchor_day(), rules)
    return {
        "refresh_stamp": star.refresh_stamp,
        "channel_by_cycle": measures.channel_by_cycle(fact, rules),
        "adoption_funnel": funnel.adoption_funnel(opps, rules),
        "base_situation": funnel.base_situation(opps, rules),
        "opportunities_by": funnel.opportunities_by(opps),
        "opportunities_by_city": funnel.opportunities_by_city(opps, rules),
        "portfolio_potential": funnel.portfolio_potential(fact, sellers, opps, rules),
        "channel_sales_by": measures.channel_sales_by_customer(fact, star.dim_customer, rules),
        "channel_sales_by_seller": measures.channel_sales_by_seller(fact, sellers, rules),
        "monthly_channel_trend": measures.monthly_channel_trend(fact),
        "same_period_prior_cycle": periods.same_period_prior_cycle(fact, start),
        "cycle_to_date": periods.cycle_to_date(fact, start),
        "period_variation": measures.period_variation(by_period, rules),
        "action_plan": funnel.action_plan(opps, sellers, supervisors, rules),
    }


def publish_dashboard(spark: SparkSession, folder: str, target: str | None = None,
                      loaded_at: dt.datetime | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the model, write the table of every report page from it, and publish all of them at once.

    SQL users find each table under its name and never see those of two runs together; an
    interrupted run leaves the former set as it was.  Returns page, table and number of rows."""
    target, t = target or job_dir(spark, "dashboard"), Tables(spark, folder)
    build_star_schema(spark, t, f"{target}/model", loaded_at, rules)
    star = load_star_schema(spark, f"{target}/model")
    staged = funnel.stage_platform_users(t.platform_users, rules)
    run = published.Run(spark, f"{target}/pages")
    opps = run.write({"opportunities": funnel.opportunities(
        staged, star.dim_customer, star.dim_customer, star.bridge_customer_branch, star.dim_seller,
        star.last_purchase, rules)})["opportunities"]
    pages = run.write(page_tables(star, opps, t.supervisors, rules))
    run.publish()
    page_of = F.create_map(*[F.lit(x) for page, names in PAGES.items() for n in names for x in (n, page)])
    return table_counts(pages).select(page_of[F.col("table_name")].alias("page"), "table_name", "rows")


def hand_out_plan(spark: SparkSession, target: str | None = None, supervisor_id: int | None = None,
                  platform_state: str | None = None, priority: str | None = None) -> DataFrame:
    """The published action plan, in order, for one supervisor, state or priority (or several of them)."""
    plan = published.read_set(spark, ["action_plan"], f"{target or job_dir(spark, 'dashboard')}/pages")["action_plan"]
    for column, value in (("supervisor_id", supervisor_id), ("platform_state", platform_state), ("priority", priority)):
        if value is not None:
            plan = plan.where(F.col(column) == value)
    return plan.orderBy(*funnel.plan_order())

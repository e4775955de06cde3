"""Headline measures for every selection of the report's shared slicers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoptlens.functions.codes import channel_row
from adoptlens.functions.money import SHARE, TOTAL, pct, total, total_where
from adoptlens.operators.joins import apart, master_lookup
from adoptlens.operators.measures import period_of
from adoptlens.rules import DEFAULT_RULES, Rules

SLICERS = ("branch_id", "supervisor_id", "group_name")


def _selections(df: DataFrame, *measures: Column) -> DataFrame:
    """Measures for each combination of values of each subset of the slicers.

    `_level` tells which slicers are outside the subset (one bit each), so a missing value and a
    slicer that isn't used stay apart."""
    return df.cube(*SLICERS).agg(F.grouping_id().cast("int").alias("_level"), *measures)


def executive_scorecard(fact: DataFrame, opps: DataFrame, sellers: DataFrame, dim_customer: DataFrame,
                        anchor_day: Column, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sales and adoption of every selection of branch, supervisor and customer group.

    Invoices are reduced to one row per customer and set of slicer values before the eight subsets
    are formed, and buyers are counted anew in each.  Where the group is selected, platform users
    without a customer are left out: they have none."""
    current = F.col("_period") == rules.current_period
    supervisors = sellers.select("seller_id", "supervisor_id").dropDuplicates(["seller_id"])
    groups = dim_customer.select(apart("customer_id").alias("_key"), "group_name").dropDuplicates(["_key"])
    per_customer = (master_lookup(fact.withColumn("_period", period_of(anchor_day, rules)), supervisors, "seller_id")
                    .groupBy("customer_id", "branch_id", "supervisor_id")
                    .agg(total_where(current).alias("_revenue"), total_where(current & channel_row()).alias("_channel"),
                         total_where(~current & channel_row()).alias("_prior"),
                         F.max(current & channel_row()).alias("_buys"))
                    .withColumn("_key", apart("customer_id")).join(groups, "_key", "left"))
    sales = _selections(per_customer, total("_revenue").alias("revenue"), total("_channel").alias("channel_revenue"),
                        F.count_distinct(F.when(F.col("_buys"), F.col("customer_id"))).alias("channel_buyers"),
                        total("_prior").alias("prior_channel_revenue"))
    integrated = F.col("customer_id").isNotNull() & (F.col("integrated") == 1)
    counts = opps.groupBy(*SLICERS).agg(F.count(F.lit(1)).alias("_users"), F.count_if(integrated).alias("_integrated"),
                                        F.count_if(F.col("funnel_state") != rules.state_buying).alias("_open"))
    users = _selections(counts, F.sum("_users").alias("users"), F.sum("_integrated").alias("_integrated"),
                        F.sum("_open").alias("open_opportunities"))
    grouped = F.col("_level").bitwiseAND(1) == 0
    both = sales.unionByName(users.where(~grouped | F.col("group_name").isNotNull()), allowMissingColumns=True)
    out = both.groupBy("_level", *SLICERS).agg(
        *[total(c).alias(c) for c in ("revenue", "channel_revenue", "prior_channel_revenue")],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("channel_buyers", "users", "_integrated", "open_opportunities")])
    used = [F.when(F.col("_level").bitwiseAND(4 >> i) == 0, F.lit(name)) for i, name in enumerate(SLICERS)]
    return out.select(F.concat_ws(",", *used).alias("sliced_by"), *SLICERS, "revenue", "channel_revenue",
                      pct("channel_revenue", "revenue", out_type=TOTAL).alias("channel_share_pct"), "channel_buyers",
                      "prior_channel_revenue", "users",
                      pct("_integrated", "users", num_scale=0, den_scale=0, out_type=SHARE).alias("integrated_pct"),
                      "open_opportunities")

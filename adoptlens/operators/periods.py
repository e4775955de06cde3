"""Fiscal-cycle comparisons on a dense month spine.

The fact is first reduced to one row per month (or per supervisor and
cycle); windows and self-joins then run over those few rows, never over the
invoices.  A month spine, not lag(12), lines months up, so gaps in the data
cannot shift a comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoptlens.functions.calendar import cycle_month_no, cycle_start_year, month_start
from adoptlens.functions.codes import channel_row, is_channel
from adoptlens.functions.money import TOTAL, pct, total, total_where
from adoptlens.operators.joins import master_lookup
from adoptlens.rules import DEFAULT_RULES, Rules


def month_spine(fact: DataFrame) -> DataFrame:
    """Every month, as its first day, from the fact's first month to its last."""
    bounds = fact.agg(month_start(F.min("issued_on")).alias("_lo"),
                      month_start(F.max("issued_on")).alias("_hi"))
    return bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH")))
                         .alias("month"))


def monthly_channel_revenue(fact: DataFrame, start_month: int = 7) -> DataFrame:
    """Channel revenue of every month of the spine, 0 for months without sales."""
    sums = (fact.where(channel_row()).groupBy(month_start("issued_on").alias("month"))
            .agg(total("amount").alias("_rev")))
    df = month_spine(fact).join(sums, "month", "left")
    return df.select(
        "month",
        cycle_start_year("month", start_month).alias("cycle_start_year"),
        cycle_month_no("month", start_month).alias("cycle_month_no"),
        F.coalesce("_rev", F.lit(0).cast(TOTAL)).alias("channel_revenue"))


def cycle_to_date(fact: DataFrame, start_month: int = 7) -> DataFrame:
    """Running channel revenue that restarts with each cycle; start_month=1
    gives calendar year-to-date."""
    monthly = monthly_channel_revenue(fact, start_month)
    w = (Window.partitionBy("cycle_start_year").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("ctd_channel_revenue", F.sum("channel_revenue").over(w).cast(TOTAL))


def same_period_prior_cycle(fact: DataFrame, start_month: int = 7) -> DataFrame:
    """Each month beside the same cycle month one cycle earlier, with growth;
    null before the first month."""
    monthly = monthly_channel_revenue(fact, start_month)
    prior = monthly.select((F.col("cycle_start_year") + 1).alias("cycle_start_year"),
                           "cycle_month_no",
                           F.col("channel_revenue").alias("prior_channel_revenue"))
    df = monthly.join(prior, ["cycle_start_year", "cycle_month_no"], "left")
    growth = pct(F.col("channel_revenue") - F.col("prior_channel_revenue"),
                 "prior_channel_revenue", out_type=TOTAL, zero=False)
    return df.select("month", "cycle_start_year", "cycle_month_no", "channel_revenue",
                     "prior_channel_revenue", growth.alias("growth_pct"))


def supervisor_cycle_growth(fact: DataFrame, sellers: DataFrame,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel revenue per supervisor and cycle against that supervisor's
    previous cycle: 0 when the supervisor sold nothing there, null when the
    previous cycle has no sales at all."""
    start = rules.cycle_start_month
    sup = sellers.select("seller_id", "supervisor_id").dropDuplicates(["seller_id"])
    df = master_lookup(fact.select("seller_id", "issued_on", "is_channel", "amount"), sup,
                       "seller_id")
    agg = (df.groupBy("supervisor_id", cycle_start_year("issued_on", start).alias("cycle_start_year"))
           .agg(total_where(channel_row()).alias("channel_revenue")))
    cycles = agg.select(F.col("cycle_start_year").alias("_cy")).distinct()
    prev = agg.select(F.col("supervisor_id").alias("_sid"),
                      (F.col("cycle_start_year") + 1).alias("_next"),
                      F.col("channel_revenue").alias("_prev"))
    joined = (agg.join(prev, agg["supervisor_id"].eqNullSafe(prev["_sid"])
                       & (agg["cycle_start_year"] == prev["_next"]), "left")
              .join(cycles, F.col("_cy") == F.col("cycle_start_year") - 1, "left"))
    prior = (F.when(F.col("_prev").isNotNull(), F.col("_prev"))
             .when(F.col("_cy").isNotNull(), F.lit(0).cast(TOTAL)))
    out = joined.select("supervisor_id", "cycle_start_year", "channel_revenue",
                        prior.cast(TOTAL).alias("prior_channel_revenue"))
    return out.withColumn("growth_pct", pct(F.col("channel_revenue") - F.col("prior_channel_revenue"),
                                            "prior_channel_revenue", out_type=TOTAL, zero=False))


def first_channel_purchase_cohorts(fact: DataFrame, sales: DataFrame,
                                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel buyers grouped by the month of their first channel purchase:
    per cohort and month of the fact, how many of its customers are in the fact
    at all, how many bought through the channel that month, and their channel
    revenue.  The first purchase is looked for in `sales`, valid sales of all
    history, so old customers don't pass for new ones.  Invoices are first reduced to (customer, month) totals, so the
    cohort join and grouping run on one row per customer and month."""
    monthly = (fact.where(channel_row()).groupBy("customer_id", month_start("issued_on").alias("month"))
               .agg(total("amount").alias("_rev")))
    first = (sales.where(is_channel("layout", rules)).groupBy("customer_id")
             .agg(month_start(F.min("issued_at").cast("date")).alias("cohort_month")))
    first = first.join(monthly.select("customer_id").distinct(), "customer_id", "left_semi")
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    df = monthly.join(first, "customer_id")
    agg = df.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"),
                                                  total("_rev").alias("channel_revenue"))
    return agg.join(sizes, "cohort_month").select(
        "cohort_month", "month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_customers", "active_customers", "channel_revenue")

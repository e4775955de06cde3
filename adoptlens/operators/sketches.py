"""Distinct channel buyers from small stored summaries.

One theta sketch per month and branch stands for its buyers.  Sketches of any months and branches can
be united, and two such sets intersected, long after the invoices have left the sales fact.  Up to
2^16 buyers a set is counted exactly; beyond, the standard error is 0.4% of all buyers looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoptlens.functions.calendar import month_start
from adoptlens.functions.codes import is_channel
from adoptlens.rules import DEFAULT_RULES, Rules

#: Logarithm of the number of entries that a sketch keeps.
LOG_ENTRIES = 16


def buyer_sketches(sales: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """`month`, `branch_id` and the `buyers` sketch of all channel sales of known customers."""
    known = customers.select("customer_id").distinct()
    return (sales.where(is_channel("layout", rules)).groupBy(month_start(F.to_date("issued_at")).alias("month"), "branch_id", "customer_id")
            .agg(F.lit(1)).join(known, "customer_id", "left_semi")
            .groupBy("month", "branch_id").agg(F.theta_sketch_agg("customer_id", LOG_ENTRIES).alias("buyers")))


def buyers(sketches: DataFrame, where: Column) -> Column:
    """Distinct buyers in the chosen months and branches, as a scalar to select."""
    return sketches.where(where).agg(_size(F.theta_union_agg("buyers", LOG_ENTRIES))).scalar()


def _size(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0))


def yearly_buyers(sketches: DataFrame) -> DataFrame:
    """For every month and branch (null: all together), the distinct buyers of the 12 months that
    end with it, and those of them who also bought in the 12 months before."""
    span = sketches.agg(F.min("month").alias("from"), F.max("month").alias("to"))
    months = span.where("from is not null").select(F.explode(F.sequence("from", "to", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    branches = sketches.select("branch_id").distinct().withColumn("all", F.lit(False)).union(
        sketches.sparkSession.createDataFrame([(None, True)], "branch_id int, all boolean"))
    # Every sketch serves the 24 months from its own on, for its branch and for all.
    served = (sketches.withColumn("all", F.explode(F.array(F.lit(False), F.lit(True))))
              .withColumn("branch_id", F.when(~F.col("all"), F.col("branch_id")))
              .withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(23))))
              .withColumn("month", F.add_months("month", F.col("ago"))))
    union = lambda cond: F.theta_union_agg(F.when(cond, F.col("buyers")), LOG_ENTRIES)
    sets = served.groupBy("month", "all", F.coalesce("branch_id", F.lit(-1)).alias("key")).agg(
        union(F.col("ago") < 12).alias("now"), union(F.col("ago") >= 12).alias("earlier"))
    asked = months.crossJoin(F.broadcast(branches)).withColumn("key", F.coalesce("branch_id", F.lit(-1)))
    return (asked.join(sets, ["month", "all", "key"], "left")
            .select("month", "branch_id", _size(F.col("now")).alias("buyers_12_months"),
                    _size(F.theta_intersection("now", "earlier")).alias("returning_buyers")))

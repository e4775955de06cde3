"""One customer holding a third of all invoices: when the customer lookups
are too big to broadcast (here: broadcasting is switched off), adaptive
execution must split the hot partition instead of giving it to one task.
The data is made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adoptlens.operators import model, periods, prep

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def skewed(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    n = 60000
    m = spark.range(n).select(
        F.col("id").alias("invoice_no"),
        (F.lit("2024-01-01 10:00:00").cast("timestamp_ntz")
         + F.make_interval(mins=(F.col("id") % 50000).cast("int"))).alias("issued_at"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).cast("long")
        .alias("customer_id"),
        F.lit(1).alias("branch_id"), F.lit("EDI").alias("layout"),
        (F.col("id") % 97).cast("double").alias("amount"), F.lit(1).cast("long").alias("seller_id"),
        F.lit("V").alias("kind"), F.lit(None).cast("timestamp_ntz").alias("cancelled_at"))
    c = spark.range(1, 600).select(
        F.col("id").alias("customer_id"), F.format_string("%014d", "id").alias("tax_id"),
        F.lit("MG").alias("state"))
    links = spark.range(1, 600).select(F.col("id").alias("customer_id"), F.lit(1).alias("branch_id"),
                                       (F.col("id") + 10).alias("seller_id"))
    yield m, c, links
    for k, v in saved.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_join_splits_hot_customer(skewed):
    m, c, _ = skewed
    fact = model.fact_sales(m, c)
    assert "SortMergeJoin(skew=true)" in _final_plan(fact)


def test_owner_join_splits_hot_customer(skewed):
    m, c, links = skewed
    owners = prep.attribute_default_owner(m, c, links)
    assert "(skew=true)" in _final_plan(owners)


REPORTS = {
    "revenue by customer": lambda fact: fact.groupBy("customer_id").agg(F.sum("amount")),
    "buyers by channel": lambda fact: fact.groupBy("channel").agg(F.count_distinct("customer_id")),
    "first purchases": lambda fact: periods.first_channel_purchase_cohorts(
        fact.withColumn("is_channel", F.lit(1)),
        fact.withColumn("layout", F.lit("PEDIDOWEB")).withColumn("issued_at", F.col("issued_on").cast("timestamp_ntz"))),
}


@pytest.mark.parametrize("report", REPORTS.values(), ids=list(REPORTS))
def test_reports_on_the_fact_still_split_the_hot_customer(skewed, report):
    m, c, _ = skewed
    assert "SortMergeJoin(skew=true)" in _final_plan(report(model.fact_sales(m, c)))

"""Revenue as it was known earlier, and as it is expected to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adoptlens.functions.calendar import month_start
from adoptlens.functions.codes import is_channel, norm_code
from adoptlens.functions.money import TOTAL, pct, to_cents, total, total_where
from adoptlens.operators.joins import apart
from adoptlens.operators.model import MOVEMENT_COLUMNS
from adoptlens.rules import DEFAULT_RULES, Rules


def revenue_as_reported(movements: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each month's revenue as it stood at the end of every month since.

    Cancellations come in for months after a sale, so a new month looks better than an old one
    until both are compared at the same age.  Sales are reduced to one amount per issue month and
    month of cancellation; from there on everything is as small as the calendar."""
    sales = (movements.where(F.col("issued_at").isNotNull() & (norm_code("kind") == rules.sale_kind))
             .select(*MOVEMENT_COLUMNS).dropDuplicates().withColumn("_key", apart("customer_id"))
             .join(customers.select(apart("customer_id").alias("_key")), "_key", "left_semi"))
    month, monthly = month_start(F.to_date("issued_at")), F.expr("INTERVAL 1 MONTH")
    parts = (sales.groupBy(month.alias("first"), month_start(F.to_date("cancelled_at")).alias("cancelled"))
             .agg(total(to_cents("amount")).alias("revenue"),
                  total_where(is_channel("layout", rules), to_cents("amount")).alias("channel_revenue"))
             .groupBy("first").agg(F.collect_list(F.struct("cancelled", "revenue", "channel_revenue")).alias("parts")))
    # Months without sales up to the next one with sales.  One row per month, so one task is enough.
    following = F.add_months(F.lead("first").over(Window.orderBy("first")), -1)
    latest = month_start(F.to_date(movements.agg(F.greatest(F.max("issued_at"), F.max("cancelled_at"))).scalar()))
    pairs = (parts.withColumn("until", F.coalesce(following, "first"))
             .withColumn("month", F.explode(F.sequence("first", "until", monthly)))
             .withColumn("parts", F.when(F.col("month") == F.col("first"), F.col("parts")).otherwise(F.array()))
             .withColumn("reported_month", F.explode(F.sequence(F.col("month"), latest, monthly))))

    def standing(amount: str, at: str) -> Column:
        left = F.filter("parts", lambda x: x["cancelled"].isNull() | (x["cancelled"] > F.col(at)))
        return F.aggregate(left, F.lit(0).cast(TOTAL), lambda so_far, x: (so_far + x[amount]).cast(TOTAL))

    out = pairs.select("month", "reported_month", standing("revenue", "reported_month").alias("revenue"),
                       standing("channel_revenue", "reported_month").alias("channel_revenue"), standing("revenue", "month").alias("first_revenue"))
    return out.select("month", "reported_month", "revenue", "channel_revenue",
                      pct((F.col("first_revenue") - F.col("revenue")).cast(TOTAL), "first_revenue", out_type=TOTAL, zero=False).alias("cancelled_pct"))


def forecast_customer_revenue(sales: DataFrame, customers: DataFrame, anchor_day: Column,
                              smoothing: float = 0.2, spans: int = 8) -> DataFrame:
    """Expected sales of each customer in the three months after `anchor_day`, and the same forecast
    made three months earlier beside what came of it.

    The forecast is an exponentially weighted mean of the last `spans` spans of three months, each
    span counting 1 - `smoothing` times as much as the next one.  Spans before a customer was
    registered or bought for the first time don't count, so new customers aren't held to be small.
    `sales` are valid sales of all history."""
    if not 0 < smoothing < 1 or spans < 1:
        raise ValueError("smoothing must be between 0 and 1, and spans at least 1")
    day = F.to_date("issued_at")
    ends = [F.add_months(anchor_day, -3 * k) for k in range(spans + 2)]  # of span 1, the latest, and those before it
    span = sum(((F.col("day") <= end).cast("int") for end in ends[1:-1]), F.lit(1))
    recent = sales.where((day > ends[-1]) & (day <= ends[0])).select("customer_id", day.alias("day"), to_cents("amount").alias("amount"))
    bought = (recent.withColumn("span", span).groupBy("customer_id")
              .agg(F.min("day").alias("first_day"), *[total_where(F.col("span") == k + 1).alias(f"span_{k + 1}") for k in range(spans + 1)]))

    def forecast(after: int) -> Column:
        """From the spans that ended before the latest `after` ones."""
        since = F.least(F.to_date("registered_at"), "first_day")
        amount = weight = F.lit(0.0)
        for k in range(spans):
            share = F.when(ends[after + k] >= since, F.lit((1 - smoothing) ** k)).otherwise(0.0)
            amount = amount + share * F.col(f"span_{after + k + 1}").cast("double")
            weight = weight + share
        return F.coalesce(F.greatest(F.try_divide(amount, weight), F.lit(0.0)), F.lit(0.0))

    return customers.select("customer_id", "registered_at").join(bought, "customer_id", "left").select(
        "customer_id", F.coalesce("span_1", F.lit(0)).cast(TOTAL).alias("actual_revenue"),
        forecast(1).alias("backtest_revenue"), forecast(0).alias("forecast_revenue"))

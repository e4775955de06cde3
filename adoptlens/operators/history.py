"""Adoption over time, and what the first channel purchase changed.

State changes are dated events, summed up over the months, and totals of a span are differences of
running daily totals.  So neither users nor invoices are repeated for each month or span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoptlens.functions.calendar import month_start
from adoptlens.functions.codes import is_channel
from adoptlens.functions.money import TOTAL, pct, to_cents, total, total_where
from adoptlens.rules import DEFAULT_RULES, Rules

_STATES = ("not_registered", "not_integrated", "integrated_no_purchase", "integrated_buying")


def adoption_history(staged: DataFrame, customers: DataFrame, sales: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Platform users per funnel state at the end of every month that `sales` (valid sales of all
    history) spans.

    A user's customer is the lowest one registered so far under the tax ID.  One registered later
    may take over and undo 'buying', so each customer counts for the months in which it is the
    match.  Integration is taken as it stands today."""
    users = staged.groupBy("tax_id").agg(F.count_if(F.col("integrated") == 1).alias("with"),
                                         F.count_if(F.col("integrated") != 1).alias("without"))
    # Per tax ID and month one candidate is left, however many customers share the ID.
    joined = (customers.where("tax_id is not null and registered_at is not null")
              .join(users.select("tax_id"), "tax_id", "left_semi")
              .groupBy("tax_id", month_start(F.to_date("registered_at")).alias("since")).agg(F.min("customer_id").alias("customer_id")))
    so_far = Window.partitionBy("tax_id").orderBy("since")
    matches = (joined.withColumn("lowest", F.min("customer_id").over(so_far)).where("customer_id = lowest")
               .withColumn("until", F.lead("since").over(so_far)))
    bought = (sales.where(is_channel("layout", rules)).groupBy("customer_id")
              .agg(month_start(F.to_date(F.min("issued_at"))).alias("bought")))
    known = (matches.join(bought, "customer_id", "left").join(users, "tax_id")
             .withColumn("buys", F.when(F.col("bought").isNotNull(), F.greatest("since", "bought"))))
    buys = F.col("buys").isNotNull() & (F.col("until").isNull() | (F.col("buys") < F.col("until")))
    first = F.row_number().over(so_far) == 1

    def event(month, **changes):
        return F.struct(month.alias("month"), *[changes.get(s, F.lit(0)).cast("long").alias(s) for s in _STATES])

    plus, minus = F.col("with"), -F.col("with")
    events = known.withColumn("first", first).select(F.explode(F.array(
        event(F.when(F.col("first"), F.col("since")), not_registered=-F.col("with") - F.col("without"), not_integrated=F.col("without")),
        event(F.col("since"), integrated_no_purchase=plus),
        event(F.when(buys, F.col("buys")).otherwise(F.col("until")), integrated_no_purchase=minus),
        event(F.when(buys, F.col("buys")), integrated_buying=plus),
        event(F.when(buys, F.col("until")), integrated_buying=minus))).alias("e")).select("e.*").where("month is not null")

    span = sales.agg(month_start(F.to_date(F.min("issued_at"))).alias("from"), month_start(F.to_date(F.max("issued_at"))).alias("to"))
    months = span.where("from is not null").select(F.explode(F.sequence("from", "to", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    everyone = users.select(F.lit(None).cast("date").alias("month"), (F.col("with") + F.col("without")).alias(_STATES[0]),
                            *[F.lit(0).cast("long").alias(s) for s in _STATES[1:]])
    changes = (events.unionByName(everyone).groupBy("month").agg(*[F.sum(s).alias(s) for s in _STATES])
               .join(months.withColumnRenamed("month", "listed"), F.col("month") == F.col("listed"), "full"))
    # One row per month from here on; months before the first sale only add to the start.
    running = Window.orderBy(F.coalesce("listed", "month").asc_nulls_first())
    out = changes.select("listed", *[F.coalesce(F.sum(s).over(running), F.lit(0)).alias(s) for s in _STATES]).where("listed is not null")
    return out.select(F.col("listed").alias("month"), *_STATES, (F.col(_STATES[0]) + F.col(_STATES[1]) + F.col(_STATES[2])).alias("open_opportunities"))


def channel_uplift(sales: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each channel buyer's sales in the year before and the year from the first channel purchase,
    against the same two spans of all customers who never bought through the channel.

    Invoices are first reduced to customer and day.  The others' spans are looked up in running
    totals by date, one row per day."""
    known = customers.select("customer_id").dropDuplicates(["customer_id"])
    channel = is_channel("layout", rules)
    daily = (sales.groupBy("customer_id", F.to_date("issued_at").alias("day"))
             .agg(total(to_cents("amount")).alias("revenue"), total_where(channel, to_cents("amount")).alias("channel"),
                  F.max(channel).alias("through")).join(known, "customer_id", "left_semi"))
    first = daily.groupBy("customer_id").agg(F.min(F.when(F.col("through"), F.col("day"))).alias("first_channel_on"))
    buyers = first.where("first_channel_on is not null")
    start, since, end = F.add_months("first_channel_on", -12), F.col("first_channel_on"), F.add_months("first_channel_on", 12)
    before, after = (F.col("day") >= start) & (F.col("day") < since), (F.col("day") >= since) & (F.col("day") < end)
    own = daily.join(buyers, "customer_id").groupBy("customer_id", "first_channel_on").agg(
        total_where(before, "revenue").alias("revenue_before"), total_where(after, "revenue").alias("revenue_after"),
        total_where(after, "channel").alias("channel_revenue_after"))

    others = (daily.join(first.where("first_channel_on is null").select("customer_id"), "customer_id", "left_semi")
              .groupBy("day").agg(F.sum("revenue").alias("revenue")))
    span = daily.agg(F.min("day").alias("low"), F.max("day").alias("high"))
    days = span.where("low is not null").select("low", "high", F.explode(F.sequence(
        F.add_months("low", -13), F.add_months("high", 13), F.expr("INTERVAL 1 DAY"))).alias("day"))
    # `until` is what the others bought up to the evening before; a few thousand rows at any scale.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    running = days.join(others, "day", "left").select(
        "day", "low", "high", F.coalesce(F.sum("revenue").over(earlier), F.lit(0)).cast(TOTAL).alias("until"))
    at = lambda name: running.select(F.col("day").alias(name), F.col("until").alias(f"until_{name}"))
    spans = (buyers.select("first_channel_on").distinct().withColumn("start", start).withColumn("end", end)
             .join(running.withColumnRenamed("day", "first_channel_on"), "first_channel_on")
             .join(at("start"), "start").join(at("end"), "end"))
    base, then = F.col("until") - F.col("until_start"), F.col("until_end") - F.col("until")
    compared = spans.select("first_channel_on", pct((then - base).cast(TOTAL), base.cast(TOTAL), out_type=TOTAL, zero=False).alias("others_change_pct"),
                            ((F.col("start") >= F.col("low")) & (F.date_sub("end", 1) <= F.col("high"))).cast("int").alias("is_complete"))
    change = pct((F.col("revenue_after") - F.col("revenue_before")).cast(TOTAL), "revenue_before", out_type=TOTAL, zero=False)
    return (own.withColumn("change_pct", change).join(compared, "first_channel_on")
            .select("customer_id", "first_channel_on", "revenue_before", "revenue_after", "channel_revenue_after", "change_pct", "others_change_pct",
                    (F.col("change_pct") - F.col("others_change_pct")).cast(TOTAL).alias("uplift_points"), "is_complete"))

"""Star schema: dimensions, bridge, sales fact and last purchase.

Every function takes raw DataFrames and returns a DataFrame; nothing is
collected.  The window anchor is a scalar subquery over the movements, so the
whole fact is one lazy plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adoptlens.functions.calendar import (cycle_label_of_year, cycle_month_no,
                                          cycle_start_year, month_name)
from adoptlens.functions.codes import (branch_label, decode, is_channel, is_valid_sale,
                                       status_label)
from adoptlens.functions.money import to_cents, total_where
from adoptlens.operators.joins import apart, master_lookup
from adoptlens.rules import DEFAULT_RULES, Rules

MOVEMENT_COLUMNS = ("invoice_no", "issued_at", "customer_id", "branch_id", "layout", "amount",
                    "seller_id", "kind", "cancelled_at")


def movement_anchor(movements: DataFrame) -> Column:
    """Latest issue time over every movement row (any kind, cancelled or not,
    known customer or not), time of day kept: a scalar subquery."""
    return movements.agg(F.max("issued_at")).scalar()


def anchor_date(movements: DataFrame) -> Column:
    return F.to_date(movement_anchor(movements))


def anchor_value(movements: DataFrame):
    """The anchor as a Python value: one aggregate over one column.

    Passing it to `fact_sales` turns the window into a literal filter that
    reaches the Parquet scan, so row groups (and month partitions) older
    than the window are skipped instead of read."""
    return movements.agg(F.max("issued_at")).first()[0]


def trailing_window(df: DataFrame, anchor: Column, ts: str = "issued_at",
                    years: int = 2) -> DataFrame:
    """Rows with `ts` at or after `anchor` minus `years` calendar years.

    The anchor keeps its time of day: the interval is subtracted from the
    timestamp, not from its date."""
    return df.where(F.col(ts) >= anchor - F.expr(f"INTERVAL '{years}' YEAR"))


def label_missing(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Replace nulls in the given columns with a label; rows are never dropped."""
    return df.select(*[F.coalesce(F.col(c), F.lit(labels[c])).alias(c) if c in labels else F.col(c)
                       for c in df.columns])


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   values: list[str]) -> DataFrame:
    """Per key, the values of the row that is greatest by `order` (later
    columns break ties).  A grouped maximum of a struct, so partial
    aggregation collapses hot keys before the shuffle; ties on the whole
    order fall to the greater values."""
    top = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_top")
    return df.groupBy(*keys).agg(top).select(*keys, *[F.col(f"_top.{c}").alias(c)
                                                      for c in order + values])


def valid_sales(movements: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All-history valid sales: dated, not cancelled, of the sale kind.

    Identical re-exported rows are kept once; rows that share an invoice
    number but differ stay apart.  The de-duplication hashes on every column,
    so no single key can skew it."""
    return movements.where(is_valid_sale(rules)).select(*MOVEMENT_COLUMNS).dropDuplicates()


def wall_clock(value: dt.datetime) -> Column:
    """A zoneless time as a literal, whatever the time zones of Python and of the session."""
    return F.lit(str(value)).cast("timestamp_ntz")


def window_sales(movements: DataFrame, customers: DataFrame,
                 rules: Rules = DEFAULT_RULES, anchor=None) -> DataFrame:
    """The sales fact with the issue time of each row (see `fact_sales`)."""
    anchor = movement_anchor(movements) if anchor is None else wall_clock(anchor)
    sales = (trailing_window(movements.where(is_valid_sale(rules)), anchor, "issued_at",
                             rules.window_years)
             .select(*MOVEMENT_COLUMNS)
             .dropDuplicates())
    keys = (customers.select("customer_id", "tax_id").dropDuplicates(["customer_id"])
            .select(apart("customer_id").alias("_key"), "tax_id"))
    joined = sales.withColumn("_key", apart("customer_id")).join(keys, "_key", "inner")
    channel = is_channel("layout", rules)
    return joined.select(
        "issued_at",
        "invoice_no",
        F.to_date("issued_at").alias("issued_on"),
        "customer_id",
        "tax_id",
        "branch_id",
        branch_label("branch_id", rules).alias("branch"),
        F.coalesce(F.col("layout"), F.lit(rules.no_layout)).alias("layout"),
        F.when(channel, F.lit(rules.channel_label)).otherwise(F.lit(rules.other_channel_label))
        .alias("channel"),
        channel.cast("int").alias("is_channel"),
        to_cents("amount").alias("amount"),
        "seller_id",
    )


def fact_sales(movements: DataFrame, customers: DataFrame,
               rules: Rules = DEFAULT_RULES, anchor=None) -> DataFrame:
    """Sales fact: valid sales of known customers within `window_years`
    calendar years of the latest movement.

    Branch and seller come from the invoice.  The customer join is an inner
    join, the one place where absence drops a row.  `anchor` (see
    `anchor_value`) fixes the window end as a literal; by default it is a
    scalar subquery and the plan stays lazy."""
    return window_sales(movements, customers, rules, anchor).drop("issued_at")


def dim_customer(customers: DataFrame, cities: DataFrame, groups: DataFrame,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every customer with group, city and status labels, blocked ones included.

    The city is looked up on (city_code, state): codes repeat across states."""
    city = cities.select("city_code", "state", F.col("city").alias("_city")) \
        .dropDuplicates(["city_code", "state"])
    group = groups.select("group_id", F.col("group_name").alias("_group")) \
        .dropDuplicates(["group_id"])
    df = master_lookup(customers, city, ["city_code", "state"])
    df = label_missing(master_lookup(df, group, "group_id"), {"_group": rules.no_group, "_city": rules.not_informed})
    return df.select(
        "customer_id", "tax_id", "legal_name", "trade_name",
        F.col("_group").alias("group_name"), F.col("_city").alias("city"),
        "state", "blocked",
        status_label("blocked", rules).alias("status"),
        F.to_date("registered_at").alias("registered_on"),
    )


def dim_seller(sellers: DataFrame, supervisors: DataFrame,
               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sellers with status and supervisor name; blocked and unsupervised stay."""
    sup = supervisors.select("supervisor_id", F.col("supervisor_name").alias("_sup")) \
        .dropDuplicates(["supervisor_id"])
    df = label_missing(master_lookup(sellers, sup, "supervisor_id"), {"_sup": rules.no_supervisor})
    return df.select(
        "seller_id", "seller_name", "blocked",
        status_label("blocked", rules).alias("status"),
        "supervisor_id",
        F.col("_sup").alias("supervisor_name"),
    )


def distinct_links(links: DataFrame) -> DataFrame:
    """Seller links, one row per (customer, branch); repeated rows are copies."""
    return links.select("customer_id", "branch_id", "seller_id") \
        .dropDuplicates(["customer_id", "branch_id"])


def bridge_customer_branch(customers: DataFrame, links: DataFrame,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per seller link, plus one row per customer without a link.

    Deliberately not unique per customer: count customers with a distinct
    count."""
    df = customers.select("customer_id", "tax_id").join(distinct_links(links), "customer_id", "left")
    return df.select("customer_id", "tax_id", "branch_id",
                     branch_label("branch_id", rules).alias("branch"), "seller_id")


def dim_branch(spark, links: DataFrame, movements: DataFrame,
               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Branch dimension over every branch code either fact uses, plus the
    configured branches."""
    fixed = spark.createDataFrame([(b,) for b, _ in rules.branch_labels], "branch_id int")
    codes = (links.select("branch_id").union(movements.select("branch_id")).distinct()
             .where(F.col("branch_id").isNotNull())
             .union(fixed).distinct())
    state_of = tuple((b, s) for s, b in rules.state_branches)
    return codes.select(
        "branch_id",
        branch_label("branch_id", rules).alias("branch"),
        decode("branch_id", state_of, None).alias("state"),
    )


def _latest(scope: Column | None) -> Column:
    # Latest sale by issue time, then by the higher invoice number.
    value = F.struct("issued_at", "invoice_no", "branch_id")
    return F.max(value if scope is None else F.when(scope, value))


def last_purchase(customers: DataFrame, movements: DataFrame,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per customer, over all history: the last valid sale overall and the
    last through the channel.

    One grouped pass with two conditional maxima replaces a ranked window per
    scope: partial aggregation collapses a hot customer before the shuffle."""
    latest = (movements.where(is_valid_sale(rules))
              .groupBy("customer_id")
              .agg(_latest(None).alias("_any"), _latest(is_channel("layout", rules)).alias("_ch")))
    df = customers.select("customer_id", "tax_id").join(latest, "customer_id", "left")

    def scope(prefix: str, alias: str, none_label: str) -> list[Column]:
        s = F.col(alias)
        bought = s.isNotNull()
        return [
            F.to_date(s["issued_at"]).alias(f"{prefix}_last_date"),
            s["invoice_no"].alias(f"{prefix}_last_invoice"),
            s["branch_id"].alias(f"{prefix}_last_branch_id"),
            F.when(~bought, F.lit(none_label))
             .otherwise(decode(s["branch_id"], rules.branch_labels, rules.unknown_branch))
             .alias(f"{prefix}_last_branch"),
            bought.cast("int").alias(f"{prefix}_bought"),
        ]

    return df.select("customer_id", "tax_id",
                     *scope("any", "_any", rules.no_purchase),
                     *scope("channel", "_ch", rules.no_channel_purchase))


def dim_calendar(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Daily calendar from 1 January of the fact's first year to 31 December
    of its last, with cycle columns and range flags."""
    bounds = fact.agg(F.min("issued_on").alias("_lo"), F.max("issued_on").alias("_hi"))
    days = bounds.select(
        "_lo", "_hi",
        F.explode(F.sequence(F.make_date(F.year("_lo"), F.lit(1), F.lit(1)),
                             F.make_date(F.year("_hi"), F.lit(12), F.lit(31)))).alias("date"))
    start = rules.cycle_start_month
    cy = cycle_start_year("date", start)
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        cy.alias("cycle_start_year"),
        cycle_label_of_year(cy).alias("cycle_label"),
        cycle_month_no("date", start).alias("cycle_month_no"),
        month_name("date").alias("cycle_month_name"),
        F.col("date").between(F.col("_lo"), F.col("_hi")).cast("int").alias("in_data_range"),
        ((F.col("date") > F.add_months("_hi", -12)) & (F.col("date") <= F.col("_hi")))
        .cast("int").alias("in_last_12_months"),
    )


def purchase_status(customers: DataFrame, fact: DataFrame, last: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active (in the fact), Lapsed (bought only before it) or Never, with
    the follow-up."""
    active = fact.select("customer_id").distinct().withColumn("_active", F.lit(True))
    df = (customers.select("customer_id")
          .join(last.select("customer_id", "any_bought", "any_last_date", "channel_bought"),
                "customer_id", "left")
          .join(active, "customer_id", "left"))
    status = (F.when(F.col("_active").isNotNull(), F.lit(rules.status_active[0]))
              .when(F.col("any_bought") == 1, F.lit(rules.status_lapsed[0]))
              .otherwise(F.lit(rules.status_never[0])))
    follow = decode(status, (rules.status_active, rules.status_lapsed), rules.status_never[1])
    return df.select("customer_id", status.alias("purchase_status"),
                     follow.alias("follow_up"), "any_last_date", "channel_bought")


def lapsed_channel_buyers(last: DataFrame, customers: DataFrame, anchor_day: Column,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel buyers whose last channel sale is 12 months or more before the
    anchor date, and whether they still buy through other channels."""
    cut = F.add_months(anchor_day, -12)
    names = customers.select("customer_id", "legal_name").dropDuplicates(["customer_id"])
    df = last.where((F.col("channel_bought") == 1) & (F.col("channel_last_date") <= cut)) \
        .join(names, "customer_id", "left")
    return df.select("customer_id", "tax_id", "legal_name", "channel_last_date",
                     "channel_last_invoice", "any_last_date",
                     F.coalesce((F.col("any_last_date") > cut).cast("int"), F.lit(0))
                     .alias("still_buying"))


def reactivation_list(status: DataFrame, last: DataFrame, dim_cust: DataFrame,
                      links: DataFrame, anchor_day: Column,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lapsed customers with their last purchase and the seller of the
    branch they last bought from."""
    lapsed = status.where(F.col("purchase_status") == rules.status_lapsed[0]).select("customer_id")
    df = (lapsed.join(last.select("customer_id", "tax_id", "any_last_date", "any_last_invoice",
                                  "any_last_branch_id", "channel_bought"), "customer_id", "left")
          .join(dim_cust.select("customer_id", "legal_name", "status")
                .dropDuplicates(["customer_id"]), "customer_id", "left"))
    owner = distinct_links(links).select("customer_id", F.col("branch_id").alias("any_last_branch_id"),
                                         "seller_id")
    df = df.join(owner, ["customer_id", "any_last_branch_id"], "left")
    return df.select("customer_id", "tax_id", "legal_name", "status", "any_last_date",
                     "any_last_invoice", "any_last_branch_id", "channel_bought",
                     F.datediff(anchor_day, F.col("any_last_date")).alias("days_since"),
                     "seller_id")


def overdue_customers(sales: DataFrame, fact: DataFrame, last: DataFrame, links: DataFrame, anchor_day: Column,
                      times: float = 3.0, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active customers silent for more than `times` their usual gap between purchase days.

    `sales` are valid sales of all history, first reduced to one row per customer and day: so the
    largest customer has no more rows than the calendar, and repeated invoices don't change the
    rhythm.  A single purchase day makes none.  The seller is that of the branch last bought from."""
    days = sales.select("customer_id", F.to_date("issued_at").alias("day")).distinct()
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")))
    rhythm = days.withColumn("gap", gap).groupBy("customer_id").agg(
        F.max("day").alias("last_bought_on"), F.median("gap").cast("double").alias("usual_gap_days"))
    current = F.col("issued_on") > F.add_months(anchor_day, -12)
    active = fact.groupBy("customer_id").agg(total_where(current).alias("current_revenue"))
    late = (rhythm.withColumn("days_since", F.datediff(anchor_day, F.col("last_bought_on")))
            .where(F.col("days_since") > times * F.col("usual_gap_days")).join(active, "customer_id"))
    owner = distinct_links(links).withColumnRenamed("branch_id", "any_last_branch_id")
    return (late.join(last.select("customer_id", "any_last_branch_id"), "customer_id")
            .join(owner, ["customer_id", "any_last_branch_id"], "left")
            .select("customer_id", "last_bought_on", "days_since", "usual_gap_days", "current_revenue", "seller_id"))

"""Channel revenue measures over the sales fact.

Each measure is a grouped aggregate: Spark aggregates partially on every
partition before the shuffle, so a hot customer or month never reaches one
task as raw rows.  Distinct buyer counts stay exact (count_distinct) except
in the one measure whose purpose is an estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adoptlens.functions.calendar import cycle_label, cycle_start_year, month_start
from adoptlens.functions.codes import channel_row
from adoptlens.functions.money import TOTAL, pct, ratio, total, total_where
from adoptlens.operators.joins import master_lookup
from adoptlens.rules import DEFAULT_RULES, Rules


def channel_buyers() -> Column:
    """Distinct customers among channel rows."""
    return F.count_distinct(F.when(channel_row(), F.col("customer_id")))


def period_of(anchor_day: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """'Current' when the sale date is after the anchor date minus 12 months
    (the same day a year earlier), else 'Prior'."""
    return (F.when(F.col("issued_on") > F.add_months(anchor_day, -12), F.lit(rules.current_period))
            .otherwise(F.lit(rules.prior_period)))


def channel_summary(fact: DataFrame, by: list) -> DataFrame:
    """Invoices, revenue, channel revenue, channel share and channel buyers
    per group."""
    return (fact.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("invoices"),
                 total("amount").alias("revenue"),
                 total_where(channel_row()).alias("channel_revenue"),
                 channel_buyers().alias("channel_buyers"))
            .withColumn("channel_share_pct", pct("channel_revenue", "revenue")))


def channel_by_period(fact: DataFrame, anchor_day: Column,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    df = channel_summary(fact.withColumn("period", period_of(anchor_day, rules)), ["period"])
    return df.select("period", "invoices", "revenue", "channel_revenue",
                     "channel_share_pct", "channel_buyers")


def period_variation(summary: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Prior against current for each measure of `channel_by_period`:
    percent change for counts and amounts, difference for share and buyers."""
    measures = [("invoices", True), ("revenue", True), ("channel_revenue", True),
                ("channel_share_pct", False), ("channel_buyers", False)]
    p, c = rules.prior_period, rules.current_period
    aggs = []
    for name, _ in measures:
        aggs.append(F.max(F.when(F.col("period") == p, F.col(name).cast(TOTAL))).alias(f"p_{name}"))
        aggs.append(F.max(F.when(F.col("period") == c, F.col(name).cast(TOTAL))).alias(f"c_{name}"))
    wide = summary.agg(*aggs)
    rows = []
    for name, relative in measures:
        prior, cur = F.col(f"p_{name}"), F.col(f"c_{name}")
        if relative:
            change = pct(cur - prior, prior, out_type=TOTAL, zero=False)
        else:
            change = (cur - prior).cast(TOTAL)
        rows.append(F.struct(F.lit(name).alias("measure"), prior.alias("prior"),
                             cur.alias("current"), change.alias("change")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


_CYCLE_AND_BRANCH = ("cycle_start_year", "branch_id")


def channel_share(fact: DataFrame, rules: Rules = DEFAULT_RULES,
                  by: tuple[str, ...] = _CYCLE_AND_BRANCH) -> DataFrame:
    """Channel share per cycle start year and branch 1 and 2, with zeros for
    pairs without sales; or per other columns of the fact, for the values
    that have sales."""
    start = rules.cycle_start_month
    df = fact.withColumn("cycle_start_year", cycle_start_year("issued_on", start))
    sums = df.groupBy(*by).agg(
        total("amount").alias("revenue"), total_where(channel_row()).alias("channel_revenue"))
    if tuple(by) != _CYCLE_AND_BRANCH:
        return sums.withColumn("channel_share_pct", pct("channel_revenue", "revenue"))
    years = df.select("cycle_start_year").distinct()
    branches = fact.sparkSession.createDataFrame(
        [(b,) for b, _ in rules.branch_labels], "branch_id int")
    grid = years.crossJoin(F.broadcast(branches))
    out = grid.join(sums, list(by), "left")
    zero = F.lit(0).cast(TOTAL)
    return out.select(
        "cycle_start_year", "branch_id",
        F.coalesce("revenue", zero).alias("revenue"),
        F.coalesce("channel_revenue", zero).alias("channel_revenue"),
        pct(F.coalesce("channel_revenue", zero), F.coalesce("revenue", zero))
        .alias("channel_share_pct"))


def average_ticket(fact: DataFrame, rules: Rules = DEFAULT_RULES,
                   by: tuple[str, ...] = ("cycle_label",)) -> DataFrame:
    """Revenue per invoice, overall and through the channel, per cycle or per
    other columns of the fact."""
    df = fact.withColumn("cycle_label", cycle_label("issued_on", rules.cycle_start_month))
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("invoices"), total("amount").alias("_rev"),
        F.count_if(channel_row()).alias("channel_invoices"),
        total_where(channel_row()).alias("_crev"))
    return agg.select(
        *by, "invoices",
        ratio("_rev", "invoices").alias("avg_ticket"),
        "channel_invoices",
        ratio("_crev", "channel_invoices").alias("channel_avg_ticket"))


def revenue_per_buyer(fact: DataFrame, anchor_day: Column,
                      rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ("period",)) -> DataFrame:
    """Channel revenue per distinct channel buyer, per period or per other
    columns of the fact."""
    df = fact.withColumn("period", period_of(anchor_day, rules))
    agg = df.groupBy(*by).agg(total_where(channel_row()).alias("channel_revenue"),
                              channel_buyers().alias("channel_buyers"))
    return agg.select(*by, "channel_revenue", "channel_buyers",
                      ratio("channel_revenue", "channel_buyers").alias("revenue_per_buyer"))


def channel_sales_by_customer(fact: DataFrame, customers: DataFrame,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel revenue, invoices and ticket per customer key (never by name)."""
    agg = (fact.where(channel_row()).groupBy("customer_id")
           .agg(total("amount").alias("channel_revenue"),
                F.count(F.lit(1)).alias("channel_invoices")))
    names = customers.select("customer_id", "legal_name").dropDuplicates(["customer_id"])
    df = agg.join(names, "customer_id", "left")
    return df.select("customer_id", "legal_name", "channel_revenue", "channel_invoices",
                     ratio("channel_revenue", "channel_invoices").alias("channel_ticket"))


def channel_sales_by_seller(fact: DataFrame, sellers_dim: DataFrame,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel revenue, invoices, buyers and ticket per credited seller key."""
    agg = (fact.where(channel_row()).groupBy("seller_id")
           .agg(total("amount").alias("channel_revenue"),
                F.count(F.lit(1)).alias("channel_invoices"),
                F.count_distinct("customer_id").alias("channel_buyers")))
    names = sellers_dim.select("seller_id", "seller_name", "supervisor_name")
    df = master_lookup(agg, names, "seller_id")
    return df.select("seller_id", "seller_name", "supervisor_name", "channel_revenue",
                     "channel_invoices", "channel_buyers",
                     ratio("channel_revenue", "channel_invoices").alias("channel_ticket"))


def monthly_channel_trend(fact: DataFrame) -> DataFrame:
    df = fact.withColumn("month", month_start("issued_on"))
    return df.groupBy("month").agg(total("amount").alias("revenue"),
                                   total_where(channel_row()).alias("channel_revenue"),
                                   channel_buyers().alias("channel_buyers"))


def approx_channel_buyers_by_month(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """HyperLogLog++ estimate of distinct channel buyers per month: a fixed
    size sketch per month, merged across partitions, instead of a shuffle of
    every (month, customer) pair."""
    df = fact.where(channel_row()).withColumn("month", month_start("issued_on"))
    return df.groupBy("month").agg(
        F.approx_count_distinct("customer_id", rules.approx_rsd).cast("double")
        .alias("approx_channel_buyers"))


def channel_by_cycle(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    df = fact.withColumn("cycle_label", cycle_label("issued_on", rules.cycle_start_month))
    agg = df.groupBy("cycle_label").agg(
        F.count(F.lit(1)).alias("invoices"), total("amount").alias("revenue"),
        total_where(channel_row()).alias("channel_revenue"),
        channel_buyers().alias("channel_buyers"),
        F.count_if(channel_row()).alias("_cinv"))
    return agg.select("cycle_label", "invoices", "revenue", "channel_revenue",
                      pct("channel_revenue", "revenue").alias("channel_share_pct"),
                      "channel_buyers",
                      ratio("channel_revenue", "_cinv").alias("channel_avg_ticket"))


def customer_revenue_by_cycle(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    df = fact.withColumn("cycle_start_year", cycle_start_year("issued_on", rules.cycle_start_month))
    return df.groupBy("customer_id", "cycle_start_year").agg(
        F.count(F.lit(1)).alias("invoices"), total("amount").alias("revenue"),
        total_where(channel_row()).alias("channel_revenue"))


def channel_share_by_state_cycle(fact: DataFrame, customers: DataFrame,
                                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel revenue, share and buyers per customer state and cycle.

    Sales are first reduced to (customer, cycle) totals, so the state lookup
    joins one row per customer and cycle instead of every invoice."""
    df = fact.withColumn("cycle_label", cycle_label("issued_on", rules.cycle_start_month))
    per_customer = df.groupBy("customer_id", "cycle_label").agg(
        total("amount").alias("_rev"), total_where(channel_row()).alias("_crev"),
        F.max(F.col("is_channel")).alias("_ch"))
    states = customers.select("customer_id", "state").dropDuplicates(["customer_id"])
    joined = per_customer.join(states, "customer_id", "left")
    agg = joined.groupBy("state", "cycle_label").agg(
        total("_rev").alias("revenue"), total("_crev").alias("channel_revenue"),
        F.count_if(F.col("_ch") == 1).alias("channel_buyers"))
    return agg.select("state", "cycle_label", "revenue", "channel_revenue",
                      pct("channel_revenue", "revenue").alias("channel_share_pct"),
                      "channel_buyers")


def channel_mix_by_layout(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    df = fact.withColumn("cycle_label", cycle_label("issued_on", rules.cycle_start_month))
    agg = df.groupBy("cycle_label", "layout").agg(F.count(F.lit(1)).alias("invoices"),
                                                  total("amount").alias("revenue"))
    # The window runs over the aggregate (cycles x layouts), never over the fact.
    cycle_rev = F.sum("revenue").over(Window.partitionBy("cycle_label")).cast(TOTAL)
    return agg.select("cycle_label", "layout", "invoices", "revenue",
                      pct("revenue", cycle_rev).alias("share_pct"))


def top_customers_by_revenue(fact: DataFrame, customers: DataFrame, n: int = 100,
                             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The `n` customers with the highest revenue, ties to the lower id.

    The limit is the feature: Spark keeps a top-n per partition and merges
    them, so no task sees more than n rows per partition."""
    agg = fact.groupBy("customer_id").agg(total("amount").alias("revenue"),
                                          total_where(channel_row()).alias("channel_revenue"))
    top = agg.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())).cast("int"))
    # Only the chosen customers' names are looked up: their ids (at most n,
    # so a bounded broadcast) select the rows of the customer master.
    chosen = F.broadcast(ranked.select("customer_id"))
    names = customers.select("customer_id", "legal_name").join(chosen, "customer_id", "left_semi") \
        .dropDuplicates(["customer_id"])
    df = ranked.join(F.broadcast(names), "customer_id", "left")
    return df.select("rank", "customer_id", "legal_name", "revenue", "channel_revenue",
                     pct("channel_revenue", "revenue").alias("channel_share_pct")).orderBy("rank")


def channel_buyer_flow(fact: DataFrame, anchor_day: Column,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Retained, new and lost channel buyers between Prior and Current, with
    the channel revenue of each group in both periods."""
    cur = F.col("period") == rules.current_period
    per_customer = (fact.where(channel_row())
                    .withColumn("period", period_of(anchor_day, rules))
                    .groupBy("customer_id")
                    .agg(total_where(~cur).alias("_prior"), total_where(cur).alias("_cur"),
                         F.max(F.when(~cur, 1)).alias("_in_prior"),
                         F.max(F.when(cur, 1)).alias("_in_cur")))
    flow = (F.when(F.col("_in_prior").isNotNull() & F.col("_in_cur").isNotNull(), "retained")
            .when(F.col("_in_cur").isNotNull(), "new").otherwise("lost"))
    agg = per_customer.groupBy(flow.alias("flow")).agg(
        F.count(F.lit(1)).alias("buyers"), total("_prior").alias("prior_channel_revenue"),
        total("_cur").alias("current_channel_revenue"))
    flows = fact.sparkSession.createDataFrame([("retained",), ("new",), ("lost",)], "flow string")
    zero = F.lit(0).cast(TOTAL)
    return flows.join(agg, "flow", "left").select(
        "flow", F.coalesce("buyers", F.lit(0).cast("long")).alias("buyers"),
        F.coalesce("prior_channel_revenue", zero).alias("prior_channel_revenue"),
        F.coalesce("current_channel_revenue", zero).alias("current_channel_revenue"))



def channel_share_by_group_cycle(fact: DataFrame, dim_customer: DataFrame,
                                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel revenue, share and buyers per customer group and cycle.

    Sales are reduced to (customer, cycle) totals before the group lookup."""
    df = fact.withColumn("cycle_label", cycle_label("issued_on", rules.cycle_start_month))
    per_customer = df.groupBy("customer_id", "cycle_label").agg(
        total("amount").alias("_rev"), total_where(channel_row()).alias("_crev"),
        F.max(F.col("is_channel")).alias("_ch"))
    groups = dim_customer.select("customer_id", "group_name").dropDuplicates(["customer_id"])
    joined = per_customer.join(groups, "customer_id", "left")
    agg = joined.groupBy("group_name", "cycle_label").agg(
        total("_rev").alias("revenue"), total("_crev").alias("channel_revenue"),
        F.count_if(F.col("_ch") == 1).alias("channel_buyers"))
    return agg.select("group_name", "cycle_label", "revenue", "channel_revenue",
                      pct("channel_revenue", "revenue").alias("channel_share_pct"),
                      "channel_buyers")


def seller_portfolio_concentration(fact: DataFrame, sellers_dim: DataFrame,
                                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per credited seller: customers, revenue, the largest customer's share
    and the Herfindahl index of customer revenue shares (0-10000; 10000 is a
    single-customer portfolio).

    Invoices are reduced to (seller, customer) totals first; the shares are
    computed on those rows, so no step sees raw invoices of one seller."""
    per_customer = fact.groupBy("seller_id", "customer_id").agg(total("amount").alias("_rev"))
    per_seller = per_customer.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("customers"), total("_rev").alias("revenue"),
        F.max("_rev").alias("_top"),
        F.sum(F.pow(F.col("_rev").cast("double"), 2)).alias("_sq"))
    names = sellers_dim.select("seller_id", "seller_name")
    df = master_lookup(per_seller, names, "seller_id")
    # Herfindahl index in points: 10000 x sum(share^2) = 10000 x sum(rev^2) / revenue^2.
    # Squares of large revenues exceed every decimal type, so they are doubles.
    square = F.pow(F.col("revenue").cast("double"), 2)
    hhi = F.round(F.when(square > 0, F.lit(10000) * F.col("_sq") / square), 2).cast(TOTAL)
    return df.select("seller_id", "seller_name", "customers", "revenue",
                     pct("_top", "revenue").alias("top_customer_share_pct"),
                     hhi.alias("concentration_index"))

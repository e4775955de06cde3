"""An invented ERP and platform base that keeps the shape of a real one.

Only aggregate figures of the given tables are used: rows per month and kind, how amounts and
customers' revenue are distributed, and how many users stand at each step of the funnel.  Rows are
then dealt to these figures by number, so every share is met however small the base is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adoptlens.functions.codes import is_channel, is_valid_sale, norm_code
from adoptlens.functions.taxid import expected_check_digits, mask_tax_id, normalize_tax_id
from adoptlens.operators import funnel, measures, model, quality
from adoptlens.plans.adoption import opportunities_of
from adoptlens.rules import DEFAULT_RULES, Rules
from adoptlens.session import job_dir, run_id, shared_dir
from adoptlens.sources.tables import Tables, table_path

#: Columns that hold names, by table.
NAMES = (("cities", "city"), ("customer_groups", "group_name"), ("supervisors", "supervisor_name"), ("sellers", "seller_name"),
         ("customers", "legal_name"), ("customers", "trade_name"), ("platform_users", "platform_name"))
#: Amounts kept of each distribution, and rows that one task makes at once.
SLOTS, CHUNK = 1000, 100_000
# Steps of an additive sequence in four dimensions: consecutive numbers spread evenly over all of them.
_STEPS = [1.1673039782614187 ** -k for k in range(1, 5)]


def _percent(part, whole) -> Column:
    return F.coalesce(F.try_divide(100.0 * part, whole), F.lit(0.0)).cast("double")


def revenue_tenths(fact: DataFrame) -> DataFrame:
    """Revenue of each tenth of the fact's customers, those with most revenue first.

    Customers are ranked within buckets of similar revenue, and buckets among each other, so no
    task sorts them all."""
    bucket = F.floor(200 * F.log1p(F.greatest(F.col("revenue"), F.lit(0)).cast("double")))
    customers = fact.groupBy("customer_id").agg(F.sum("amount").alias("revenue")).withColumn("bucket", bucket)
    above = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)  # a few thousand buckets at most
    sizes = customers.groupBy("bucket").agg(F.count("*").alias("n"))
    sizes = sizes.select("bucket", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("revenue"), "customer_id"))
    # The first tenth is rounded up, and so are the others after it.
    return (customers.join(sizes, "bucket").withColumn("tenth", F.floor((rank - 1) / F.ceil(F.col("total") / 10)))
            .groupBy("tenth").agg(F.sum("revenue").alias("revenue"), F.count("*").alias("customers")))


def base_shape(t: Tables, fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The percentages by which an invented base is compared with the given one."""
    def named(df: DataFrame, name: Column, value: Column) -> DataFrame:
        return df.select(name.alias("measure"), value.cast("double").alias("value"))

    states = funnel.base_situation(opportunities_of(t, rules), rules)
    periods = t.spark.createDataFrame([(rules.prior_period,), (rules.current_period,)], "period string").join(
        measures.channel_by_period(fact, model.anchor_date(t.movements), rules), "period", "left")
    mean = fact.agg(F.avg("amount")).scalar()
    sales = fact.agg(F.sum("amount").alias("revenue"), F.sum(F.when(F.month("issued_on") > 6, F.col("amount"))).alias("late"),
                     F.count("*").alias("rows"), F.count_if(F.col("amount") < mean).alias("small"))
    gaps = quality.source_gaps(t.customers, t.cities, t.seller_links, t.sellers).crossJoin(t.customers.agg(F.count("*").alias("n")))
    tenths = revenue_tenths(fact).agg(F.sum("revenue").alias("all"), F.sum(F.when(F.col("tenth") == 0, F.col("revenue"))).alias("top"))
    parts = [named(quality.discard_profile(t.movements, rules), F.lit("discarded"), F.coalesce("pct_discarded", F.lit(0))),
             named(states, F.col("funnel_state"), _percent(F.col("users"), F.sum("users").over(Window.partitionBy()))),
             named(periods, F.col("period"), F.coalesce("channel_share_pct", F.lit(0))),
             named(tenths, F.lit("top tenth"), _percent(F.col("top"), F.col("all"))),
             named(sales, F.lit("second half"), _percent(F.col("late"), F.col("revenue"))),
             named(sales, F.lit("small invoices"), _percent(F.col("small"), F.col("rows"))),
             named(gaps, F.lit("no group"), _percent(F.col("customers_no_group"), F.col("n"))),
             named(gaps, F.lit("no link"), _percent(F.col("customers_no_link"), F.col("n")))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _numbers(cells: DataFrame, size: float, order: list[str]) -> DataFrame:
    """`size` times as many rows as the column `n` of each cell says, numbered from 0 in cell order."""
    so_far = Window.orderBy(*order)  # as many cells as months and kinds
    end = F.floor(size * F.sum("n").over(so_far) + 1e-9)
    bounds = cells.withColumn("end", end).withColumn("start", F.coalesce(F.lag("end").over(so_far), F.lit(0))).where("end > start")
    chunks = bounds.withColumn("start", F.explode(F.sequence("start", F.col("end") - 1, F.lit(CHUNK))))
    last = F.least(F.col("end"), F.col("start") + CHUNK) - 1
    return (chunks.repartition(F.col("start")).withColumn("i", F.explode(F.sequence("start", last))).drop("start", "end", "n"))


def _movements(t: Tables, fact: DataFrame, customers: int, every: int, sellers: list[int], size: float, current_revenue: float,
               seed: int, rules: Rules) -> DataFrame:
    anchor = model.movement_anchor(t.movements)
    channel, half = is_channel("layout", rules), F.month("issued_at") > 6
    period = F.when(F.to_date("issued_at") > F.add_months(F.to_date(anchor), -12), 2).otherwise(1)
    counted = is_valid_sale(rules) & (F.col("issued_at") >= anchor - F.expr(f"INTERVAL '{rules.window_years}' YEAR"))
    # Distribution that a row's amount follows: by period, half-year and channel in the fact, else 0.
    group = F.when(counted, 4 * period + 2 * half.cast("int") + channel.cast("int")).otherwise(0)
    rows = t.movements.withColumn("grp", group).withColumn("amount", F.coalesce("amount", F.lit(0.0)))
    cells = (rows.groupBy("grp", F.trunc(F.to_date("issued_at"), "month").alias("month"), norm_code("kind").alias("kind"),
                          channel.alias("channel"), F.col("cancelled_at").isNotNull().alias("cancelled"))
             .agg(F.count("*").alias("n"), F.to_date(F.min("issued_at")).alias("first"), F.to_date(F.max("issued_at")).alias("last")))
    buckets = rows.groupBy("grp", F.floor(20 * F.log1p(F.abs("amount"))).alias("bucket")).agg(F.count("*").alias("n"), F.avg("amount").alias("mean"))
    upto = F.sum("n").over(Window.partitionBy("grp").orderBy("bucket")) / F.sum("n").over(Window.partitionBy("grp"))
    spread = (buckets.withColumn("upto", upto).groupBy("grp").agg(
        F.sort_array(F.collect_list(F.struct("upto", "mean"))).alias("steps"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"))
        .withColumn("slots", F.expr(f"transform(sequence(1, {SLOTS}), s -> filter(steps, x -> x.upto >= (s - 0.5) / {SLOTS})[0].mean)")))

    tenths = {int(r.tenth): (float(r.revenue), int(r.customers)) for r in revenue_tenths(fact).collect()}  # ten rows
    current = rows.where("grp >= 8").agg(F.sum("amount")).first()[0]
    factor = current_revenue / (current * size) if current else 1.0
    active = max(1, min(customers, round(size * sum(n for _, n in tenths.values()))))
    step, revenue = math.ceil(active / 10), sum(r for r, _ in tenths.values()) or 1.0
    u, v, w, x = ((F.col("i") * s + seed * s % 1) % 1 for s in _STEPS)
    place, so_far = F.floor(w * customers), 0.0
    by_tenth = F.when(F.lit(False), F.lit(0))
    for tenth in sorted(tenths):
        so_far += tenths[tenth][0] / revenue
        low = min(tenth * step, active - 1)
        by_tenth = by_tenth.when(v < so_far, low + F.floor(w * max(1, min(step, active - low))))
    place = F.when(F.col("grp") > 0, F.coalesce(by_tenth, F.lit(0))).otherwise(place)
    # Every so many customers one never buys through the channel.
    place = F.when(F.col("channel") & (place % every == every - 1), place - 1).otherwise(place)
    seconds = F.unix_seconds(F.col("first").cast("timestamp")) + F.floor(x * 86400 * (F.datediff("last", "first") + 1))
    issued = F.timestamp_seconds(seconds).cast("timestamp_ntz")
    drawn = F.element_at("slots", F.least(F.floor(u * SLOTS), F.lit(SLOTS - 1)).cast("int") + 1)
    made = (_numbers(cells, size, ["grp", "month", "kind", "channel", "cancelled"]).join(F.broadcast(spread.select("grp", "slots", "mean")), "grp")
            .withColumn("drawn", drawn).drop("slots").withColumn("issued_at", issued))
    # Few rows draw amounts of another mean than given: every distribution's total is put right.
    made = made.join(F.broadcast(made.groupBy("grp").agg(F.avg("drawn").alias("drawn_mean"))), "grp")
    amount = F.round(F.col("drawn") * F.coalesce(F.try_divide("mean", "drawn_mean"), F.lit(1.0)) * factor, 2)
    return made.select(
        (F.col("i") + 1).alias("invoice_no"), "issued_at", (place + 1).cast("long").alias("customer_id"), (1 + place % 2).cast("int").alias("branch_id"),
        F.when(F.col("channel"), F.lit(rules.channel_layout)).otherwise(F.lit("EDI")).alias("layout"),
        amount.alias("amount"),
        F.element_at(F.lit(sellers), (place % len(sellers) + 1).cast("int")).cast("long").alias("seller_id"), "kind",
        F.when(F.col("cancelled"), F.coalesce("issued_at", anchor) + F.expr("INTERVAL 1 DAY")).alias("cancelled_at"))


def _unused_branch(t: Tables) -> str:
    """Four digits that no given tax ID has at the place of its branch number: IDs with them are new."""
    given = t.customers.select("tax_id").union(t.platform_users.select(normalize_tax_id("raw_tax_id")))
    used = {r[0] for r in given.select(F.substring("tax_id", 9, 4)).distinct().collect()}  # 10,000 at most
    return next(x for x in (f"{k:04d}" for k in range(9999, 0, -1)) if x not in used)


def check_nothing_taken(given: Tables, invented: Tables) -> None:
    """Raise if a name or tax ID of the given tables stands in the invented ones."""
    def held(t: Tables) -> DataFrame:
        names = [getattr(t, table).select(F.lower(F.trim(column)).alias("value")) for table, column in NAMES]
        out = t.customers.select(F.col("tax_id").alias("value")).union(t.platform_users.select(normalize_tax_id("raw_tax_id")))
        for df in names:
            out = out.union(df)
        return out.where("value != ''")
    taken = held(invented).join(held(given), "value", "left_semi").first()
    if taken:
        raise ValueError("an invented name or tax ID stands in the given tables")


def generate_demo_base(spark: SparkSession, folder: str, target: str | None = None, size: float = 1.0,
                       current_revenue: float = 106_000_000, seed: int = 42, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write an invented base of `size` times the given one's rows, and compare the shape of both.

    The eight tables go to a new folder under `target`, laid out like the given one, so every
    report runs on it.  Codes of cities, groups, sellers and supervisors stay, their names don't."""
    t, path = Tables(spark, folder), f"{target or job_dir(spark, 'demo_base')}/{run_id()}"
    shared_dir(spark)  # the checkpoints below are written under the shared folder
    fact = model.fact_sales(t.movements, t.customers, rules).checkpoint()
    given = base_shape(t, fact, rules).checkpoint()
    share = {r.measure: r.value / 100 for r in given.collect()}  # a dozen measures
    customers, users = (max(1, round(size * df.count())) for df in (t.customers, t.platform_users))
    if customers + users > 10 ** 8:
        raise ValueError("there are not enough new tax IDs for a base of this size")
    silent = model.last_purchase(t.customers, t.movements, rules).agg(F.avg(1 - F.col("channel_bought"))).first()[0] or 0.0
    every = max(2, round(1 / max(silent, 1e-6))) if silent else customers + 2
    every = min(every, max(2, customers // 2))
    sellers = sorted(r[0] for r in t.sellers.select("seller_id").distinct().collect()) or [rules.house_seller_id]
    places = [(r.city_code, r.state) for r in t.cities.select("city_code", "state").distinct().orderBy("state", "city_code").collect()] or [(None, None)]
    groups = sorted(r[0] for r in t.customer_groups.select("group_id").distinct().collect()) or [None]

    def shuffled(salt: int) -> Column:
        """The customers' numbers in another order."""
        step = next(k for k in range(customers * 3 // 5 + salt + seed % 97 + 1, 10 ** 18) if math.gcd(k, customers) == 1)
        return (F.col("i") * (step % customers if customers > 1 else 1) + seed) % customers

    branch = _unused_branch(t)

    def tax_id(number: Column) -> Column:
        stem = F.concat(F.lpad((number % 10 ** 8).cast("string"), 8, "0"), F.lit(branch))
        return F.concat(stem, expected_check_digits(F.concat(stem, F.lit("00"))))

    picked = F.element_at(F.array(*[F.struct(F.lit(c).cast("long").alias("city_code"), F.lit(s).cast("string").alias("state")) for c, s in places]),
                          (F.col("i") % len(places) + 1).cast("int"))
    people = spark.range(customers).withColumnRenamed("id", "i")
    group = F.element_at(F.array(*[F.lit(g).cast("long") for g in groups]), (F.col("i") % len(groups) + 1).cast("int"))
    made_customers = people.withColumn("place", picked).select(
        (F.col("i") + 1).alias("customer_id"), tax_id(F.col("i")).alias("tax_id"), F.format_string("Example customer %d", F.col("i") + 1).alias("legal_name"),
        F.format_string("Example shop %d", F.col("i") + 1).alias("trade_name"), "place.city_code", "place.state", F.lit(0).alias("blocked"),
        F.lit("2015-01-01 00:00:00").cast("timestamp_ntz").alias("registered_at"),
        F.when(shuffled(1) >= round(share["no group"] * customers), group).alias("group_id"))
    links = people.where(shuffled(2) >= round(share["no link"] * customers)).select(
        (F.col("i") + 1).alias("customer_id"), (1 + F.col("i") % 2).cast("int").alias("branch_id"),
        F.element_at(F.lit(sellers), (F.col("i") % len(sellers) + 1).cast("int")).cast("long").alias("seller_id"))

    # Users in the order of the funnel's states, each with a customer who makes the state true.
    ends, so_far = [], 0.0
    for state in rules.funnel_states:
        so_far += share[state]
        ends.append(round(so_far * users))
    i, quiet, loud = F.col("i"), max(1, customers // every), max(1, customers // 3)
    k = i - ends[2]
    who = (F.when(i < ends[0], customers + i).when(i < ends[1], i % customers)
           .when(i < ends[2], (i - ends[1]) % quiet * every + every - 1)
           .otherwise((lambda j: j + F.floor(j / (every - 1)))(k % loud)))
    made_users = spark.range(users).withColumnRenamed("id", "i").select(
        mask_tax_id(tax_id(who)).alias("raw_tax_id"), F.format_string("Example user %d", i + 1).alias("platform_name"),
        F.lit("Example town").alias("platform_city"), F.when(who % 2 == 0, "MG").otherwise("GO").alias("platform_state"), F.lit("Sim").alias("on_platform"),
        F.when(i < ends[1], "Não").otherwise("Sim").alias("integrated"), F.lit("example.xlsx").alias("source_file"))

    def renamed(df: DataFrame, column: str, label: str, key: str) -> DataFrame:
        return df.withColumn(column, F.concat(F.lit(f"Example {label} "), F.col(key).cast("string")))
    tables = {"cities": renamed(t.cities, "city", "city", "city_code"), "customer_groups": renamed(t.customer_groups, "group_name", "group", "group_id"),
              "supervisors": renamed(t.supervisors, "supervisor_name", "supervisor", "supervisor_id"),
              "sellers": renamed(t.sellers, "seller_name", "seller", "seller_id"), "customers": made_customers, "seller_links": links,
              "movements": _movements(t, fact, customers, every, sellers, size, current_revenue, seed, rules), "platform_users": made_users}
    for name, df in tables.items():
        df.write.parquet(table_path(path, name))
    invented = Tables(spark, path)
    check_nothing_taken(t, invented)
    found = base_shape(invented, model.fact_sales(invented.movements, invented.customers, rules).checkpoint(), rules)
    return given.withColumnRenamed("value", "given_value").join(found.withColumnRenamed("value", "invented_value"), "measure")

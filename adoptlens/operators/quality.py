"""Reconciliation and data-quality checks.

Each check is one aggregate over the table it inspects (several counts in a
single pass), and cross-table checks join one-row aggregates.  The raw
tables keep every defect; these checks measure them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoptlens.functions.codes import is_valid_sale, norm_code
from adoptlens.functions.money import TOTAL, pct, total
from adoptlens.rules import DEFAULT_RULES, Rules
from adoptlens.sources.schemas import ERP_TABLES, TableSpec


def row_counts(tables: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Rows of each raw table, repeats included, and of the sales fact."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in list(tables.items()) + [("fact_sales", fact)]]
    return reduce(DataFrame.unionByName, parts)


def key_length_profile(customers: DataFrame) -> DataFrame:
    """Customers per tax-ID length after removing trailing spaces."""
    return (customers.groupBy(F.length(F.rtrim("tax_id")).cast("int").alias("tax_id_length"))
            .agg(F.count(F.lit(1)).alias("customers")))


def discard_profile(movements: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How many raw movements the sale definition discards, by cause.

    Causes overlap; the fact window is not applied."""
    undated = F.col("issued_at").isNull()
    cancelled = F.col("cancelled_at").isNotNull()
    non_sale = F.coalesce(norm_code("kind") != F.lit(rules.sale_kind), F.lit(True))
    agg = movements.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(undated).alias("undated"),
        F.count_if(cancelled).alias("cancelled"), F.count_if(non_sale).alias("non_sale"),
        F.count_if(~undated & ~cancelled & ~non_sale).alias("valid"))
    return agg.withColumn("pct_discarded", pct(F.col("total") - F.col("valid"), "total",
                                               num_scale=0, den_scale=0))


def movement_mix(movements: DataFrame) -> DataFrame:
    """Raw movement rows per normalized kind."""
    return movements.groupBy(norm_code("kind").alias("kind")).agg(F.count(F.lit(1)).alias("rows"))


def city_orphans(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Customers whose (city_code, state) is null or in no city row."""
    return customers.join(cities.select("city_code", "state").distinct(),
                          ["city_code", "state"], "left_anti")


def link_orphans(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Customers with no seller link."""
    return customers.join(links.select("customer_id").distinct(), "customer_id", "left_anti")


def find_orphans(customers: DataFrame, cities: DataFrame, links: DataFrame) -> DataFrame:
    """One row per customer and missing parent: 'city' or 'link'."""
    cols = ["customer_id", "city_code", "state"]
    city = city_orphans(customers, cities).select(*cols).withColumn("missing", F.lit("city"))
    link = link_orphans(customers, links).select(*cols).withColumn("missing", F.lit("link"))
    return city.unionByName(link).select("customer_id", "missing", "city_code", "state")


def source_gaps(customers: DataFrame, cities: DataFrame, links: DataFrame,
                sellers: DataFrame) -> DataFrame:
    """Incomplete master records in the raw tables, before any labelling."""
    cust = customers.agg(F.count_if(F.col("group_id").isNull()).alias("customers_no_group"),
                         F.count_if(F.col("blocked").isNull()).alias("customers_null_status"))
    orphan_city = city_orphans(customers, cities).agg(F.count(F.lit(1)).alias("customers_orphan_city"))
    no_link = link_orphans(customers, links).agg(F.count(F.lit(1)).alias("customers_no_link"))
    sell = sellers.agg(F.count_if(F.col("supervisor_id").isNull()).alias("sellers_no_supervisor"))
    return cust.crossJoin(orphan_city).crossJoin(no_link).crossJoin(sell)


def last_purchase_drift(movements: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How far each customer's last purchase date moves without the sale filter.

    One grouped pass computes both dates per customer."""
    day = F.to_date("issued_at")
    per_customer = (movements.where(F.col("issued_at").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.max(day).alias("last_any"),
                         F.max(F.when(is_valid_sale(rules), day)).alias("last_valid")))
    differs = F.col("last_valid").isNull() | (F.col("last_valid") != F.col("last_any"))
    shifted = F.col("last_valid").isNotNull() & (F.col("last_valid") != F.col("last_any"))
    gap = F.when(shifted, F.datediff("last_any", "last_valid"))
    agg = per_customer.agg(
        F.count(F.lit(1)).alias("customers_with_movement"),
        F.count_if(differs).alias("date_differs"),
        F.count_if(F.col("last_valid").isNull()).alias("no_valid_sale"),
        F.sum(gap).alias("_gap_sum"), F.count(gap).alias("_gap_n"),
        F.max(gap).alias("max_gap_days"))
    mean = F.when(F.col("_gap_n") > 0, F.expr("_gap_sum div _gap_n"))
    return agg.select("customers_with_movement", "date_differs", "no_valid_sale",
                      mean.cast("int").alias("mean_gap_days"),
                      F.col("max_gap_days").cast("int").alias("max_gap_days"))


def purchase_status_summary(status: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Customers never buying, lapsed, active, and ever buying through the channel."""
    s = F.col("purchase_status")
    return status.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(s == rules.status_never[0]).alias("never"),
        F.count_if(s == rules.status_lapsed[0]).alias("lapsed"),
        F.count_if(s == rules.status_active[0]).alias("active"),
        F.count_if(F.col("channel_bought") == 1).alias("ever_channel"))


def bridge_grain(bridge: DataFrame) -> DataFrame:
    """Rows, distinct customers, excess rows and unlinked customers of the bridge."""
    agg = bridge.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_distinct("customer_id").alias("customers"),
                     F.count_if(F.col("branch_id").isNull()).alias("unlinked"))
    return agg.select("rows", "customers", (F.col("rows") - F.col("customers")).alias("excess"),
                      "unlinked")


def labelled_gaps(dim_customer: DataFrame, dim_seller: DataFrame, fact: DataFrame,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Incomplete records that the model keeps under a label."""
    c = dim_customer.agg(
        F.count_if(F.col("group_name") == rules.no_group).alias("no_group"),
        F.count_if(F.col("city") == rules.not_informed).alias("no_city"),
        F.count_if(F.col("status") == rules.not_informed).alias("unknown_status"),
        F.count_if(F.col("status") == rules.blocked_label).alias("blocked"))
    s = dim_seller.agg(F.count_if(F.col("supervisor_name") == rules.no_supervisor)
                       .alias("no_supervisor"))
    f = fact.agg(F.count_if(F.col("layout") == rules.no_layout).alias("no_layout"))
    return c.crossJoin(s).crossJoin(f)


def buyers_by_status(dim_customer: DataFrame, last: DataFrame) -> DataFrame:
    """Customers and past buyers per customer status."""
    df = dim_customer.select("customer_id", "status").join(
        last.select("customer_id", "any_bought").dropDuplicates(["customer_id"]), "customer_id", "left")
    return df.groupBy("status").agg(F.count(F.lit(1)).alias("customers"),
                                    F.count_if(F.col("any_bought") == 1).alias("past_buyers"))


def _key_text(spec: TableSpec) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in spec.key])


def _row_breaches(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (row, rule, column) breach of not-null and length rules."""
    checks = []
    for c in spec.not_null:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit("null").alias("rule"),
                                                          F.lit(c).alias("column_name"))))
    for c, n in spec.lengths:
        checks.append(F.when(F.length(F.rtrim(F.col(c))) > n,
                             F.struct(F.lit("too_long").alias("rule"), F.lit(c).alias("column_name"))))
    arr = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(_key_text(spec).alias("key_text"), F.explode(arr).alias("b"))
            .select("key_text", "b.rule", "b.column_name"))


def _duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    return (df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(_key_text(spec).alias("key_text"), "rows"))


def constraint_violations(tables: dict[str, DataFrame],
                          specs: tuple[TableSpec, ...] = ERP_TABLES) -> DataFrame:
    """Every breach of declared keys, not-null columns and text lengths."""
    parts = []
    for spec in specs:
        df = tables[spec.name]
        dup = _duplicate_keys(df, spec).select(
            F.lit(spec.name).alias("table_name"), F.lit("duplicate_key").alias("rule"),
            F.lit(None).cast("string").alias("column_name"), "key_text", "rows")
        rows = (_row_breaches(df, spec).groupBy("key_text", "rule", "column_name")
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(spec.name).alias("table_name"), "rule", "column_name",
                        "key_text", "rows"))
        parts += [dup, rows]
    return reduce(DataFrame.unionByName, parts)


def constraint_summary(tables: dict[str, DataFrame],
                       specs: tuple[TableSpec, ...] = ERP_TABLES) -> DataFrame:
    """Per table: rows, rows with a duplicated key, rows with a forbidden
    null, and over-long values.  One scan per table plus the key count."""
    parts = []
    for spec in specs:
        df = tables[spec.name]
        null_row = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.not_null],
                          F.lit(False))
        long_vals = reduce(lambda a, b: a + b,
                           [F.coalesce((F.length(F.rtrim(F.col(c))) > n).cast("long"), F.lit(0))
                            for c, n in spec.lengths], F.lit(0).cast("long"))
        counts = df.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(null_row).alias("null_violations"),
                        F.coalesce(F.sum(long_vals), F.lit(0)).cast("long").alias("too_long_values"))
        dups = (df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                     .cast("long").alias("duplicate_key_rows")))
        parts.append(counts.crossJoin(dups).select(
            F.lit(spec.name).alias("table_name"), "rows", "duplicate_key_rows",
            "null_violations", "too_long_values"))
    return reduce(DataFrame.unionByName, parts)


def reconcile_totals(customers: DataFrame, sellers: DataFrame, links: DataFrame,
                     dim_customer: DataFrame, dim_seller: DataFrame, bridge: DataFrame,
                     fact: DataFrame) -> DataFrame:
    """Derived totals against independent control figures."""
    def count(df: DataFrame) -> Column:
        return df.agg(F.count(F.lit(1)).cast(TOTAL).alias("v")).scalar()

    known_links = links.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    bridge_control = count(known_links) + count(link_orphans(customers, links))
    # One pass over the fact: revenue per seller (partially aggregated),
    # flagged by whether the seller is in the master, gives both totals.
    known = sellers.select("seller_id").distinct().withColumn("_known", F.lit(True))
    per_seller = fact.groupBy("seller_id").agg(total("amount").alias("rev")) \
        .join(known, "seller_id", "left")
    totals = per_seller.agg(total(F.when(F.col("_known"), F.col("rev"))).alias("by_seller"),
                            total("rev").alias("all"))
    both = totals.select(F.struct("by_seller", "all").alias("t")).scalar()
    by_seller, fact_total = both["by_seller"], both["all"]
    spark = fact.sparkSession
    checks = [("dim_customer_rows", count(dim_customer), count(customers)),
              ("dim_seller_rows", count(dim_seller), count(sellers)),
              ("bridge_rows", count(bridge), bridge_control),
              ("revenue_by_seller", by_seller, fact_total)]
    rows = [F.struct(F.lit(n).alias("check"), d.cast(TOTAL).alias("derived"),
                     c.cast(TOTAL).alias("control")) for n, d, c in checks]
    return (spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*")
            .withColumn("difference", (F.col("derived") - F.col("control")).cast(TOTAL)))


def customers_by_branch(bridge: DataFrame) -> DataFrame:
    """Distinct customers per branch label and overall.  A customer linked to
    both branches counts in each and once in the total, which is why the
    branches add up to more than the total."""
    df = bridge.rollup("branch").agg(F.count_distinct("customer_id").alias("customers"),
                                     F.grouping_id().alias("_gid"))
    return df.select("branch", F.col("_gid").cast("int").alias("is_total"), "customers")

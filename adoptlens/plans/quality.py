"""Reconciliation and data-quality reports over a data folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.operators import measures, model, quality
from adoptlens.rules import DEFAULT_RULES, Rules
from adoptlens.session import shared_dir
from adoptlens.sources.tables import Tables


def row_counts(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows of each raw table and of the sales fact."""
    t = Tables(spark, folder)
    return quality.row_counts(t.erp(), model.fact_sales(t.movements, t.customers, rules))


def key_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per tax-ID length."""
    return quality.key_length_profile(Tables(spark, folder).customers)


def discard_profile(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw movements discarded by the sale definition, by cause."""
    return quality.discard_profile(Tables(spark, folder).movements, rules)


def movement_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Raw movement rows per kind."""
    return quality.movement_mix(Tables(spark, folder).movements)


def source_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Incomplete master records before labelling."""
    t = Tables(spark, folder)
    return quality.source_gaps(t.customers, t.cities, t.seller_links, t.sellers)


def last_purchase_drift(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How far last-purchase dates move without the sale filter."""
    return quality.last_purchase_drift(Tables(spark, folder).movements, rules)


def purchase_status_summary(spark: SparkSession, folder: str,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Never, lapsed, active and ever-channel customer counts."""
    t = Tables(spark, folder)
    fact = model.fact_sales(t.movements, t.customers, rules)
    last = model.last_purchase(t.customers, t.movements, rules)
    return quality.purchase_status_summary(model.purchase_status(t.customers, fact, last, rules), rules)


def bridge_grain(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How far the bridge is from one row per customer."""
    t = Tables(spark, folder)
    return quality.bridge_grain(model.bridge_customer_branch(t.customers, t.seller_links, rules))


def labelled_gaps(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Records kept under a label instead of dropped."""
    t = Tables(spark, folder)
    return quality.labelled_gaps(
        model.dim_customer(t.customers, t.cities, t.customer_groups, rules),
        model.dim_seller(t.sellers, t.supervisors, rules),
        model.fact_sales(t.movements, t.customers, rules), rules)


def buyers_by_status(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Customers and past buyers per status."""
    t = Tables(spark, folder)
    return quality.buyers_by_status(
        model.dim_customer(t.customers, t.cities, t.customer_groups, rules),
        model.last_purchase(t.customers, t.movements, rules))


def find_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Customers without a city or without a seller link."""
    t = Tables(spark, folder)
    return quality.find_orphans(t.customers, t.cities, t.seller_links)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every breach of declared keys, not-null columns and lengths."""
    return quality.constraint_violations(Tables(spark, folder).erp())


def reconcile_totals(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Derived totals against independent control figures."""
    t = Tables(spark, folder)
    return quality.reconcile_totals(
        t.customers, t.sellers, t.seller_links,
        model.dim_customer(t.customers, t.cities, t.customer_groups, rules),
        model.dim_seller(t.sellers, t.supervisors, rules),
        model.bridge_customer_branch(t.customers, t.seller_links, rules),
        model.fact_sales(t.movements, t.customers, rules))


def reconciliation_checks(spark: SparkSession, folder: str,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The whole reconciliation script as one batch: every check block's
    figures as (block, check, metric, value) rows.

    Blocks: 1 row counts, 2 discards and rows per movement kind, 3 last-purchase drift, 4 purchase
    status, 5 channel revenue by period, 6 bridge grain, 7 labelled gaps,
    8 buyers by status."""
    t = Tables(spark, folder)
    shared_dir(spark)  # the checkpoints below are written under the shared folder
    # Several blocks read these two, so both are computed once.
    fact = model.fact_sales(t.movements, t.customers, rules).checkpoint()
    last = model.last_purchase(t.customers, t.movements, rules).checkpoint()
    dim_c = model.dim_customer(t.customers, t.cities, t.customer_groups, rules)
    dim_s = model.dim_seller(t.sellers, t.supervisors, rules)
    bridge = model.bridge_customer_branch(t.customers, t.seller_links, rules)
    blocks = [
        (1, "row_counts", quality.row_counts(t.erp(), fact), ["table_name"]),
        (2, "discard_profile", quality.discard_profile(t.movements, rules), []),
        (2, "movement_mix", quality.movement_mix(t.movements), ["kind"]),
        (3, "last_purchase_drift", quality.last_purchase_drift(t.movements, rules), []),
        (4, "purchase_status_summary", quality.purchase_status_summary(
            model.purchase_status(t.customers, fact, last, rules), rules), []),
        (5, "channel_by_period", measures.channel_by_period(
            fact, model.anchor_date(t.movements), rules), ["period"]),
        (6, "bridge_grain", quality.bridge_grain(bridge), []),
        (7, "labelled_gaps", quality.labelled_gaps(dim_c, dim_s, fact, rules), []),
        (8, "buyers_by_status", quality.buyers_by_status(dim_c, last), ["status"]),
    ]
    parts = [_long_form(df, block, check, keys) for block, check, df, keys in blocks]
    return reduce(DataFrame.unionByName, parts)


def _long_form(df: DataFrame, block: int, check: str, keys: list[str]) -> DataFrame:
    """A check's result as (block, check, item, metric, value) rows."""
    metrics = [c for c in df.columns if c not in keys]
    item = (F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
            if keys else F.lit(None).cast("string"))
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"),
                               F.col(m).cast("decimal(38,2)").alias("value")) for m in metrics])
    return df.select(F.lit(block).alias("block"), F.lit(check).alias("check"),
                     item.alias("item"), F.explode(pairs).alias("p")) \
        .select("block", "check", "item", "p.metric", "p.value")

"""Data preparation: ownership attribution, de-duplication, calibration,
name disambiguation and tax-ID display.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoptlens.functions.codes import branch_of_state, is_channel, is_valid_sale, norm_code
from adoptlens.functions.taxid import expected_check_digits, has_valid_check_digits, mask_tax_id
from adoptlens.operators.model import MOVEMENT_COLUMNS, distinct_links, wall_clock
from adoptlens.rules import DEFAULT_RULES, Rules


def format_tax_id(customers: DataFrame) -> DataFrame:
    """Customer tax IDs with the display mask NN.NNN.NNN/NNNN-NN."""
    return customers.select("customer_id", "tax_id", mask_tax_id("tax_id").alias("masked_tax_id"))


def validate_tax_ids(customers: DataFrame) -> DataFrame:
    """Expected check digits and a validity flag per customer."""
    return customers.select("customer_id", "tax_id",
                            expected_check_digits("tax_id").alias("expected_check"),
                            has_valid_check_digits("tax_id").alias("is_valid"))


def first_links(customers: DataFrame, links: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per customer code found in the links: its first link, the one at the
    customer's home branch, else the one with the lowest branch code."""
    home = customers.select("customer_id", branch_of_state(norm_code("state"), rules)
                            .alias("home_branch")).dropDuplicates(["customer_id"])
    df = distinct_links(links).join(home, "customer_id", "left")
    order = F.struct(F.coalesce(F.col("branch_id") != F.col("home_branch"), F.lit(True)),
                     F.col("branch_id"))
    return df.groupBy("customer_id").agg(
        F.min_by(F.struct("branch_id", "seller_id"), order).alias("first"))


def attribute_default_owner(movements: DataFrame, customers: DataFrame, links: DataFrame,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Owning branch and seller of every invoice: the customer's first seller
    link, else the home branch and the house seller.

    An invoice number listed under several customers is given its lowest
    customer code, so the result keeps one row per invoice."""
    invoices = movements.groupBy("invoice_no").agg(F.min("customer_id").alias("customer_id"))
    home = customers.select("customer_id", branch_of_state(norm_code("state"), rules)
                            .alias("home_branch")).dropDuplicates(["customer_id"])
    owners = first_links(customers, links, rules).join(home, "customer_id", "full")
    df = invoices.join(owners, "customer_id", "left")
    linked = F.col("first").isNotNull()
    return df.select(
        "invoice_no", "customer_id",
        F.when(linked, F.col("first.branch_id")).otherwise(F.col("home_branch"))
        .cast("int").alias("owner_branch_id"),
        F.when(linked, F.col("first.seller_id")).otherwise(F.lit(rules.house_seller_id))
        .cast("long").alias("owner_seller_id"))


def disambiguate_names(sellers: DataFrame, name: str = "seller_name", key: str = "seller_id",
                       out: str = "display_name") -> DataFrame:
    """Suffix every holder of a repeated name with its key: 'BIA (3002)'.

    Repeats are found with a grouped count joined back, which stays balanced
    however many rows share one name."""
    counts = sellers.groupBy(name).agg(F.count(F.lit(1)).alias("_holders"))
    df = sellers.select(key, name).join(counts, name, "left")
    shown = F.when(F.col("_holders") > 1,
                   F.format_string("%s (%s)", F.col(name), F.col(key).cast("string"))) \
        .otherwise(F.col(name))
    return df.select(key, name, shown.alias(out))


def mark_conflicts(movements: DataFrame) -> DataFrame:
    """Distinct movement rows with `conflict`: whether rows of their invoice disagree.

    Exact repeats collapse in a hash aggregate over all columns (partial
    aggregation removes copies before the shuffle).  Versions per invoice are
    then counted with a grouped count joined back, not a window, so an
    invoice number with very many rows is split across tasks by adaptive
    execution instead of sorted in one."""
    distinct = movements.select(*MOVEMENT_COLUMNS).dropDuplicates()
    versions = distinct.groupBy("invoice_no").agg((F.count(F.lit(1)) > 1).alias("conflict"))
    return distinct.join(versions, "invoice_no", "inner").select(*MOVEMENT_COLUMNS, "conflict")


def deduplicate_movements(movements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per invoice whose rows are all identical,
    and every distinct row of invoices whose rows disagree."""
    marked = mark_conflicts(movements)
    return marked.where("not conflict").drop("conflict"), marked.where("conflict").drop("conflict")


def calibrate_to_totals(movements: DataFrame, reference_time: dt.datetime,
                        current_total: float, current_share: float,
                        prior_total: float, prior_share: float,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Scale valid sales so that each period x channel cell meets its target.

    Current is the 365 days before `reference_time`, prior the 365 days
    before that.  A cell whose sum is not positive is left alone.  Rows in
    neither period are scaled so that their mean equals the prior period's
    scaled mean, unless either mean is zero or undefined.  All sums come from
    one aggregate, broadcast back as a single row."""
    r = F.lit(reference_time).cast("timestamp_ntz")
    ts = F.col("issued_at")
    valid = is_valid_sale(rules)
    cur = valid & (ts >= r - F.expr("INTERVAL 365 DAYS"))
    pri = valid & (ts >= r - F.expr("INTERVAL 730 DAYS")) & (ts < r - F.expr("INTERVAL 365 DAYS"))
    ch = is_channel("layout", rules)
    cells = {"cc": cur & ch, "co": cur & ~ch, "pc": pri & ch, "po": pri & ~ch}
    targets = {"cc": current_total * current_share, "co": current_total * (1 - current_share),
               "pc": prior_total * prior_share, "po": prior_total * (1 - prior_share)}
    sums = movements.agg(*[F.sum(F.when(c, F.col("amount"))).alias(f"s_{k}")
                           for k, c in cells.items()],
                         F.avg(F.when(F.coalesce(~(cur | pri), F.lit(True)), F.col("amount"))).alias("rest_mean"),
                         F.count(F.when(pri, F.col("amount"))).alias("n_prior"))

    def factor(k: str) -> Column:
        s = F.col(f"s_{k}")
        return F.when(s > 0, F.lit(targets[k]) / s).otherwise(F.lit(1.0))

    scaled_prior = (F.coalesce(F.col("s_pc") * factor("pc"), F.lit(0.0))
                    + F.coalesce(F.col("s_po") * factor("po"), F.lit(0.0)))
    prior_mean = F.when(F.col("n_prior") > 0, scaled_prior / F.col("n_prior"))
    rest = F.when((prior_mean != 0) & (F.col("rest_mean") != 0), prior_mean / F.col("rest_mean")) \
        .otherwise(F.lit(1.0))
    factors = sums.select(*[factor(k).alias(f"f_{k}") for k in cells], rest.alias("f_rest"))
    df = movements.crossJoin(F.broadcast(factors))
    f = (F.when(cells["cc"], F.col("f_cc")).when(cells["co"], F.col("f_co"))
         .when(cells["pc"], F.col("f_pc")).when(cells["po"], F.col("f_po"))
         .otherwise(F.col("f_rest")))
    return df.select(*[(F.col("amount") * f).alias("amount") if c == "amount" else c
                       for c in MOVEMENT_COLUMNS])


def refresh_stamp(movements: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """One row: when the data was loaded and how far it reaches.

    The load time is a wall-clock time in the session's time zone: the one
    given, else now, read once so that every use of the row agrees."""
    if loaded_at is None:
        loaded_at = movements.sparkSession.sql("SELECT localtimestamp()").first()[0]
    return movements.agg(F.max("issued_at").alias("data_through")).select(
        wall_clock(loaded_at).alias("loaded_at"), "data_through")


def csv_text(movements: DataFrame) -> DataFrame:
    """Movements as text in the export format: plain integers, amounts
    rounded to 4 decimals without exponent or trailing zeros, timestamps as
    'yyyy-MM-dd HH:mm:ss', null as null."""
    def stamp(c: str) -> Column:
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")

    fixed = F.round(F.col("amount"), 4).cast("decimal(38,4)").cast("string")
    trimmed = F.regexp_replace(fixed, r"0+$", "")
    amount = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    out = []
    for c in MOVEMENT_COLUMNS:
        if c in ("issued_at", "cancelled_at"):
            out.append(stamp(c).alias(c))
        elif c == "amount":
            out.append(amount.alias(c))
        else:
            out.append(F.col(c).cast("string").alias(c))
    return movements.select(*out)

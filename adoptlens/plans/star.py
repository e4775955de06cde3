"""Star-schema queries and the job that refreshes and publishes the model."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.functions.codes import is_valid_sale
from adoptlens.operators import model, prep, quality
from adoptlens.rules import DEFAULT_RULES, Rules
from adoptlens.session import job_dir
from adoptlens.sources import published
from adoptlens.sources.tables import Tables

MODEL_TABLES = ("dim_customer", "dim_seller", "dim_branch", "bridge_customer_branch",
                "fact_sales", "last_purchase", "dim_calendar")


def valid_sales(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All-history valid sales, exact repeats once."""
    return model.valid_sales(Tables(spark, folder).movements, rules)


def fact_sales(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sales fact of the window before the latest movement."""
    t = Tables(spark, folder)
    return model.fact_sales(t.movements, t.customers, rules)


def dim_customer(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Customer dimension with group, city and status labels."""
    t = Tables(spark, folder)
    return model.dim_customer(t.customers, t.cities, t.customer_groups, rules)


def dim_seller(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Seller dimension with status and supervisor."""
    t = Tables(spark, folder)
    return model.dim_seller(t.sellers, t.supervisors, rules)


def bridge_customer_branch(spark: SparkSession, folder: str,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Customer-by-branch bridge."""
    t = Tables(spark, folder)
    return model.bridge_customer_branch(t.customers, t.seller_links, rules)


def last_purchase(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Last valid sale per customer, overall and through the channel."""
    t = Tables(spark, folder)
    return model.last_purchase(t.customers, t.movements, rules)


def dim_branch(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Branch dimension over every code the facts use."""
    t = Tables(spark, folder)
    return model.dim_branch(spark, t.seller_links, t.movements, rules)


def dim_calendar(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Daily calendar over whole years of the fact."""
    return model.dim_calendar(fact_sales(spark, folder, rules), rules)


def purchase_status(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active, lapsed or never per customer, with the follow-up."""
    t = Tables(spark, folder)
    fact = model.fact_sales(t.movements, t.customers, rules)
    last = model.last_purchase(t.customers, t.movements, rules)
    return model.purchase_status(t.customers, fact, last, rules)


def lapsed_channel_buyers(spark: SparkSession, folder: str,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel buyers without a channel purchase in the last 12 months."""
    t = Tables(spark, folder)
    last = model.last_purchase(t.customers, t.movements, rules)
    return model.lapsed_channel_buyers(last, t.customers, model.anchor_date(t.movements), rules)


def reactivation_list(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lapsed customers with last purchase and owner."""
    t = Tables(spark, folder)
    fact = model.fact_sales(t.movements, t.customers, rules)
    last = model.last_purchase(t.customers, t.movements, rules)
    status = model.purchase_status(t.customers, fact, last, rules)
    dim = model.dim_customer(t.customers, t.cities, t.customer_groups, rules)
    return model.reactivation_list(status, last, dim, t.seller_links,
                                   model.anchor_date(t.movements), rules)


def overdue_customers(spark: SparkSession, folder: str, times: float = 3.0,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active customers silent for much longer than their own buying rhythm, with their seller."""
    t = Tables(spark, folder)
    return model.overdue_customers(t.movements.where(is_valid_sale(rules)), model.fact_sales(t.movements, t.customers, rules),
                                   model.last_purchase(t.customers, t.movements, rules), t.seller_links,
                                   model.anchor_date(t.movements), times, rules)


def refresh_stamp(spark: SparkSession, folder: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load time (the given one, else now) and the latest movement time."""
    return prep.refresh_stamp(Tables(spark, folder).movements, loaded_at)


def customers_by_branch(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct customers per branch of the bridge, plus the overall total."""
    t = Tables(spark, folder)
    return quality.customers_by_branch(model.bridge_customer_branch(t.customers, t.seller_links, rules))


def model_tables(spark: SparkSession, folder: str | Tables,
                 rules: Rules = DEFAULT_RULES, anchor=None) -> dict[str, DataFrame]:
    """The seven model tables as lazy DataFrames, from a data folder or from
    given tables; `anchor` optionally fixes the sales window end."""
    t = folder if isinstance(folder, Tables) else Tables(spark, folder)
    fact = model.fact_sales(t.movements, t.customers, rules, anchor=anchor)
    return {
        "dim_customer": model.dim_customer(t.customers, t.cities, t.customer_groups, rules),
        "dim_seller": model.dim_seller(t.sellers, t.supervisors, rules),
        "dim_branch": model.dim_branch(spark, t.seller_links, t.movements, rules),
        "bridge_customer_branch": model.bridge_customer_branch(t.customers, t.seller_links, rules),
        "fact_sales": fact,
        "last_purchase": model.last_purchase(t.customers, t.movements, rules),
        "dim_calendar": model.dim_calendar(fact, rules),
    }


def build_star_schema(spark: SparkSession, folder: str | Tables, target: str | None = None,
                      loaded_at: dt.datetime | None = None,
                      rules: Rules = DEFAULT_RULES, anchor=None) -> DataFrame:
    """Refresh the star schema from the raw tables and publish it.

    The tables are written under `target` (default: the shared folder) and published together:
    readers and the views named after the tables switch from one complete model to the next.
    The calendar is built from the written fact, so the fact is computed once.  Returns the row
    count of each table."""
    t = folder if isinstance(folder, Tables) else Tables(spark, folder)
    tables = model_tables(spark, t, rules, anchor=anchor)
    run = published.Run(spark, target or job_dir(spark, "star_schema"))
    first = {n: tables[n] for n in MODEL_TABLES if n != "dim_calendar"}
    fact = run.write({**first, "refresh_stamp": prep.refresh_stamp(t.movements, loaded_at)})["fact_sales"]
    run.write({"dim_calendar": model.dim_calendar(fact, rules)})
    run.publish()
    return table_counts({n: run.written[n] for n in MODEL_TABLES})


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Number of rows of each table."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
              for n, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


@dataclass(frozen=True)
class StarSchema:
    """The published model: dimensions and both purchase tables.

    Reports can run on a stored model instead of recomputing the fact from
    raw movements each time; `anchor_day` comes from the refresh stamp."""
    dim_customer: DataFrame
    dim_seller: DataFrame
    dim_branch: DataFrame
    bridge_customer_branch: DataFrame
    fact_sales: DataFrame
    last_purchase: DataFrame
    dim_calendar: DataFrame
    refresh_stamp: DataFrame

    def anchor_day(self):
        return F.to_date(self.refresh_stamp.agg(F.max("data_through")).scalar())


def load_star_schema(spark: SparkSession, target: str | None = None) -> StarSchema:
    """The newest published model under `target`."""
    return StarSchema(**published.read_set(spark, MODEL_TABLES + ("refresh_stamp",),
                                           target or job_dir(spark, "star_schema")))

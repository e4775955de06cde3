"""A stored sales fact that follows the ERP's periodic extracts without reloading history.

An extract of changes holds every row of each invoice that is new or has changed.  Its rows replace
all earlier ones of these invoices, so a cancellation removes the sale, however old; and the sales
window moves on with the latest issue time.  An update reads the changes and the stored window, never
the extracts before them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.operators import model
from adoptlens.rules import DEFAULT_RULES, Rules
from adoptlens.sources import published

TABLES = ("current_sales", "current_sales_reach")


def _store(spark: SparkSession, sales: DataFrame, reach: dt.datetime | None, target: str) -> DataFrame:
    """Publish the sales with the latest issue time seen, which need not be that of a sale."""
    run = published.Run(spark, target)
    bound = spark.range(1).select((model.wall_clock(reach) if reach else F.lit(None).cast("timestamp_ntz")).alias("latest"))
    run.write(dict(zip(TABLES, (sales, bound))))
    run.publish()
    return stored_sales(spark, target)


def _window(movements: DataFrame, customers: DataFrame, reach: dt.datetime | None, rules: Rules) -> DataFrame:
    # Without any issue time there is no sale either, whatever the window.
    return model.window_sales(movements, customers, rules, anchor=reach or dt.datetime.max)


def stored_sales(spark: SparkSession, target: str) -> DataFrame:
    """The sales fact as last published under `target`."""
    return published.read_set(spark, TABLES, target)[TABLES[0]].drop("issued_at")


def load_sales(spark: SparkSession, movements: DataFrame, customers: DataFrame, target: str,
               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Start the stored fact from a full extract, and return it."""
    reach = model.anchor_value(movements)
    return _store(spark, _window(movements, customers, reach, rules), reach, target)


def update_sales(spark: SparkSession, changes: DataFrame, customers: DataFrame, target: str,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bring the stored fact up to date with an extract of changes, and return it.

    The same extract may come again: its invoices are replaced by themselves.  Readers keep the
    former fact until the new one is whole.  A sale counts if its customer is known when its
    invoice comes in; older sales of customers registered since enter with the next full load."""
    stored, bound = published.read_set(spark, TABLES, target).values()
    reach = max(filter(None, (bound.first()[0], model.anchor_value(changes))), default=None)
    changed = changes.select("invoice_no").distinct()
    kept = stored.join(changed, "invoice_no", "left_anti")
    if reach:
        kept = model.trailing_window(kept, model.wall_clock(reach), years=rules.window_years)
    return _store(spark, kept.unionByName(_window(changes, customers, reach, rules)), reach, target)

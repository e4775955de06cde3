"""Preparation jobs: ownership, de-duplication, calibration, names, tax IDs
and the movements export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adoptlens.operators import prep
from adoptlens.operators.model import MOVEMENT_COLUMNS
from adoptlens.rules import DEFAULT_RULES, Rules
from adoptlens.session import job_dir
from adoptlens.sources import store
from adoptlens.sources.tables import Tables

# Calibration targets: reference time, then per period the total revenue and
# the channel's share of it.  The prior total is the current one over 1.08.
CALIBRATION_REFERENCE = dt.datetime(2025, 10, 1)
CALIBRATION_CURRENT = (106_000_000.0, 0.095)
CALIBRATION_PRIOR = (106_000_000.0 / 1.08, 0.065)


def attribute_default_owner(spark: SparkSession, folder: str,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Owning branch and seller of every invoice."""
    t = Tables(spark, folder)
    return prep.attribute_default_owner(t.movements, t.customers, t.seller_links, rules)


def calibrate_to_totals(spark: SparkSession, folder: str,
                        reference_time: dt.datetime = CALIBRATION_REFERENCE,
                        current: tuple[float, float] = CALIBRATION_CURRENT,
                        prior: tuple[float, float] = CALIBRATION_PRIOR,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Movements with sale amounts scaled to the period and channel targets."""
    return prep.calibrate_to_totals(Tables(spark, folder).movements, reference_time,
                                    current[0], current[1], prior[0], prior[1], rules)


def disambiguate_names(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers with a display name unique across the master."""
    return prep.disambiguate_names(Tables(spark, folder).sellers)


def format_tax_id(spark: SparkSession, folder: str) -> DataFrame:
    """Customer tax IDs with the display mask."""
    return prep.format_tax_id(Tables(spark, folder).customers)


def validate_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Check-digit validation of customer tax IDs."""
    return prep.validate_tax_ids(Tables(spark, folder).customers)


def deduplicate_movements(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write one row per consistent invoice and quarantine conflicting ones;
    return the de-duplicated table as written."""
    marked = prep.mark_conflicts(Tables(spark, folder).movements)
    # One write for both: the quarantine is the part `conflict=true`.
    path = store.write_version(marked, target or job_dir(spark, "deduplicate_movements"), partition_by=["conflict"])
    return spark.read.schema(marked.schema).parquet(path).where("not conflict").drop("conflict")


EXPORT_OPTIONS = dict(header="true", lineSep="\n", encoding="UTF-8", quote='"', escape='"',
                      nullValue="", ignoreLeadingWhiteSpace="false",
                      ignoreTrailingWhiteSpace="false")
TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in MOVEMENT_COLUMNS])


def export_movements_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export raw movements as UTF-8 CSV with a header and LF line ends,
    publish it as the current export, and return the rows read back."""
    target = target or job_dir(spark, "movements_csv")
    text = prep.csv_text(Tables(spark, folder).movements)
    path = store.write_version(text, target, fmt="csv", **EXPORT_OPTIONS)
    return spark.read.schema(TEXT_SCHEMA).options(multiLine="true", **EXPORT_OPTIONS).csv(path)

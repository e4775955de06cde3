"""Streaming jobs over the movements of a data folder.

The movements Parquet path is read as a file stream; each job runs until the
files present are processed and can be started again to pick up new files,
resuming from its checkpoint under the shared folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from adoptlens.rules import DEFAULT_RULES, Rules
from adoptlens.session import job_dir
from adoptlens.sources import store
from adoptlens.sources.tables import Tables, table_path
from adoptlens.streaming import last_purchase, monthly_trend


def _movement_source(spark: SparkSession, folder: str) -> tuple[str, str | None]:
    """Folder to watch and file filter: the movements dataset folder itself,
    or the data folder filtered to the movements file."""
    path = table_path(folder, "movements")
    fs, p = store.filesystem(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return path, None
    return folder, p.getName()


def _state_dir(spark: SparkSession, job: str, source: str, version: str) -> str:
    # One state folder per source and plan version, so two data folders never
    # share state and a changed plan never resumes an old checkpoint.
    return f"{job_dir(spark, job)}/v{version}/{hashlib.sha1(source.encode()).hexdigest()[:16]}"


def stream_last_purchase(spark: SparkSession, folder: str, target: str | None = None,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Process the movement files not yet seen and return the stored
    last-sale table."""
    source, glob = _movement_source(spark, folder)
    target = target or _state_dir(spark, "stream_last_purchase", table_path(folder, "movements"),
                                  last_purchase.STATE_VERSION)
    last_purchase.start(spark, source, target, rules, file_glob=glob).awaitTermination()
    return last_purchase.result(spark, target)


def stream_monthly_channel_trend(spark: SparkSession, folder: str, target: str | None = None,
                                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Process the movement files not yet seen and return the stored
    monthly table."""
    source, glob = _movement_source(spark, folder)
    target = target or _state_dir(spark, "stream_monthly_channel_trend",
                                  table_path(folder, "movements"), monthly_trend.STATE_VERSION)
    customers = Tables(spark, folder).customers
    monthly_trend.start(spark, source, customers, target, rules, file_glob=glob).awaitTermination()
    return monthly_trend.result(spark, target)

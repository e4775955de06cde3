"""Access to the raw tables of one data folder.

A folder holds one Parquet dataset per table, named `<table>.parquet`.
Reads are lazy; Catalyst prunes the columns and pushes filters into each
scan of the queries built on top.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.sources.schemas import ERP_BY_NAME, PLATFORM_USERS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table and conform it to its declared column types."""
    df = spark.read.parquet(table_path(folder, name))
    schema = ERP_BY_NAME[name].schema if name in ERP_BY_NAME else (
        PLATFORM_USERS if name == "platform_users" else None)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazily opened raw tables of a folder, or of DataFrames given by name
    (for example tables a load job has just written)."""

    def __init__(self, spark: SparkSession, folder: str | None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.frames = frames or {}

    @classmethod
    def of(cls, spark: SparkSession, frames: dict[str, DataFrame],
           folder: str | None = None) -> "Tables":
        """Tables taken from `frames`; names not given are read from `folder`."""
        return cls(spark, folder, frames)

    def _read(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.folder is None:
            raise KeyError(f"table {name} was not given")
        return read_table(self.spark, self.folder, name)

    @cached_property
    def cities(self) -> DataFrame:
        return self._read("cities")

    @cached_property
    def customer_groups(self) -> DataFrame:
        return self._read("customer_groups")

    @cached_property
    def supervisors(self) -> DataFrame:
        return self._read("supervisors")

    @cached_property
    def sellers(self) -> DataFrame:
        return self._read("sellers")

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("customers")

    @cached_property
    def seller_links(self) -> DataFrame:
        return self._read("seller_links")

    @cached_property
    def movements(self) -> DataFrame:
        return self._read("movements")

    @cached_property
    def platform_users(self) -> DataFrame:
        return self._read("platform_users")

    def erp(self) -> dict[str, DataFrame]:
        return {n: self._read(n) for n in ERP_BY_NAME}

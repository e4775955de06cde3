"""Sets of tables that readers see change all at once.

A run writes every table of the set to a folder of its own, `<target>/<table>/run=<id>`.  It counts
only from the moment its id stands in `<target>/published`, which is written last and as one file.
SQL users read lasting views that look the newest id up there, so nobody can see tables of two runs
together, or those of a run that was interrupted.  Old runs stay until an operator prunes them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.sources.store import exists, new_run


class Run:
    """One run over the set of tables under `target`."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.root, self.id = spark, target.rstrip("/"), new_run()
        self.written: dict[str, DataFrame] = {}

    def write(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write some tables, several at a time, and return them as written: small ones then run
        beside a large one instead of leaving executors idle."""
        def save(name: str) -> DataFrame:
            path = f"{self.root}/{name}/run={self.id}"
            tables[name].write.mode("errorifexists").parquet(path)
            return self.spark.read.parquet(path)

        with ThreadPoolExecutor(max_workers=min(8, len(tables))) as pool:
            found = dict(zip(tables, pool.map(save, tables)))
        self.written |= found
        return found

    def publish(self) -> None:
        """Switch all readers to the tables written, and give each a view of its name.

        Views last as long as the session's catalog does and replace older definitions,
        temporary views of those names included."""
        marker = f"{self.root}/published"
        self.spark.createDataFrame([(self.id,)], "run string").coalesce(1).write.mode("append").parquet(marker)
        for name, df in self.written.items():
            self.spark.catalog.dropTempView(name)
            columns = ", ".join(f"`{c}`" for c in df.columns)
            self.spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {columns} FROM parquet.`{self.root}/{name}` "
                           f"WHERE run = (SELECT max(run) FROM parquet.`{marker}`)")


def read_set(spark: SparkSession, names, target: str) -> dict[str, DataFrame]:
    """The named tables, all of the newest published run."""
    root = target.rstrip("/")
    if not exists(spark, f"{root}/published"):
        raise FileNotFoundError(f"nothing published under {target}")
    run = spark.read.schema("run string").parquet(f"{root}/published").agg(F.max("run")).first()[0]
    return {name: spark.read.parquet(f"{root}/{name}/run={run}") for name in names}

"""Who is integrated on the ordering platform, followed from one export to the next.

An export lists today's users only.  The history keeps, for each user, every run of consecutive
exports with the same state, so the integrated share of any past export can be counted while the
exports themselves need not be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.sources import published, store

TABLES = ("integration_history", "integration_history_reach")
_ROW = "tax_id string, integrated int, from_export int, to_export int"


def integration_history(spark: SparkSession, target: str) -> DataFrame:
    """The history as last published under `target`: one row per user and run of exports.

    `to_export` is null for the users of the latest export."""
    return published.read_set(spark, TABLES, target)[TABLES[0]]


def follow_export(spark: SparkSession, users: DataFrame, export: int, target: str) -> DataFrame:
    """Bring the stored history up to date with one more export, and return it.

    `users` are staged platform users; rows without a tax ID can't be followed and are left out.
    Exports are numbered upwards; one that the history already has changes nothing, so a job that
    was interrupted can start over.  Only runs that were still open meet the new export."""
    former, latest = spark.createDataFrame([], _ROW), None
    if store.exists(spark, f"{target.rstrip('/')}/published"):
        former, reach = published.read_set(spark, TABLES, target).values()
        latest = reach.first()[0]
        if export <= latest:
            return former
    now = users.where("tax_id is not null").groupBy("tax_id").agg(F.max("integrated").cast("int").alias("now"))
    still_open = former.where("to_export is null")
    same = F.col("integrated").eqNullSafe(F.col("now"))

    def run(integrated: str, first, last):
        return F.struct(F.col(integrated).alias("integrated"), first.cast("int").alias("from_export"), last.cast("int").alias("to_export"))

    before = F.when(F.col("from_export").isNotNull(), run("integrated", F.col("from_export"), F.when(~same, F.lit(latest))))
    begun = F.when(F.col("now").isNotNull() & ~same, run("now", F.lit(export), F.lit(None)))
    changed = (still_open.join(now, "tax_id", "full")
               .select("tax_id", F.explode(F.array_compact(F.array(before, begun))).alias("run")).select("tax_id", "run.*"))
    update = published.Run(spark, target)
    update.write(dict(zip(TABLES, (former.where("to_export is not null").unionByName(changed),
                                   spark.range(1).select(F.lit(export).alias("latest"))))))
    update.publish()
    return integration_history(spark, target)

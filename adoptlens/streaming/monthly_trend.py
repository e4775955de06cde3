"""Maintain monthly revenue, channel revenue and channel buyers from an
invoice stream.

The stream keeps no state in memory.  Every distinct valid sale of a known
customer is written once to a log clustered by month, under a key hashed from
its whole row.  A micro-batch is compared with the months it touches and with
no others, so a re-exported row counts once however late it comes.  These
months are then summed anew and stored in a monthly log: a late invoice
updates its own month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptlens.functions.calendar import month_start
from adoptlens.functions.codes import is_channel, is_valid_sale
from adoptlens.functions.money import to_cents, total, total_where
from adoptlens.operators.model import MOVEMENT_COLUMNS, latest_per_key
from adoptlens.rules import DEFAULT_RULES, Rules
from adoptlens.streaming.batch_log import BatchLog
from adoptlens.streaming.last_purchase import movement_stream

SALES = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("key_1", T.LongType()), T.StructField("key_2", T.LongType()),
    T.StructField("customer_id", T.LongType()), T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("is_channel", T.BooleanType())])
MONTHLY = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("revenue", T.DecimalType(38, 2)),
    T.StructField("channel_revenue", T.DecimalType(38, 2)),
    T.StructField("channel_buyers", T.LongType()), T.StructField("batch_id", T.LongType())])


# Version of the stored logs.  A changed layout starts from a fresh checkpoint
# instead of resuming logs it cannot read.
STATE_VERSION = "3"
_KEY = ["month", "key_1", "key_2"]


def distinct_sales(movements: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid sales, each distinct row once, under a key of 128 bits."""
    # Hashes pass over nulls, so where these stand is hashed, too.
    row = [*MOVEMENT_COLUMNS, *[F.isnull(c) for c in MOVEMENT_COLUMNS]]
    return (movements.where(is_valid_sale(rules))
            .select(month_start(F.to_date("issued_at")).alias("month"), F.xxhash64(*row).alias("key_1"),
                    F.xxhash64(*reversed(row)).alias("key_2"), "customer_id", to_cents("amount").alias("amount"),
                    is_channel("layout", rules).alias("is_channel"))
            .distinct())


def monthly_from(sales: DataFrame) -> DataFrame:
    return sales.groupBy("month").agg(
        total("amount").alias("revenue"), total_where(F.col("is_channel")).alias("channel_revenue"),
        F.count_distinct(F.when(F.col("is_channel"), F.col("customer_id"))).alias("channel_buyers"))


def _latest(log: DataFrame) -> DataFrame:
    """The last refresh of every month; each batch carries full totals."""
    return latest_per_key(log, ["month"], ["batch_id"], ["revenue", "channel_revenue", "channel_buyers"])


def _sales_log(spark: SparkSession, target: str) -> BatchLog:
    return BatchLog(spark, f"{target}/sales", cluster_by="month")


def start(spark: SparkSession, source: str, customers: DataFrame, target: str,
          rules: Rules = DEFAULT_RULES, files_per_batch: int = 1000, available_now: bool = True,
          file_glob: str | None = None):
    """Start (or resume) the stream from the Parquet files of folder `source`
    (only those matching `file_glob` when given)."""
    stream = movement_stream(spark, source, files_per_batch, file_glob)
    log, monthly = _sales_log(spark, target), BatchLog(spark, f"{target}/monthly")
    known = customers.select("customer_id").distinct()

    def sink(batch: DataFrame, batch_id: int) -> None:
        if monthly.has(batch_id):
            return
        rows = distinct_sales(batch, rules).join(known, "customer_id", "left_semi").persist()
        # As many as there are months at most; the scans below skip all others.
        touched = F.col("month").isin([r.month for r in rows.select("month").distinct().collect()])
        if not log.has(batch_id):
            # The batch is the smaller side, so the months' history needs no shuffle.
            repeated = log.read(SALES).where(touched).select(*_KEY).join(rows.select(*_KEY), _KEY, "left_semi")
            log.write(rows.join(repeated, _KEY, "left_anti"), batch_id)
        refreshed = monthly_from(log.read(SALES).where(touched))
        monthly.write(refreshed.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)
        rows.unpersist()

    writer = (stream.writeStream.option("checkpointLocation", f"{target}/checkpoint")
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def result(spark: SparkSession, target: str) -> DataFrame:
    """The stored monthly table: the latest refresh of every month."""
    log = BatchLog(spark, f"{target}/monthly").read(MONTHLY)
    return _latest(log).select("month", "revenue", "channel_revenue", "channel_buyers")


def compact(spark: SparkSession, target: str) -> None:
    """Fold both logs: the sales of each month into few files, and the latest totals per month."""
    _sales_log(spark, target).compact(SALES, lambda rows: rows)
    BatchLog(spark, f"{target}/monthly").compact(MONTHLY, _latest)

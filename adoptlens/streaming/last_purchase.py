"""Keep each customer's last valid sale up to date from an invoice stream.

The stream is aggregated per customer in Spark's state store (latest sale
overall and through the channel, by issue time then invoice number); each
micro-batch appends the customers it changed to a batch log.  The latest
sale is a maximum, so replays, repeated rows and late rows cannot change the
answer, and the stored result is the maximum over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptlens.functions.codes import is_channel, is_valid_sale
from adoptlens.rules import DEFAULT_RULES, Rules
from adoptlens.sources.schemas import MOVEMENTS
from adoptlens.streaming.batch_log import BatchLog

_SALE = T.StructType([T.StructField("issued_at", T.TimestampNTZType()),
                      T.StructField("invoice_no", T.LongType())])
LOG_SCHEMA = T.StructType([T.StructField("customer_id", T.LongType()),
                           T.StructField("any", _SALE), T.StructField("channel", _SALE)])


# Version of the stateful plan.  A changed plan starts from a fresh checkpoint
# instead of resuming state it cannot read.
STATE_VERSION = "1"


def movement_stream(spark: SparkSession, source: str, files_per_batch: int = 1000,
                    file_glob: str | None = None) -> DataFrame:
    """Movements appended as Parquet files to folder `source`, as a stream."""
    reader = spark.readStream.schema(MOVEMENTS.schema).option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def latest_sales(movements: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per customer, the latest valid sale overall and through the channel.
    Works on a stream (stateful aggregate) and on a static table alike."""
    sale = F.struct("issued_at", "invoice_no")
    return (movements.where(is_valid_sale(rules))
            .groupBy("customer_id")
            .agg(F.max(sale).alias("any"),
                 F.max(F.when(is_channel("layout", rules), sale)).alias("channel")))


def start(spark: SparkSession, source: str, target: str, rules: Rules = DEFAULT_RULES,
          files_per_batch: int = 1000, available_now: bool = True, file_glob: str | None = None):
    """Start (or resume) the stream from the Parquet files of folder `source`
    (only those matching `file_glob` when given)."""
    stream = movement_stream(spark, source, files_per_batch, file_glob)
    log = BatchLog(spark, f"{target}/log")

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select("customer_id", "any", "channel"), batch_id)

    writer = (latest_sales(stream, rules).writeStream.outputMode("update")
              .option("checkpointLocation", f"{target}/checkpoint")
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def result(spark: SparkSession, target: str) -> DataFrame:
    """The stored result: one row per customer with a valid sale."""
    log = BatchLog(spark, f"{target}/log").read(LOG_SCHEMA)
    latest = log.groupBy("customer_id").agg(F.max("any").alias("a"), F.max("channel").alias("c"))
    return latest.select("customer_id",
                         F.col("a.issued_at").alias("any_last_issued_at"),
                         F.col("a.invoice_no").alias("any_last_invoice"),
                         F.col("c.issued_at").alias("channel_last_issued_at"),
                         F.col("c.invoice_no").alias("channel_last_invoice"))


def compact(spark: SparkSession, target: str) -> int | None:
    """Fold the batch log into one row per customer."""
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("customer_id").agg(F.max("any").alias("any"),
                                               F.max("channel").alias("channel"))
    return BatchLog(spark, f"{target}/log").compact(LOG_SCHEMA, fold)

"""Cutting long plans where several later steps read one result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from adoptlens.session import shared_dir


def cut(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the cluster's shared checkpoint folder.

    A lost executor costs only its running tasks, since every other one can read the files."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_in_loop(df: DataFrame) -> DataFrame:
    """As `cut`, for results that the next turn of a loop joins again.

    A checkpoint keeps the planner's size estimate, and every join multiplies the estimates of
    its sides: after a few turns their digits alone take longer than the work.  Here Spark
    starts without an estimate and measures sizes as it runs."""
    saved, spark = cut(df)._jdf, df.sparkSession
    return DataFrame(spark._jsparkSession.createDataFrame(saved.javaRDD(), saved.schema()), spark)


def apart(key: str | Column) -> Column:
    """A 64-bit key in another, equally unique form.

    Joining a grouped table on its own grouping key reuses the grouping's partitions, and Spark
    then can't split a hot key of the other side.  Under this form both sides are dealt anew."""
    return F.bitwise_not(key)

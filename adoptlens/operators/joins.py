"""Joins to lookup tables, and which of them may be broadcast.

Fixed-size masters (cities, customer groups, supervisors and sellers keep
the same size at every scale) are hinted for broadcast, so the large side is
never shuffled to meet them.  Every other lookup grows with the data and is
left to Spark's own size checks: the planner broadcasts a side whose
estimated size is under spark.sql.autoBroadcastJoinThreshold, adaptive
execution re-checks with the measured size, and beyond both the join is a
shuffle join whose hot-key partitions (one large customer may hold a big
share of all invoices) adaptive execution splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apart(key: str) -> Column:
    """An integer key in another, equally unique form, to join on.

    Grouping or counting by a key after a join on it reuses the join's
    partitions, and adaptive execution then cannot split a hot key.  Under
    this form the join stands alone: its hot partitions split, and the
    grouping reduces rows before they are exchanged again."""
    return F.bitwise_not(F.col(key))


def master_lookup(big: DataFrame, master: DataFrame, on, how: str = "left") -> DataFrame:
    """Join to a fixed-size master table, broadcast."""
    return big.join(F.broadcast(master), on, how)

"""An idempotent, restart-safe log of micro-batch outputs, with compaction.

Each micro-batch writes its rows to a fresh folder named after its batch id;
Spark marks the folder complete with `_SUCCESS` only after all tasks commit.
A batch replayed after a crash finds its complete folder and writes nothing,
and a folder left incomplete by a crash is never read.  Together with the
query's checkpoint this gives exactly-once results without deleting files.

Compaction folds every batch up to some id into a snapshot folder; readers
then take the newest complete snapshot plus the batches after it, so reads
stay proportional to recent changes.  Folded batch folders are left in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.sources.store import complete_folders


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, cluster_by: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.cluster_by = cluster_by

    def _save(self, df: DataFrame, name: str) -> None:
        """Write a new folder.  Rows alike in `cluster_by` stand together, so that readers who
        filter on it skip the rest of the files."""
        if self.cluster_by:
            df = df.hint("rebalance", F.col(self.cluster_by)).sortWithinPartitions(self.cluster_by)
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}-{uuid.uuid4().hex[:8]}")

    def _complete(self, prefix: str = "batch=") -> dict[int, str]:
        found: dict[int, str] = {}
        for name in complete_folders(self.spark, self.root, prefix):
            batch = int(name.split("=", 1)[1].split("-", 1)[0])
            path = f"{self.root}/{name}"
            if batch not in found or path < found[batch]:
                found[batch] = path
        return found

    def has(self, batch_id: int) -> bool:
        return batch_id in self._complete()

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write a batch once; returns False when it is already complete."""
        if self.has(batch_id):
            return False
        self._save(df, f"batch={batch_id:012d}")
        return True

    def snapshot(self) -> tuple[int, str] | None:
        """Newest complete snapshot: (last folded batch id, folder)."""
        snaps = self._complete("snapshot=")
        if not snaps:
            return None
        last = max(snaps)
        return last, snaps[last]

    def paths(self, upto: int | None = None) -> list[str]:
        """The newest snapshot (if any) and one complete folder per later
        batch id, in batch order."""
        snap = self.snapshot()
        after = snap[0] if snap else -1
        done = self._complete()
        batches = [done[b] for b in sorted(done) if b > after and (upto is None or b <= upto)]
        return ([snap[1]] if snap else []) + batches

    def read(self, schema) -> DataFrame:
        paths = self.paths()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def compact(self, schema, fold) -> int | None:
        """Write `fold(current rows)` as a snapshot of every batch so far and
        return the last folded batch id.  `fold` must return rows of the log
        schema that read the same as the rows it was given."""
        done = self._complete()
        if not done:
            return None
        last = max(done)
        snap = self.snapshot()
        if snap and snap[0] >= last:
            return snap[0]
        rows = self.spark.read.schema(schema).parquet(*self.paths(upto=last))
        self._save(fold(rows), f"snapshot={last:012d}")
        return last

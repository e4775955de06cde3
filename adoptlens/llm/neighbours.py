"""Approximate nearest neighbours along several shifted Hilbert curves.

Each curve orders all vectors by their place on a Hilbert curve through a random projection.
The order is divided into windows of bounded size; a query is compared with the vectors of its
own and the neighbouring windows, and the finds of all curves are merged and ranked.

Equal vectors take one place together, with as many of their ids as an answer can hold, so copies
neither crowd the curves nor get lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adoptlens.llm.lineage import cut
from adoptlens.sources.tables import read_table

CURVES, AXES, BITS = 8, 8, 6
#: Bits that order different vectors in one cell of a curve's grid.
TIE_BITS = 63 - AXES * BITS
WINDOW_ROWS = 4096
#: Share of each curve that a query looks at.  Vectors without clusters need a large one.
REACH = 0.2
#: Vectors that place the window borders.
SAMPLE_ROWS = 50_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of rows of grid coordinates (Skilling's transposed form)."""
    x = cells.astype(np.uint64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, low = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for k in range(len(x)):
            high = (x[k] & bit) != 0
            swap = np.where(high, np.uint64(0), (x[0] ^ x[k]) & low)
            x[k] ^= swap
            x[0] ^= np.where(high, low, swap)
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << np.uint64(1)) | ((axis >> np.uint64(level)) & np.uint64(1))
    return key


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _keys(vectors: pa.Array) -> pa.Array:
    """The cell of each vector on every curve, by its number along the curve."""
    x = _matrix(vectors)
    x = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    out = []
    for curve in range(CURVES):
        random = np.random.default_rng([17, curve])
        spread = x @ random.standard_normal((x.shape[1], AXES)) + random.uniform(-0.5, 0.5, AXES)
        cells = np.clip((spread + 3.5) / 7 * (1 << BITS), 0, (1 << BITS) - 1)
        out.append(hilbert_keys(cells, BITS).astype(np.int64))
    return pa.FixedSizeListArray.from_arrays(pa.array(np.stack(out, 1).ravel()), CURVES).cast(pa.list_(pa.int64()))


def _nearest(k: int):
    """Task function: the k best candidates of one window for each query that reaches it."""
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(queries) and len(rows):
            held, names = rows["ids"].combine_chunks(), queries["asker"].to_numpy()
            ids, owner = held.flatten().to_numpy(), np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
            vectors = _matrix(rows["vector"].combine_chunks())
            wanted = _matrix(queries["wanted"].combine_chunks())
            for lo in range(0, len(names), 512):
                for name, scores in zip(names[lo:lo + 512], wanted[lo:lo + 512] @ vectors.T):
                    scores = np.where(ids == name, -np.inf, scores[owner])
                    least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                    at = np.flatnonzero((scores >= least) & (scores > -np.inf))
                    at = at[np.lexsort((ids[at], -scores[at]))][:k]
                    for column, values in zip(out, (np.full(len(at), name), ids[at], scores[at])):
                        column.append(values)
        join = lambda x, kind: pa.array(np.concatenate(x) if x else np.zeros(0), kind)
        return pa.table({"query_id": join(out[0], pa.int64()), "vec_id": join(out[1], pa.int64()), "score": join(out[2], pa.float64())})
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, reach: float = REACH) -> DataFrame:
    """The `k` vectors with the largest inner product for each query, as far as they are found.

    Both tables have `vec_id` and `vector` (array of numbers, all of one length).  A query's own
    id is no candidate.  Vectors that are null, zero, or hold null or non-finite numbers take no
    part; of rows that repeat an id, the first vector in sort order does.  Equal products are
    ranked by id.  `reach` is the share of each curve that is searched."""
    valid = ("vec_id is not null and size(vector) > 0 and exists(vector, x -> x != 0)"
             " and forall(vector, x -> x is not null and not isnan(x) and abs(x) != double('infinity'))")
    clean = lambda df: (df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
                        .where(valid).groupBy("vec_id").agg(F.min("vector").alias("vector")))
    # Different vectors of one cell get another order on every curve, equal ones never part.
    twin = F.xxhash64("vector").alias("twin")
    placed = lambda df: (df.select("*", F.posexplode(F.arrow_udf(_keys, "array<long>")("vector")).alias("curve", "cell"))
                         .withColumn("place", F.shiftleft("cell", TIE_BITS) + F.pmod(F.xxhash64("twin", "curve"), F.lit(1 << TIE_BITS)))
                         .drop("twin", "cell"))
    # A query's own id may be among those kept.
    first = F.row_number().over(Window.partitionBy("twin", "vector").orderBy("vec_id"))
    distinct = (clean(vectors).select("vec_id", "vector", twin).withColumn("copy", first).where(F.col("copy") <= k + 1)
                .groupBy("twin", "vector").agg(F.collect_list("vec_id").alias("ids")))
    rows = cut(placed(distinct))
    total = rows.where("curve = 0").count()
    windows = max(1, -(-total // WINDOW_ROWS))
    sample = rows.sample(min(1.0, SAMPLE_ROWS / max(1, total)), seed=3)
    # Percentiles of Spark's own would round places to doubles and join those of a crowded cell.
    borders = (sample.groupBy("curve").agg(F.sort_array(F.collect_list("place")).alias("places"))
               .select("curve", F.expr(f"transform(sequence(1, {windows - 1}), i -> places[cast(i * size(places) / {windows} as int)])").alias("borders"))
               if windows > 1 else rows.select("curve", F.array().cast("array<long>").alias("borders")).distinct())
    at = F.expr("size(filter(borders, b -> b < place))")
    beside = max(1, round(reach * windows / 2)) if windows > 1 else 0
    candidates = rows.join(F.broadcast(borders), "curve").select("curve", at.alias("window"), "ids", "vector")
    asked = (placed(clean(queries).select("vec_id", "vector", twin)).join(F.broadcast(borders), "curve").withColumn("at", at)
             .select(F.col("curve").alias("on"), F.col("vec_id").alias("asker"), F.col("vector").alias("wanted"), F.explode(F.sequence(
                 F.greatest(F.lit(0), F.least(F.col("at"), F.lit(windows - 1 - beside)) - beside),
                 F.least(F.lit(windows - 1), F.greatest(F.col("at"), F.lit(beside)) + beside))).alias("near")))
    found = (asked.groupBy("on", "near").cogroup(candidates.groupBy("curve", "window"))
             .applyInArrow(_nearest(k), "query_id long, vec_id long, score double"))
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all of them."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))

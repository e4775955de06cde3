"""Near-duplicate documents by SetSketch registers, confirmed on whole shingle sets.

A document's set holds the hashes of its distinct word shingles.  Each of the sketch's
registers keeps the smallest of an exponentially distributed value over the set, stored as a
truncated logarithm; so registers are small, merge by maximum, and are equal in two sketches
about as often as the sets overlap.

1. Documents with the same set are one *text class* from here on, however many they are.
2. Bands of registers put likely partners into the same bucket.
3. Each class is compared with the most central class of one of its buckets: most groups of copies
   are linked by that alone, with one comparison per class.
4. What is still unlinked within a bucket is compared in full, in tiles of bounded size; so no
   link is lost, and copies that already belong together aren't compared again.

In step 3 the joint likelihood of both sketches picks each class's most similar partner before
the whole sets meet.  With 24 bands of 5 registers, two sets that share 85% of their union miss each
other in every band once in a million pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.llm.components import components
from adoptlens.llm.lineage import apart, cut
from adoptlens.llm.words import batches, mix, span_hashes, word_hashes
from adoptlens.sources.tables import read_table

BANDS, BAND_REGISTERS = 24, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Ratio of neighbouring register values, rate of the exponential values, largest register.
SPACING, RATE, TOP = 1.001, 20.0, 65534
#: Standard errors by which an estimate may fall short before a pair is dropped.
SLACK = 5.0
#: Shingle bytes on either side of a tile in which texts are compared.
TILE_BYTES = 4 << 20

_RANDOM = np.random.default_rng(61)
_FACTORS = _RANDOM.integers(1, 2**63, (REGISTERS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, (REGISTERS, 1), dtype=np.uint64)


def shingle_sets(batch: pa.RecordBatch, shingle_words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order.  Fewer words than a shingle has
    count as one shingle; no words give an empty set."""
    hashes, first = word_hashes(batch.column("text"), lower=True)
    at = np.arange(max(0, len(hashes) - shingle_words + 1))
    shingles = span_hashes(hashes, at, at + shingle_words)
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= shingle_words:
            yield np.unique(shingles[lo:hi - shingle_words + 1])
        elif hi > lo:
            yield span_hashes(hashes[lo:hi], np.array([0]), np.array([hi - lo]))
        else:
            yield hashes[:0]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of one set of hashes."""
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for lo in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[lo:lo + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    value = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(SPACING)) + TOP // 4, 0, TOP).astype(np.uint16)


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely share of the union that two sets have in common, for rows of registers.

    Joint likelihood of how many registers are larger, smaller and equal, given both sizes."""
    share = size_a / (size_a + size_b)
    most = np.minimum(share / (1 - share), (1 - share) / share)
    grid = np.linspace(0.0, 1.0, 101)[None, :] * most[:, None]
    differ = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (SPACING - 1) / SPACING) / np.log(SPACING)
    more = differ(share[:, None] - (1 - share[:, None]) * grid)
    less = differ(1 - share[:, None] - share[:, None] * grid)
    likely = ((a > b).sum(1)[:, None] * np.log(more) + (a < b).sum(1)[:, None] * np.log(less)
              + (a == b).sum(1)[:, None] * np.log(np.clip(1 - more - less, 1e-12, 1)))
    return grid[np.arange(len(grid)), likely.argmax(1)]


def _sketches(shingle_words: int):
    def run(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(table, "text"):
            sizes, nodes, sketches = [], [], []
            for shingles in shingle_sets(batch, shingle_words):
                sizes.append(len(shingles))
                nodes.append(int(mix(np.array([mix(shingles).sum(dtype=np.uint64)]))[0]) - 2**63
                             if len(shingles) else None)
                sketches.append(sketch(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("uid"), pa.array(sizes, pa.int64()),
                 pa.array(nodes, pa.int64()), pa.array(sketches, pa.binary())],
                ["row", "uid", "n_shingles", "node", "sketch"])
    return run


def _whole_sets(shingle_words: int):
    def run(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(table, "text"):
            sets = [s.tobytes() for s in shingle_sets(batch, shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())],
                                             ["node", "shingles"])
    return run


def _estimates(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
    registers = lambda x: np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, REGISTERS)
    return pa.array(similarity(registers(a), registers(b), size_a.to_numpy(), size_b.to_numpy()))


def _common(a: pa.Array, b: pa.Array) -> pa.Array:
    sets = ((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a.to_pylist(), b.to_pylist()))
    return pa.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in sets], pa.int64())


def _likely(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose sketches allow the wanted similarity, with the estimate."""
    floor = threshold - SLACK * (threshold * (1 - threshold) / REGISTERS) ** 0.5
    side = lambda x: classes.select(apart("node").alias(f"key_{x}"), F.col("n_shingles").alias(f"size_{x}"),
                                    F.col("sketch").alias(f"sketch_{x}"))
    return (pairs.withColumn("key_a", apart("a")).join(side("a"), "key_a")
            .withColumn("key_b", apart("b")).join(side("b"), "key_b")
            .where(F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * threshold)
            .withColumn("estimate", F.arrow_udf(_estimates, "double")("sketch_a", "sketch_b", "size_a", "size_b"))
            .where(F.col("estimate") >= floor).select("a", "b", "size_a", "size_b", "estimate"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose whole sets share at least `percent` of their union."""
    side = lambda x: sets.select(apart("node").alias(f"key_{x}"), F.col("shingles").alias(f"set_{x}"))
    return (pairs.withColumn("key_a", apart("a")).join(side("a"), "key_a")
            .withColumn("key_b", apart("b")).join(side("b"), "key_b")
            .withColumn("common", F.arrow_udf(_common, "long")("set_a", "set_b"))
            .where(100 * F.col("common") >= percent * (F.col("size_a") + F.col("size_b") - F.col("common")))
            .select("a", "b"))


def _matches(percent: int):
    """Task function: links between the texts of a tile and the texts looking for partners.

    Of the links between texts that others of the tile already connect, one is enough: so there
    are never more links than texts, even where all texts of a tile are alike."""
    def sets_of(table: pa.Table) -> tuple[list[int], list[np.ndarray]]:
        return table.column(1).to_pylist(), [np.frombuffer(x, np.uint64) for x in table.column(2).to_pylist()]

    def run(seekers: pa.Table, members: pa.Table) -> pa.Table:
        found_a, found_b = [], []
        names, sets = sets_of(members)
        if sets:
            sizes = np.array([len(x) for x in sets])
            shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(shingles, kind="stable")
            shingles, owner = shingles[order], owner[order]
            group = np.arange(len(sets))  # members with one number are connected
            for name, wanted in zip(*sets_of(seekers)):
                lo, hi = (np.searchsorted(shingles, wanted, side) for side in ("left", "right"))
                hits = np.repeat(hi - np.cumsum(hi - lo), hi - lo) + np.arange((hi - lo).sum())
                common = np.bincount(owner[hits], minlength=len(sets))
                alike = np.flatnonzero(100 * common >= percent * (len(wanted) + sizes - common))
                met, first = np.unique(group[alike], return_index=True)
                found_a += [name] * len(met)
                found_b += [names[k] for k in alike[first]]
                if len(met) > 1:
                    group[np.isin(group, met)] = met[0]
        return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})
    return run


def _remaining_links(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between texts that share a bucket and aren't known to belong together yet.

    Every text has a home: the most central hub of its buckets.  A text outside its bucket's
    largest component meets all texts of the homes seen in that bucket, in tiles of bounded
    size, so whole sets travel once per tile and not once per pair."""
    named = cut(members.withColumn("key", apart("node"))
                .join(labels.select(apart("node").alias("key"), "label"), "key", "left")
                .select("bucket", "node", "home", F.coalesce("label", "node").alias("label")))
    mixed = (named.groupBy("bucket", "label").count().groupBy("bucket")
             .agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("n"))
             .where("n > 1").select(apart("bucket").alias("key"), "main"))
    rest = cut(named.withColumn("key", apart("bucket")).join(mixed, "key").drop("key"))
    homes = rest.select("bucket", "home").distinct()
    wanted = rest.where("label != main").select("bucket", "node").join(homes, "bucket").select("node", "home").distinct()
    local = named.select("node", "home").distinct()

    # Tiles are laid out by the sets' sizes alone; the sets themselves travel once, to their tiles.
    having = lambda df, column, name: (df.withColumn("key", apart("node")).join(
        sets.select(apart("node").alias("key"), column.alias(name)), "key").drop("key"))
    volume = lambda df, name: df.groupBy("home").agg(F.ceil(F.sum("bytes") / TILE_BYTES).cast("int").alias(name))
    size = F.length("shingles")
    seekers = cut(having(wanted, size, "bytes"))
    settled = cut(having(local.join(wanted.select("home").distinct(), "home", "left_semi"), size, "bytes"))
    tiles = volume(seekers, "across").join(volume(settled, "down"), "home")
    tiles = cut(tiles.select(apart("home").alias("key"), "across", "down"))
    part = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    placed = lambda df, x, y: having(df.withColumn("key", apart("home")).join(tiles, "key").select(
        "home", "node", x.alias("x"), y.alias("y")), F.col("shingles"), "shingles")
    left = placed(seekers, part("across"), every("down")).select("home", "node", "shingles", "x", "y")
    right = placed(settled, every("across"), part("down")).select(
        F.col("home").alias("of"), F.col("node").alias("member"), F.col("shingles").alias("has"),
        F.col("x").alias("column"), F.col("y").alias("row"))
    return (left.groupBy("home", "x", "y").cogroup(right.groupBy("of", "column", "row"))
            .applyInArrow(_matches(percent), "a long, b long").where("a != b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Each document with its group of near duplicates.

    Two documents are linked if their shingle sets share at least `percent` of their union.
    Adds `n_shingles` (size of the set), `component_id` (smallest `doc_id` that links lead to)
    and `kept` (true for one document of each group) to the columns of `docs`; columns of those
    names are replaced.  Null or empty texts have an empty set and stand alone.  Rows that
    repeat a text are in one group; where they also repeat the smallest `doc_id`, all of them
    are kept.  A group without any `doc_id` has a null `component_id` and is kept."""
    taken = [c for c in docs.columns if c not in ("n_shingles", "component_id", "kept")]
    # Numbered names can't clash, and what a caller doesn't select never travels.
    packed = docs.select(*[F.col(f"`{c}`").alias(f"own_{i}") for i, c in enumerate(taken)],
                         F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("uid"))
    rows = cut(packed.select(F.col("doc_id").alias("row"), "uid", "text").mapInArrow(
        _sketches(shingle_words), "row long, uid long, n_shingles long, node long, sketch binary"))
    classes = cut(rows.where("node is not null").groupBy("node")
                  .agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"),
                       F.min("uid").alias("uid")))

    width = 2 * BAND_REGISTERS
    bucket = F.xxhash64("band", F.expr(f"substring(sketch, band * {width} + 1, {width})"))
    buckets = cut(classes.select("node", "sketch", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
                  .select(bucket.alias("bucket"), "node"))
    busy = cut(buckets.groupBy("bucket").count().where("count > 1").select(apart("bucket").alias("key"), "count"))
    shared = cut(buckets.withColumn("key", apart("bucket")).join(busy, "key").drop("key"))
    # The text that a group's copies stem from has the group's commonest registers in all bands.
    central = shared.groupBy("node").agg(F.sum("count").alias("company")).select(apart("node").alias("key"), "company")
    known = cut(shared.withColumn("key", apart("node")).join(central, "key").select("bucket", "node", "company"))
    hubs = (known.groupBy("bucket").agg(F.max(F.struct("company", "node")).alias("hub"))
            .select(apart("bucket").alias("key"), "hub"))
    members = cut(known.withColumn("key", apart("bucket")).join(hubs, "key").select("bucket", "node", "hub"))
    homes = members.groupBy("node").agg(F.max("hub").alias("home")).select(apart("node").alias("key"), "home.node")

    wanted = (members.select("node").distinct().join(classes, "node")
              .select(apart("uid").alias("key"), "node"))
    sets = cut(packed.select(apart("uid").alias("key"), "text").join(wanted, "key").dropDuplicates(["node"])
               .select("node", "text").mapInArrow(_whole_sets(shingle_words), "node long, shingles binary"))

    near = _likely(members.where("node != hub.node").select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct(),
                   classes, percent / 100)
    best = near.groupBy("a").agg(F.max(F.struct("estimate", "b", "size_a", "size_b")).alias("to"))
    links = cut(_confirmed(best.select("a", "to.*"), sets, percent))
    settled = members.select("bucket", "node", apart("node").alias("key")).join(
        homes.withColumnRenamed("node", "home"), "key").drop("key")
    labels = components(links.union(_remaining_links(settled, components(links), sets, percent)))

    groups = (rows.where("node is not null").select("row", "node", apart("node").alias("key"))
              .join(labels.select(apart("node").alias("key"), "label"), "key", "left")
              .groupBy(F.coalesce("label", "node").alias("label")).agg(F.min("row").alias("component_id")))
    of_class = (classes.select("node", apart("node").alias("key"))
                .join(labels.select(apart("node").alias("key"), "label"), "key", "left")
                .select("node", F.coalesce("label", "node").alias("label")).withColumn("key", apart("label"))
                .join(groups.select(apart("label").alias("key"), "component_id"), "key")
                .select(apart("node").alias("key"), "component_id"))
    found = (rows.select("uid", "row", "n_shingles", apart("node").alias("key")).join(of_class, "key", "left")
             .select("uid", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                     .otherwise(F.col("row")).alias("component_id"))
             .dropDuplicates(["uid"]).select(apart("uid").alias("key"), "n_shingles", "component_id"))
    return (packed.drop("text").withColumn("key", apart("uid")).join(found, "key")
            .select(*[F.col(f"own_{i}").alias(c) for i, c in enumerate(taken)], "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")))


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its set size and group, for links of 85% over shingles of three words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (near_duplicates(docs, shingle_words=3, percent=85)
            .select("doc_id", "n_shingles", "component_id", "kept"))

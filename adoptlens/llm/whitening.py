"""Whitening of embeddings: centred, turned to their principal directions, each with variance 1.

The covariance matrix is never formed, since squaring the data would cost half of all digits.
Each task reduces its centred rows, block by block, to one triangular factor (QR); the factors of
several tasks are reduced together until few are left.  The singular values and vectors of the
last one are those of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, LongType

from adoptlens.llm.lineage import cut
from adoptlens.llm.singular import right_singular

COMPONENTS = 32
#: Factors that one task, and at the end the driver, reduces together.
FACTORS = 16

_VALID = ("vector is not null and size(vector) > 0 and forall(vector, x -> x is not null"
          " and not isnan(cast(x as double)) and abs(cast(x as double)) != double('infinity'))")


@dataclass(frozen=True)
class Whitening:
    """What fits one table: number of rows, sum of every dimension, and for each component its
    direction (a column), its variance and its share of all variance.

    `error` is the largest entry by which the covariance of the whitened rows, as their
    triangular factor gives it, differs from the identity."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    error: float


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _centred(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean.  Whole numbers are subtracted exactly before the one division."""
    if x.dtype == np.int64 and float(np.abs(x).max(initial=0)) * rows < 2**62:
        return (x * rows - sums) / rows
    return x - sums / rows


def _sums(kind: pa.DataType):
    """Task function: number of vectors and their sum, per length."""
    def run(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, int] = {}
        sums: dict[int, np.ndarray] = {}
        for batch in table:
            vectors = batch.column("vector")
            lengths = vectors.value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                x = _rows(vectors.filter(pa.array(lengths == size)))
                rows[size] = rows.get(size, 0) + len(x)
                sums[size] = sums.get(size, 0) + x.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int32()), pa.array(list(rows.values()), pa.int64()),
                                          pa.array([s.tolist() for s in sums.values()], pa.list_(kind))], ["size", "n", "sums"])
    return run


def _triangle(blocks: Iterator[np.ndarray], width: int) -> np.ndarray:
    """Triangular factor of all rows of the blocks together."""
    factor = np.zeros((0, width))
    for block in blocks:
        factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
    return factor


def _factor(rows: int, sums: np.ndarray):
    def run(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = _triangle((_centred(_rows(b.column("vector")), rows, sums) for b in table if b.num_rows), len(sums))
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([factor.ravel().tolist()])],
                                         ["part", "factor"])
    return run


def _merged(width: int):
    def run(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        factor = _triangle((np.array(x).reshape(-1, width) for x in table["factor"].to_pylist()), width)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "factor": [factor.ravel().tolist()]})
    return run


def _clean(vectors: DataFrame) -> DataFrame:
    """`vec_id` and `vector` of the usable rows, whole numbers as such and others as doubles."""
    kind = vectors.schema["vector"].dataType
    whole = isinstance(kind, ArrayType) and isinstance(kind.elementType, IntegralType)
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>" if whole else "array<double>").alias("vector"))
            .where(_VALID))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to all rows of `vectors` (`vec_id`, and `vector`: an array of numbers).

    Null vectors, empty ones and those with null or non-finite entries take no part, nor do those
    of another length than most.  Repeated rows count each time.  Directions without variance
    are no components, so there may be fewer than asked for.  None if no row is usable."""
    clean = _clean(vectors)
    whole = clean.schema["vector"].dataType.elementType == LongType()
    parts = cut(clean.mapInArrow(_sums(pa.int64() if whole else pa.float64()),
                                 f"size int, n long, sums array<{'long' if whole else 'double'}>"))
    main = parts.groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "size").first()
    if main is None:
        return None
    width, rows = main
    summed = (parts.where(F.col("size") == width).select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum"))
              .orderBy("pos").collect())
    sums = np.array([r["sum"] for r in summed], np.int64 if whole else float)
    factors = cut(clean.where(F.size("vector") == width).mapInArrow(_factor(rows, sums), "part long, factor array<double>")
                  .where("size(factor) > 0"))
    while factors.count() > FACTORS:
        factors = cut(factors.groupBy(F.floor(F.col("part") / FACTORS).alias("part"))
                      .applyInArrow(_merged(width), "part long, factor array<double>"))
    factor = _triangle((np.array(r["factor"]).reshape(-1, width) for r in factors.collect()), width)
    square = np.vstack([factor, np.zeros((width - len(factor), width))])
    values, directions = right_singular(square, components)
    turned = square @ directions / np.sqrt(values)
    return Whitening(rows, sums, directions, values / rows, values / max((square ** 2).sum(), np.finfo(float).tiny),
                     float(np.abs(turned.T @ turned - np.eye(len(values))).max(initial=0.0)))


def _deviations(x: np.ndarray, rows: int, sums: np.ndarray) -> pa.Array:
    """Squared distance of each row from the mean, times the squared number of rows, exactly;
    null for vectors that don't hold whole numbers, and where 64 bits can't hold it."""
    if x.dtype != np.int64:
        return pa.nulls(len(x), pa.int64())
    if float(np.abs(x).max(initial=0)) * rows < 2**62:
        apart = x * rows - sums
        if float(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] < 2**62:
            return pa.array((apart ** 2).sum(1))
    exact = ((x.astype(object) * rows - sums.astype(object)) ** 2).sum(1)
    return pa.array([v if v < 2**63 else None for v in exact], pa.int64())


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """`vec_id`, `whitened` (one number per component) and `deviation` of every usable row.

    `deviation` is the squared distance from the mean, times the squared number of fitted rows:
    for vectors of whole numbers it is exact, for others null.  Rows that `fit_whitening` leaves
    out have no result, and without a model no row has."""
    clean = _clean(vectors)
    schema = "vec_id long, deviation long, whitened array<double>"
    if model is None:
        return clean.sparkSession.createDataFrame([], schema)
    turn = model.directions / np.sqrt(model.variances)

    def run(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in table:
            if batch.num_rows:
                x = _rows(batch.column("vector"))
                found = _centred(x, model.rows, model.sums) @ turn
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), _deviations(x, model.rows, model.sums), lists],
                                                 ["vec_id", "deviation", "whitened"])
    return clean.where(F.size("vector") == len(model.sums)).mapInArrow(run, schema)


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, with what the fit says about both.

    Adds `n` (fitted rows), `explained` (the component's share of all variance) and
    `identity_error` (see `Whitening`) to `vec_id`, `component` (from 1), `deviation` and `whitened`."""
    model = fit_whitening(vectors, components)
    shares = F.array(*[F.lit(float(x)) for x in (model.explained if model else ())]).cast("array<double>")
    return (whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.rows if model else 0).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(model.error if model else 0.0).alias("identity_error")))

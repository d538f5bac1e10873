"""Whitening of embeddings, with each distinct vector handled once.

Equal vectors are grouped and carry their number as a weight. The covariance is
a weighted product of centred vectors, summed up task by task; each distinct
vector is projected once, and the results are joined back to all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.frames import saved
from clickflow.session import ship_package

# Components that are kept, and the least share of the largest variance that a component must have to be told from rounding.
COMPONENTS = 8
LEAST_VARIANCE = 1e-12
# Vectors that hold more than one in so many rows go to all tasks, so no task gets all their copies. There are at most so many of them.
FREQUENT = 1 << 10
# Vectors multiplied at once.
ROWS = 1 << 12


def quantized(vector: Column, step: int = 1024, shift: int = 100000) -> Column:
    """``vector`` as whole numbers ``floor(step * c) + shift``; null if it is empty, null or holds null, NaN or infinity."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * step) + shift))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """The vectors of a task (column ``x``) as matrices, with their weights (``n``) and the rows they come from."""
    for whole in batches:
        for start in range(0, len(whole), ROWS):
            batch = whole.slice(start, ROWS)
            values = batch["x"].flatten().to_numpy()
            if len(values) % len(batch) or (np.diff(batch["x"].offsets.to_numpy()) != len(values) // len(batch)).any():
                raise ValueError("vectors differ in length")
            yield values.reshape(len(batch), -1), batch["n"].to_numpy(), batch


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, number = None, 0
    for x, n, _ in _matrices(batches):
        total = n @ x if total is None else total + n @ x
        number += int(n.sum())
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total), pa.array(np.full(len(total), number))], ["dimension", "total", "n"])


def _products(mean: np.ndarray):
    """Task function: the weighted product of all centred vectors, as one row for each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for x, n, _ in _matrices(batches):
            centred = x - mean
            total += centred.T @ (centred * n[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mean), dtype=np.int32)), pa.array([row.tobytes() for row in total], pa.binary())], ["dimension", "row"])

    return run


def _added(rows: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(r, np.float64) for r in rows["row"].to_pylist()], axis=0)
    return pa.table({"dimension": rows["dimension"][:1], "row": pa.array([total.tobytes()], pa.binary())})


@dataclass
class Moments:
    """Rows counted with their weights, sums per dimension, and the covariance (divisor ``n``)."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


def moments(vectors: DataFrame) -> Moments | None:
    """Moments of column ``x`` (whole numbers or doubles) with weights ``n``; None without rows. Sums of whole numbers are exact.

    The driver sees one row for each dimension.
    """
    kind = vectors.schema["x"].dataType.elementType.simpleString()
    parts = vectors.select("x", "n").mapInArrow(_sums, f"dimension int, total {kind}, n long")
    sums = parts.groupBy("dimension").agg(F.sum("total"), F.sum("n")).orderBy("dimension").collect()
    if not sums:
        return None
    n, total = sums[0][2], np.array([r[1] for r in sums])
    rows = vectors.select("x", "n").mapInArrow(_products(total / n), "dimension int, row binary")
    rows = rows.groupBy("dimension").applyInArrow(_added, "dimension int, row binary").orderBy("dimension").collect()
    return Moments(n, total, np.array([np.frombuffer(r[1], np.float64) for r in rows]) / n)


def _deviations(x: np.ndarray, of: Moments) -> pa.Array:
    """Sum of ``(n * x - sum) ** 2`` over the dimensions, exact however large."""
    largest = float(np.abs(x).max()) * of.n + float(np.abs(of.sums).max())
    if largest**2 * x.shape[1] < 2**63:
        return pa.array(((of.n * x - of.sums) ** 2).sum(axis=1)).cast(pa.decimal128(38))
    spread = of.n * x.astype(object) - of.sums.astype(object)
    return pa.array((spread**2).sum(axis=1).tolist(), pa.decimal128(38))


def _projected(of: Moments, axes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, n, batch in _matrices(batches):
            values = (x - of.sums / of.n) @ axes
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * axes.shape[1]), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], batch["n"], _deviations(x, of), lists], ["a", "b", "n", "deviation", "x"])

    return run


def whitened(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The first ``components`` whitened components of every vector, fitted to all of them.

    Vectors are quantized first (:func:`quantized`); rows whose vector is null
    or empty, or holds null, NaN or infinity, are left out. All others must have
    one length. Repeated rows are returned as often as they occur. Components
    without variance are left out, so a table of equal vectors gives no rows.

    Returns ``id``, ``component`` (from 1, by falling variance), ``n`` (vectors
    fitted), ``deviation`` (squared distance from the mean, times n squared,
    exact), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (how far the covariance of the result is from the
    identity, at most).
    """
    spark = rows.sparkSession
    ship_package(spark)
    x = quantized(rows[vector_col])
    # 128 bits of hash stand for a vector, so that vectors themselves are moved only once.
    keyed = rows.select(rows[id_col].alias("id"), x.alias("x")).where("x IS NOT NULL").select("id", "x", F.xxhash64("x").alias("a"), F.xxhash64(F.lit(1), "x").alias("b"))
    distinct = saved(keyed.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.first("x").alias("x")))
    fitted = moments(distinct)
    if fitted is None:
        variance, axes = np.empty(0), np.empty((0, 0))
    else:
        variance, axes = np.linalg.eigh(fitted.covariance)
        largest = np.argsort(-variance)[:components]
        largest = largest[variance[largest] > LEAST_VARIANCE * max(variance.max(), LEAST_VARIANCE)]
        variance, axes = variance[largest], axes[:, largest]
    schema = "id: {}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double".format(rows.schema[id_col].dataType.simpleString())
    if not len(variance):
        return spark.createDataFrame([], schema.replace("id: ", "id "))
    found = saved(distinct.select("a", "b", "n", "x").mapInArrow(_projected(fitted, axes / np.sqrt(variance)), "a long, b long, n long, deviation decimal(38,0), x array<double>"))
    error = float(np.abs(moments(found).covariance - np.eye(len(variance))).max())

    ids, found = keyed.select("id", "a", "b"), found.withColumnRenamed("n", "copies")
    frequent = F.col("copies") * FREQUENT > fitted.n
    often = F.broadcast(found.where(frequent))
    joined = ids.join(often, ["a", "b"]).unionByName(ids.join(often.select("a", "b"), ["a", "b"], "left_anti").join(found.where(~frequent), ["a", "b"]))
    shares = F.array(*[F.lit(float(v)) for v in variance / np.trace(fitted.covariance)])
    return joined.select("id", "deviation", F.posexplode("x").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )

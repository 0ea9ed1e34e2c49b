"""Whitening of fixed-point vectors: uncorrelated components of unit variance.

The fit takes each distinct vector once.  Counts and sums are exact integers, and every scatter
is summed from vectors that were centred first, so a large common offset costs no precision.
The scatter matrix, whose size depends on the number of dimensions alone, is factored on the
driver: a pivoted Cholesky factor is rotated by one-sided Jacobi steps until its columns are
orthogonal.  Their squared norms are the eigenvalues and their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from shopsight.llm.staging import Stages

#: Largest magnitude of a fixed-point entry; what lies beyond takes this value.
LARGEST = float(1 << 46)


@dataclass
class Whitening:
    """``sums`` over the ``n`` distinct vectors, components as columns by falling variance, and the variance of all dimensions."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0


def fixed_point(vectors: DataFrame, column: str, scale: float, offset: int, to: str = "point") -> DataFrame:
    """``vectors`` with ``floor(scale * entry) + offset`` of each entry in ``to``, without rows that have a null or non-finite entry or no vector."""
    entries = F.col(column).cast("array<double>")
    usable = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    scaled = lambda x: F.greatest(F.least(F.floor(F.greatest(F.least(x * F.lit(float(scale)), F.lit(LARGEST)), F.lit(-LARGEST))), F.lit(1 << 46)), F.lit(-(1 << 46)))
    return vectors.where(F.coalesce(usable, F.lit(False)) & (F.size(entries) > 0)).withColumn(to, F.transform(entries, lambda x: scaled(x) + F.lit(offset)))


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor ``L`` with ``L @ L.T == scatter`` and one column for each dimension that is not a combination of others."""
    rest, columns = scatter.copy(), []
    least = np.trace(scatter) * len(scatter) * np.finfo(float).eps
    for _ in range(len(rest)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        columns.append(rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        rest -= np.outer(columns[-1], columns[-1])
        rest[pivot], rest[:, pivot] = 0, 0
    return np.stack(columns, axis=1) if columns else np.zeros((len(scatter), 0))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated, two at a time, until all are orthogonal to working precision."""
    columns, turned = np.ascontiguousarray(factor.T), True
    while turned:
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                own, other, shared = a @ a, b @ b, a @ b
                if abs(shared) <= 1e-15 * len(factor) * np.sqrt(own * other):
                    continue
                turned = True
                ratio = (other - own) / (2 * shared)
                tangent = (1 if ratio >= 0 else -1) / (abs(ratio) + np.hypot(1, ratio))
                cosine = 1 / np.hypot(1, tangent)
                columns[i], columns[j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
    return columns.T


def _scatter(points: DataFrame, column: str, change) -> np.ndarray:
    """The sum over all rows of each vector's products with itself, after ``change``; one matrix per task, summed by Spark."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                centred = change(_matrix(batch.column(0)))
                total = total + centred.T @ centred
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["line", "products"])

    entries = points.select(column).mapInArrow(run, "line bigint, products array<double>").select("line", F.posexplode("products").alias("at", "product"))
    rows = entries.groupBy("line", "at").agg(F.sum("product").alias("product")).collect()
    size = 1 + max((r.line for r in rows), default=-1)
    out = np.zeros((size, size))
    for r in rows:
        out[r.line, r["at"]] = r["product"]
    return (out + out.T) / 2


def fit_whitening(points: DataFrame, column: str = "point", most: int = 16) -> Whitening | None:
    """Learn up to ``most`` components from the distinct vectors of ``column``; None without any.

    Vectors of another length than most (the longest of equally frequent ones) are left out.
    Directions without variance give no component.
    """
    stages = Stages(points.sparkSession, "whitening")
    distinct = stages.write(points.select(column).distinct())
    usual = distinct.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return None
    n, distinct = usual["count"], distinct.where(F.size(column) == usual.size)
    summed = distinct.select(F.posexplode(column).alias("at", "entry")).groupBy("at").agg(F.sum("entry").alias("sum")).collect()
    sums = np.zeros(len(summed), np.int64)
    for r in summed:
        sums[r["at"]] = r["sum"]
    covariance = _scatter(distinct, column, lambda x: (n * x - sums) / n) / n
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    variances = np.einsum("ij,ij->j", turned, turned)
    order = np.argsort(-variances, kind="stable")[:most]
    model = Whitening(n, sums, turned[:, order] / np.sqrt(variances[order]), variances[order], float(np.trace(covariance)))
    if len(order):
        white = _scatter(distinct, column, lambda x: project(x, model)) / n
        model.identity_error = float(np.abs(white - np.eye(len(order))).max())
    return model


def project(points: np.ndarray, model: Whitening) -> np.ndarray:
    """Whitened coordinates of vectors, one row each."""
    return ((model.n * points - model.sums) / model.n) @ model.components / np.sqrt(model.variances)


def whitened(points: DataFrame, model: Whitening | None, key: str = "vec_id", column: str = "point") -> DataFrame:
    """One row per vector and component, from 1 by falling variance.

    ``n`` is the number of distinct vectors of the fit and ``deviation`` the vector's squared
    distance from their mean times ``n`` squared, exactly (null where a long can't hold it).
    ``whitened`` is its coordinate, ``explained`` the component's share of all variance and
    ``identity_error`` how far the fit's whitened covariance is from the identity at most.
    Repeated rows each have their own rows.  Vectors of another length than the fit's have none, and
    without any variance there are no rows at all.
    """
    schema = StructType([points.schema[key], StructField("component", IntegerType()), StructField("n", LongType()), StructField("deviation", LongType()),
                         StructField("whitened", DoubleType()), StructField("explained", DoubleType()), StructField("identity_error", DoubleType())])
    if model is None:
        return points.sparkSession.createDataFrame([], schema)
    k = len(model.variances)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            apart = model.n * x - model.sums
            too_large = np.einsum("ij,ij->i", apart.astype(float), apart.astype(float)) > 9.2e18
            deviation = pa.array(np.einsum("ij,ij->i", apart, apart), mask=too_large)
            rows, size = pa.array(np.repeat(np.arange(len(x)), k)), len(x) * k
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(size, model.n)), deviation.take(rows),
                 pa.array(project(x, model).ravel()), pa.array(np.tile(model.variances / model.total, len(x)) if k else np.zeros(0)), pa.array(np.full(size, model.identity_error))],
                schema.names)

    return points.where(F.size(column) == len(model.sums)).select(key, column).mapInArrow(run, schema)

"""Whitening of embeddings: uncorrelated components of variance 1.

Spark sums the covariance; its eigenvectors are first computed in 32-bit numbers and
then corrected in 64-bit numbers by a few matrix products (the iteration of Ogita and
Aishima). Directions whose eigenvalues lie too close together for the correction are
told apart by solving the small problem that they span.

Vectors are taken as whole numbers (``fixed_point``): their sums are exact, so a mean far
from zero costs no digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components with less than this share of the largest variance are rounding errors.
LEAST_SHARE = 1e-10
WHITENED = "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"


def fixed_point(vector: Column, scale: float, offset: int = 0) -> Column:
    """Each entry as the whole number ``floor(entry * scale) + offset``; null if it is not finite or beyond 2^53."""

    def code(entry: Column) -> Column:
        scaled = entry.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**53, F.floor(scaled) + offset)

    return F.transform(vector, code)


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors (columns) of a symmetric matrix."""
    size = np.abs(matrix).max(initial=0.0)
    if size == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    matrix = matrix / size
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.float64)
    values = np.zeros(len(matrix))
    for _ in range(rounds):
        lack = np.eye(len(matrix)) - vectors.T @ vectors
        seen = vectors.T @ matrix @ vectors
        seen = (seen + seen.T) / 2
        values = np.diag(seen) / (1 - np.diag(lack))
        order = np.argsort(-values, kind="stable")
        vectors, values, lack, seen = vectors[:, order], values[order], lack[np.ix_(order, order)], seen[np.ix_(order, order)]
        unsure = 2 * (np.linalg.norm(seen - np.diag(values)) + np.linalg.norm(matrix, 2) * np.linalg.norm(lack))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > unsure
        step = np.where(apart, (seen + values * lack) / np.where(apart, gap, 1), lack / 2)
        vectors = vectors + vectors @ step
        starts = np.flatnonzero(np.concatenate(([True], values[:-1] - values[1:] > unsure)))
        for first, end in zip(starts, [*starts[1:], len(values)]):
            if end - first > 1:
                vectors[:, first:end] = _told_apart(matrix, vectors[:, first:end], values[first:end].mean())
        if np.abs(step).max() < 1e-15 * len(matrix):
            break
    return values * size, vectors


def _told_apart(matrix: np.ndarray, close: np.ndarray, centre: float) -> np.ndarray:
    """Turn directions with close eigenvalues, so that they are eigenvectors inside the space that they span."""
    inside = close.T @ (matrix @ close - centre * close)
    return close @ np.linalg.eigh((inside + inside.T) / 2)[1][:, ::-1]


def _gaps(codes: pa.ListArray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sum`` of every entry, exact: Python's whole numbers where 64 bits may not do."""
    x = codes.flatten().to_numpy().reshape(len(codes), len(sums))
    largest = max(int(x.max(initial=0)), -int(x.min(initial=0)), 1)
    if 2 * n * largest >= 2**63:
        x = x.astype(object)
    return x * n - np.array(sums, dtype=x.dtype)


def _squares(gaps: np.ndarray) -> pa.Array:
    """Exact sum of squares per row; null if it has more than 38 digits."""
    largest = int(np.abs(gaps).max(initial=0))
    if largest**2 * gaps.shape[1] < 2**63:
        return pa.array((gaps * gaps).sum(axis=1)).cast(pa.decimal128(38, 0))
    wide = gaps.astype(object)
    totals = (int(total) for total in (wide * wide).sum(axis=1))
    return pa.array([Decimal(total) if total < 10**38 else None for total in totals], pa.decimal128(38, 0))


def _covariance(rows: DataFrame, n: int, sums: list[int], turn: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the centred vectors, or of their projections on the columns of ``turn``."""

    def task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            centred = _gaps(batch.column("codes"), n, sums).astype(np.float64) / n
            centred = centred if turn is None else centred @ turn
            total = total + centred.T @ centred
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], ["i", "products"])

    width = len(sums) if turn is None else turn.shape[1]
    parts = rows.select("codes").mapInArrow(task_sums, "i long, products array<double>")
    found = parts.select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(F.sum("product")).collect()
    matrix = np.zeros((width, width))
    for i, j, total in found:
        matrix[i, j] = total / n
    return matrix


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitened components of each vector.

    ``vectors`` has ``vec_id`` and ``codes`` (whole numbers); other columns are ignored.
    Returns per vector ``n`` (how many vectors there are), ``deviation`` (the exact sum over
    dimensions of ``(n * x - sum of x) ^ 2``), ``whitened`` (up to ``components`` values, by
    falling variance), ``explained`` (each one's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened values is from the
    identity).

    - Vectors that are null, empty or hold a null are dropped; so are those whose length
      is not the most common one (of equally common ones, the longest).
    - Repeated rows and ids count as often as they stand there.
    - Directions in which the vectors do not vary have no component; if there are none
      that vary, ``whitened`` is empty. No vectors: no rows.

    The driver holds the covariance, a matrix of the vectors' length, and no vector.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("codes").cast("array<long>"))
    rows = rows.where((F.size("codes") > 0) & ~F.exists("codes", lambda x: x.isNull()))
    length = F.size("codes")
    common = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    rows, n = rows.where(length == common[0]), common[1]
    by_place = rows.select(F.posexplode("codes").alias("place", "x")).groupBy("place").agg(F.sum(F.col("x").cast("decimal(28,0)")))
    sums = [int(total) for _, total in sorted(by_place.collect())]

    covariance = _covariance(rows, n, sums)
    values, turn = refined_eigenvectors(covariance)
    kept = int((values[:components] > LEAST_SHARE * values[0]).sum())
    turn = turn[:, :kept] / np.sqrt(values[:kept])
    explained = values[:kept] / max(np.trace(covariance), np.finfo(float).tiny)
    error = float(np.abs(_covariance(rows, n, sums, turn) - np.eye(kept)).max(initial=0.0))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gaps = _gaps(batch.column("codes"), n, sums)
            columns = {
                "vec_id": batch.column("vec_id"),
                "deviation": _squares(gaps),
                "whitened": pa.array(list(gaps.astype(np.float64) / n @ turn), pa.list_(pa.float64())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    found = rows.mapInArrow(projected, "vec_id long, deviation decimal(38,0), whitened array<double>")
    shares = F.array(*(F.lit(float(share)) for share in explained)).cast("array<double>")
    return found.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).alias("identity_error"))


def component_rows(whitened: DataFrame) -> DataFrame:
    """One row per vector and component, numbered from 1."""
    place = F.col("place")
    each = whitened.select("*", F.posexplode("whitened").alias("place", "value"))
    return each.select(
        "vec_id", (place + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"), F.get("explained", place).alias("explained"), "identity_error",
    )

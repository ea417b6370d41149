"""Whitening of embeddings: uncorrelated components of equal spread.

Copies of a vector are grouped first, so that a vector that fills a third of the
table is read, fitted and whitened once. The covariance is summed over centred
vectors, each weighted by one or by its number of copies.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.vectors import whole_vectors
from emberline.operators.scratch import saved
from emberline.operators.skew import join_hot


def _keyed(batches):
    for batch in batches:
        rows, x = whole_vectors(batch.column(1))
        kept = [x[k, : np.max(np.flatnonzero(x[k]), initial=-1) + 1].astype("<i4").tobytes() for k in range(len(rows))]
        keys = [hashlib.blake2b(one, digest_size=16).digest() for one in kept]
        ids = batch.column(0).take(pa.array(rows))
        yield pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.binary()), pa.array(kept, pa.binary())], ["id", "key", "x"])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for k, value in enumerate(column):
        one = np.frombuffer(value.as_buffer(), "<i4")
        out[k, : len(one)] = one
    return out


def _sums(width: int):
    """Per task: the weighted sum of each component."""

    def run(batches):
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += batch.column(1).to_numpy() @ _matrix(batch.column(0), width).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["place", "total"])

    return run


def _products(mean: np.ndarray):
    """Per task: the weighted products of all pairs of centred components."""
    places = np.triu_indices(len(mean))

    def run(batches):
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch.column(0), len(mean)) - mean
            total += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([*map(pa.array, places), pa.array(total[places])], ["i", "j", "total"])

    return run


def _whitened(sums: np.ndarray, n: int, axes: np.ndarray):
    def run(batches):
        for batch in batches:
            x = _matrix(batch.column(2), len(sums))
            whole = x.astype(np.int64)
            values = (x - sums / n) @ axes
            columns = [pa.array((whole * whole).sum(axis=1)), pa.array(whole @ sums), pa.array(values.tolist(), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["key", "weight", "squares", "along", "values"])

    return run


def whiten_vectors(
    vectors: DataFrame, components: int = 4, weighted: bool = False, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per usable vector and component: ``id_col, component, n, deviation, whitened, explained, identity_error``.

    Vectors x of ``floor(256 * entry)`` are fitted once each, or with ``weighted`` as
    often as they occur; ``n`` is their total weight and S their sum. ``whitened`` is
    x - S/n along the component's axis, over its standard deviation. Components are
    numbered from 1 by falling variance; ones without variance have no rows, so a
    table of equal vectors gives an empty result. ``explained`` is the component's part of all variance,
    ``identity_error`` the largest difference between the covariance of the result
    and the identity matrix, and ``deviation`` the exact squared length of n*x - S, a
    decimal of 38 digits. Vectors that
    :func:`~emberline.llm.vectors.whole_vectors` cannot use are left out. Repeated
    rows each get their rows. Other columns are not looked at.
    """
    kind = dict(vectors.dtypes)[id_col]
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).mapInArrow(_keyed, f"id {kind}, key binary, x binary")
    distinct = saved(rows.groupBy("key", "x").agg(F.count(F.lit(1)).alias("copies")))
    fit = distinct.withColumn("weight", F.col("copies") if weighted else F.lit(1).cast("long"))
    n, width = fit.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.coalesce(F.max(F.length("x")), F.lit(0)) / 4).first()
    n, width = int(n), int(width)
    sums, square = np.zeros(width, np.int64), np.zeros((width, width))
    if n:
        found = fit.select("x", "weight").mapInArrow(_sums(width), "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        sums[found["place"].to_numpy()] = found["total"].to_numpy()
        found = (
            fit.select("x", "weight").mapInArrow(_products(sums / n), "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()
        )
        square[found["i"].to_numpy(), found["j"].to_numpy()] = found["total"].to_numpy() / n
        square = np.triu(square) + np.triu(square, 1).T
    size, axes = np.linalg.eigh(square)
    size, axes = size[::-1][:components], axes[:, ::-1][:, :components]
    real = size > 1e-12 * max(1e-300, float(np.trace(square)))
    size, axes = size[real], axes[:, real]
    white = saved(
        fit.select("key", "weight", "x").mapInArrow(
            _whitened(sums, max(1, n), axes / np.sqrt(size)), "key binary, weight long, squares long, along long, values array<double>"
        )
    )
    value = lambda k: F.col("values")[k]
    pairs = [(i, j) for i in range(len(size)) for j in range(i, len(size))]
    weight = F.col("weight") / F.lit(float(max(1, n)))
    measured = white.agg(
        *(F.sum(weight * value(i)).alias(f"m{i}") for i in range(len(size))),
        *(F.sum(weight * value(i) * value(j)).alias(f"p{i}_{j}") for i, j in pairs),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    error = max((abs(measured[f"p{i}_{j}"] - measured[f"m{i}"] * measured[f"m{j}"] - (i == j)) for i, j in pairs), default=0.0)
    whole = lambda number: F.lit(str(number)).cast("decimal(38,0)")
    deviation = whole(n * n) * F.col("squares") - whole(2 * n) * F.col("along") + whole(sum(int(s) ** 2 for s in sums))
    white = white.select("key", deviation.cast("decimal(38,0)").alias("deviation"), "values")
    explained = F.array(*(F.lit(float(part)) for part in size / np.trace(square))) if len(size) else F.array().cast("array<double>")
    return (
        join_hot(rows.select("id", "key"), white, distinct.select("key", "copies"), "key")
        .select(F.col("id").alias(id_col), "deviation", F.posexplode("values").alias("at", "whitened"))
        .select(
            id_col,
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            explained[F.col("at")].alias("explained"),
            F.lit(float(error)).alias("identity_error"),
        )
    )

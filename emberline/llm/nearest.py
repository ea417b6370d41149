"""Exact search for the vectors with the largest inner products, by coarse statistics first.

A vector is cut into segments, and each segment is described by its mean and
its deviation. These bound the distance of two vectors from below, and so their
inner product from above:

    a . b  <=  sum over segments of  length * (mean_a * mean_b + deviation_a * deviation_b)

Long segments rule out much for little work, short ones rule out most of the
rest, and only what is left is multiplied out.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.vectors import of_width, whole_vectors
from emberline.operators.iteration import checkpoint_root
from emberline.operators.scratch import saved

_ASKED = 256  # query vectors that are compared with one batch at a time
_REFERENCES = 1024  # vectors of a block that give its first thresholds
_PAIRS = 1 << 16  # surviving pairs multiplied out at once


def segment_statistics(x: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of all segments, scaled so that the product of two rows bounds that of the vectors."""
    parts = of_width(x, -(-x.shape[1] // length) * length).reshape(len(x), -1, length)
    return np.hstack([parts.mean(axis=2), parts.std(axis=2)]) * math.sqrt(length)


def _best(asked: np.ndarray, score: np.ndarray, found: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` best rows of every asked vector, best first; ties go to the smaller id."""
    order = np.lexsort((found, -score, asked))
    asked, score, found = asked[order], score[order], found[order]
    rank = np.arange(len(asked)) - np.searchsorted(asked, asked)
    keep = rank < count
    return asked[keep], score[keep], found[keep]


def first_thresholds(asked: np.ndarray, k: int) -> np.ndarray:
    """For each distinct vector a score that its ``k`` best partners reach, from a few vectors of the block."""
    known = asked[:_REFERENCES]
    if len(known) <= k:
        return np.full(len(asked), -np.inf)
    score = asked @ known.T
    score[np.arange(len(known)), np.arange(len(known))] = -np.inf
    return np.partition(score, len(known) - k, axis=1)[:, len(known) - k]


def _nearest(asked: np.ndarray, k: int, segments: tuple[int, ...]):
    """A task: the best ``k + 1`` of its rows for every asked vector, among them perhaps the asking row itself."""
    thresholds = first_thresholds(asked, k)
    length = np.sqrt((asked * asked).sum(axis=1).max(initial=0))

    def run(batches):
        limit = thresholds.copy()
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        described: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            rows, x = whole_vectors(batch.column(1))
            if not len(rows):
                continue
            ids = batch.column(0).to_numpy(zero_copy_only=False)[rows]
            # Copies of a vector are compared once, and only their smallest ids can be among the best.
            x, copy_of = np.unique(x, axis=0, return_inverse=True)
            copy_of, _, ids = _best(copy_of.ravel(), np.zeros(len(ids), np.int64), ids, k + 1)
            first, copies = np.searchsorted(copy_of, np.arange(len(x))), np.bincount(copy_of, minlength=len(x))
            width = max(x.shape[1], asked.shape[1])
            x, queries = of_width(x, width), of_width(asked, width)
            if width not in described:
                described[width] = [segment_statistics(queries, s) for s in segments]
            coarse = [segment_statistics(x, s) for s in segments]
            reach = length * np.sqrt((x * x).sum(axis=1).max())
            slack = 1e-6 + 1e-9 * reach
            exact = np.float64 if reach < 1 << 53 else np.int64
            queries, x = queries.astype(exact), x.astype(exact)
            for start in range(0, len(queries), _ASKED):
                part = slice(start, start + _ASKED)
                left, maybe = np.arange(len(x)), None
                for of_queries, of_rows in zip(described[width], coarse):
                    near = of_queries[part] @ of_rows[left].T >= limit[part, None] - slack
                    maybe = near if maybe is None else maybe & near
                    some = maybe.any(axis=0)
                    left, maybe = left[some], maybe[:, some]
                q, at = np.nonzero(maybe)
                q, row = q + start, left[at]
                score = np.concatenate(
                    [np.zeros(0, np.int64)]
                    + [
                        np.einsum("ij,ij->i", queries[q[s : s + _PAIRS]], x[row[s : s + _PAIRS]]).astype(np.int64)
                        for s in range(0, len(q), _PAIRS)
                    ]
                )
                good = score >= limit[q]
                q, row, score = q[good], row[good], score[good]
                spread = copies[row]
                member = np.arange(spread.sum()) - np.repeat(np.cumsum(spread) - spread, spread) + np.repeat(first[row], spread)
                new = (np.repeat(q, spread), np.repeat(score, spread), ids[member])
                best = _best(*(np.concatenate(pair) for pair in zip(best, new)), k + 1)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(asked)) > k)
                limit[full] = np.maximum(limit[full], best[1][np.searchsorted(best[0], full, "right") - 1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["asked", "score", "found"])

    return run


def nearest_vectors(
    vectors: DataFrame,
    asked: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    segments: tuple[int, ...] = (8, 2),
    block: int = 16_384,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the largest inner product with each row of ``asked``.

    Components count as ``floor(256 * component)``, so scores are whole numbers.
    Ranks start at 1; ties go to the smaller id; fewer rows are returned where
    there are fewer. A row is never its own partner. Ids are whole numbers, and an
    id stands for one vector: repeated rows count once. Rows with a null id and
    vectors that :func:`~emberline.llm.vectors.whole_vectors` cannot use take no part.

    Asked rows are taken in blocks of about ``block``, each sent to every task of one
    pass over ``vectors``; results of finished blocks are on shared storage.
    """
    spark = vectors.sparkSession
    side = lambda rows: rows.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    vectors, asked = side(vectors), side(asked)
    blocks = max(1, math.ceil(asked.count() / block))
    if blocks > 1:
        asked = saved(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).repartition("block").sortWithinPartitions("block"))
    folder, paths = f"{checkpoint_root(spark).rstrip('/')}/corpus/{uuid.uuid4().hex}", []
    for number in range(blocks):
        part = (asked.where(F.col("block") == number) if blocks > 1 else asked).select("id", "vector").toArrow().combine_chunks()
        column = part["vector"].chunk(0) if part.num_rows else pa.array([], part.schema.field("vector").type)
        rows, x = whole_vectors(column)
        x, same = np.unique(x, axis=0, return_inverse=True) if len(rows) else (x, rows)
        askers = pa.table({"asked": pa.array(same.ravel(), pa.int64()), "query_id": part["id"].take(pa.array(rows))})
        found = vectors.mapInArrow(_nearest(x, k, segments), "asked long, score long, found long").distinct()
        place = Window.partitionBy("asked").orderBy(F.desc("score"), "found")
        found = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k + 1)
        own = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
        paths.append(f"{folder}/{number}")
        (
            found.join(spark.createDataFrame(askers).distinct(), "asked")
            .where("found <> query_id")
            .withColumn("rank", F.row_number().over(own))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found").alias("vec_id"), "score")
            .write.parquet(paths[-1])
        )
    return spark.read.parquet(*paths)

"""Distributed positions and sliding windows over ordered series.

Spark evaluates an ordered window per partition key, so a window over one
series (or over one hot key holding a large share of the rows) would run in a
single task. The helpers here avoid that:

* :func:`dense_index` gives every row its 1-based position in the series order.
  Rows are range-partitioned on the key and order columns, numbered within
  each partition, and a prefix sum over the small table of per-partition
  counts turns local numbers into global positions.
* :func:`ordered_neighbours` attaches the next ``size - 1`` points to each point.
  Positions are cut into fixed-size blocks and each block borrows the first
  ``size - 1`` rows of the block after it, so every block is windowed
  independently and blocks are equal in size however skewed the keys are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 2_000_000


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def partition_count(df: DataFrame, total: int, rows_per_partition: int) -> int:
    """Range partitions for ``total`` rows: at least the session's shuffle partitions."""
    base = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, base, math.ceil(total / max(1, rows_per_partition)))


def with_ranges(df: DataFrame, column: str, rows_per_partition: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``df`` with ``range``, the number of the range that a numeric column falls in; ranges hold about equally many rows."""
    count = partition_count(df, df.count(), rows_per_partition)
    edges = df.approxQuantile(column, [k / count for k in range(1, count)], 0.1 / count)
    splits = [-math.inf, *sorted(set(edges)), math.inf]
    if len(splits) < 3:
        return df.withColumn("range", F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=column, outputCol="range", handleInvalid="keep").transform(df)


def dense_index(
    df: DataFrame,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    pos_col: str = "pos",
    total: int | None = None,
) -> DataFrame:
    """Add ``pos``, the 1-based position of each row within its key in ``order``.

    Rows are range-partitioned on ``keys`` then ``order`` (Spark samples the
    split points, so a hot key is spread over several partitions by its order
    columns), sorted within each partition and numbered there. A reliable
    checkpoint fixes that numbering, so retried tasks see the same partitions.
    A prefix sum over the small table of per-(partition, key) counts then turns
    local numbers into positions. Ties in the full order get distinct
    positions in an arbitrary order, which is only safe when tied rows are
    identical.
    """
    keys = list(keys)
    total = df.count() if total is None else total
    parts = partition_count(df, total, rows_per_bucket)
    sort_cols = [F.col(k).asc() for k in keys] + [_as_column(c) for c in order]
    staged = (
        df.repartitionByRange(parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_p", F.spark_partition_id())
        .withColumn("_m", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = staged.groupBy("_p", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0"))
    before = Window.partitionBy(*keys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_p", "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = staged.join(offsets, ["_p", *keys])
    pos = F.col("_off") + (F.col("_m") - F.col("_m0")) + F.lit(1)
    return joined.withColumn(pos_col, pos.cast("long")).drop("_p", "_m", "_m0", "_off")


def ordered_neighbours(
    indexed: DataFrame,
    size: int,
    fields: Sequence[str],
    keys: Sequence[str] = (),
    pos_col: str = "pos",
    block_rows: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Attach the next ``size - 1`` rows' ``fields`` to every row of an indexed series.

    For ``j`` in ``1..size-1`` and each field ``f`` a column ``f_next{j}`` holds
    the value at position ``pos + j`` (null past the end of the series) and
    ``_has_next{j}`` says whether that position exists.
    """
    keys = list(keys)
    lookahead = size - 1
    if lookahead < 1:
        return indexed
    block = F.floor((F.col(pos_col) - 1) / F.lit(block_rows)).cast("long")
    owned = indexed.withColumn("_block", block).withColumn("_own", F.lit(True))
    # The first `lookahead` rows of each block also go to the block before it.
    within = (F.col(pos_col) - 1) % F.lit(block_rows)
    halo = (
        owned.where((within < F.lit(lookahead)) & (F.col("_block") > 0))
        .withColumn("_block", F.col("_block") - 1)
        .withColumn("_own", F.lit(False))
    )
    w = Window.partitionBy(*keys, "_block").orderBy(pos_col)
    cols = []
    for j in range(1, lookahead + 1):
        nxt = F.lead(F.col(pos_col), j).over(w)
        cols.append((nxt == F.col(pos_col) + F.lit(j)).alias(f"_has_next{j}"))
        for f in fields:
            cols.append(F.lead(F.col(f), j).over(w).alias(f"{f}_next{j}"))
    both = owned.unionByName(halo)
    out = both.select("*", *cols).where(F.col("_own")).drop("_own", "_block")
    for j in range(1, lookahead + 1):
        out = out.withColumn(f"_has_next{j}", F.coalesce(F.col(f"_has_next{j}"), F.lit(False)))
    return out


def following_rows(
    df: DataFrame,
    order: Sequence[str],
    fields: Sequence[str],
    keys: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``df`` with ``pos`` and the ``fields`` of the next row of the same key, as ``<field>_next1``.

    Blocks are as large as one range partition, so a hot key is cut into about
    as many blocks as there are partitions.
    """
    total = df.count()
    indexed = dense_index(df, order=order, keys=keys, rows_per_bucket=rows_per_bucket, total=total)
    block = max(2, math.ceil(total / partition_count(df, total, rows_per_bucket)))
    return ordered_neighbours(indexed, 2, fields, keys=keys, block_rows=block)

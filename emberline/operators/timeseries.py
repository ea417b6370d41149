"""Sliding windows, plateaus and finite-difference slopes over ordered series.

A series is every row of one key (or of the whole table when ``keys`` is
empty), ordered by ``t`` then the tie-break columns then ``v`` (nulls first,
NaN last). Identical rows are separate points. Positions come from
:func:`emberline.operators.ordering.dense_index` and neighbours from
:func:`emberline.operators.ordering.ordered_neighbours`, so neither a hot
series nor the single global series is ever held by one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.ordering import (
    DEFAULT_ROWS_PER_BUCKET,
    dense_index,
    following_rows,
    ordered_neighbours,
    partition_count,
    with_ranges,
)
from emberline.operators.scratch import saved, scratch


def series_positions(
    df: DataFrame,
    keys: Sequence[str] = (),
    t: str = "t",
    v: str = "v",
    tiebreak: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    total: int | None = None,
) -> DataFrame:
    """``keys``, ``pos``, ``t`` and ``v`` with ``pos`` the 1-based series position."""
    order = [F.col(t).asc(), *[F.col(c).asc() for c in tiebreak], F.col(v).asc_nulls_first()]
    slim = df.select(*keys, t, *[c for c in tiebreak if c not in keys], v)
    return dense_index(slim, order=order, keys=keys, rows_per_bucket=rows_per_bucket, total=total).select(
        *keys, "pos", t, v
    )


def _neighbours(df, size, keys, t, v, tiebreak, rows_per_bucket):
    total = df.count()
    indexed = series_positions(df, keys, t, v, tiebreak, rows_per_bucket, total=total)
    # Blocks as large as one range partition: a hot key or the single global
    # series is cut into about as many blocks as there are partitions.
    block = max(size, math.ceil(total / partition_count(df, total, rows_per_bucket)))
    return ordered_neighbours(indexed, size, [t, v], keys=keys, block_rows=block)


def sliding_windows(
    df: DataFrame,
    size: int,
    keys: Sequence[str] = (),
    t: str = "t",
    v: str = "v",
    tiebreak: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Every run of ``size`` consecutive points, step one, full windows only.

    Returns ``keys, start_pos, start_t, points`` where ``points`` is the
    window's ``(t, v)`` pairs in series order.
    """
    nb = _neighbours(df, size, keys, t, v, tiebreak, rows_per_bucket)
    full = F.col(f"_has_next{size - 1}") if size > 1 else F.lit(True)
    pairs = [F.struct(F.col(t).alias("t"), F.col(v).alias("v"))]
    for j in range(1, size):
        pairs.append(F.struct(F.col(f"{t}_next{j}").alias("t"), F.col(f"{v}_next{j}").alias("v")))
    return nb.where(full).select(
        *keys,
        F.col("pos").alias("start_pos"),
        F.col(t).alias("start_t"),
        F.array(*pairs).alias("points"),
    )


def _plateau_condition(v: str, size: int) -> F.Column:
    values = [F.col(v)] + [F.col(f"{v}_next{j}") for j in range(1, size)]
    cond = F.col(f"_has_next{size - 1}") if size > 1 else F.lit(True)
    for x in values:
        cond = cond & x.isNotNull() & ~F.isnan(x)
    for x in values[1:]:
        cond = cond & (x == values[0])
    return F.coalesce(cond, F.lit(False))


def plateau_windows(
    df: DataFrame,
    size: int = 3,
    keys: Sequence[str] = (),
    t: str = "t",
    v: str = "v",
    tiebreak: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Windows of ``size`` consecutive points whose values are all equal.

    A null or NaN value breaks a plateau; time gaps are ignored, so a run of
    ``m`` equal values gives ``m - size + 1`` overlapping windows.
    """
    nb = _neighbours(df, size, keys, t, v, tiebreak, rows_per_bucket)
    pairs = [F.struct(F.col(t).alias("t"), F.col(v).alias("v"))]
    for j in range(1, size):
        pairs.append(F.struct(F.col(f"{t}_next{j}").alias("t"), F.col(f"{v}_next{j}").alias("v")))
    return nb.where(_plateau_condition(v, size)).select(
        *keys,
        F.col("pos").alias("start_pos"),
        F.col(t).alias("start_t"),
        F.array(*pairs).alias("points"),
    )


def plateau_starts(
    df: DataFrame,
    size: int = 3,
    keys: Sequence[str] = (),
    t: str = "t",
    v: str = "v",
    tiebreak: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Position and time of the first point of every plateau."""
    nb = _neighbours(df, size, keys, t, v, tiebreak, rows_per_bucket)
    return nb.where(_plateau_condition(v, size)).select(
        *keys, F.col("pos").alias("start_pos"), F.col(t).alias("start_t")
    )


def finite_difference(
    df: DataFrame,
    keys: Sequence[str] = (),
    t: str = "t",
    v: str = "v",
    tiebreak: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Slope ``Δv/Δt`` between each point and the one before it.

    The row is labelled with the later point's ``pos`` and ``t``. The slope is
    null when the two times are equal or either value is null, and NaN when a
    value is NaN.
    """
    nb = _neighbours(df, 2, keys, t, v, tiebreak, rows_per_bucket)
    dt = F.col(f"{t}_next1") - F.col(t)
    dv = F.col(f"{v}_next1") - F.col(v)
    slope = F.when(dt != F.lit(0.0), dv / dt)
    return nb.where(F.col("_has_next1")).select(
        *keys,
        (F.col("pos") + 1).alias("pos"),
        F.col(f"{t}_next1").alias("t"),
        slope.alias("slope"),
    )


def held_means(
    df: DataFrame,
    key: str = "sensor_id",
    t: str = "t",
    v: str = "v",
    arrived: str = "arrived",
    seconds: int = 3600,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``key, hour, mean``: the mean of each clock hour (or other span of ``seconds``), weighted by time.

    A value holds until the next reading of its key. Null and NaN values are
    ignored; of several readings at one time the last to arrive counts, then
    the largest. Spans without a reading have rows too; keys with fewer than
    two distinct times have none.
    """
    points = (
        df.where(F.col(v).isNotNull() & ~F.isnan(v))
        .groupBy(key, t)
        .agg(F.max(F.struct(arrived, v))[v].alias(v))
        .checkpoint()
    )
    start, end = F.col(t), F.col(f"{t}_next1")
    held = following_rows(points, order=[t], fields=[t], keys=[key], rows_per_bucket=rows_per_bucket).where("_has_next1")
    spans = held.withColumn("span", F.explode(F.sequence(F.floor(start / seconds), F.floor(end / seconds))))
    shared = F.least(end, (F.col("span") + 1) * seconds) - F.greatest(start, F.col("span") * seconds)
    return (
        spans.withColumn("shared", shared)
        .where("shared > 0")
        .groupBy(key, "span")
        .agg((F.sum(F.col(v) * F.col("shared")) / F.sum("shared")).alias("mean"))
        .select(key, F.timestamp_seconds(F.col("span") * seconds).alias("hour"), "mean")
    )


def settled_points(df: DataFrame, key: str = "sensor_id", t: str = "t", v: str = "v", arrived: str = "arrived") -> DataFrame:
    """``key, t, v`` with one finite value for each time of a key: the last to arrive, then the largest."""
    finite = F.col(v).isNotNull() & (F.abs(F.col(v)) < F.lit(float("inf")))
    return df.where(finite).groupBy(key, t).agg(F.max(F.struct(arrived, v))[v].alias(v))


def _faded(fade: float):
    """A task: the smoothed course of each stretch of its rows, as if the key started there, and when that was."""

    def run(batches):
        last_key, since, before, value = None, 0.0, 0.0, 0.0
        for batch in batches:
            keys, (t, v) = batch.column(1), (batch.column(k).to_numpy() for k in (2, 3))
            codes = keys.dictionary_encode().indices.to_numpy()
            opens = np.flatnonzero(np.diff(codes, prepend=-1))
            if len(keys) and keys[0].as_py() == last_key:
                opens = opens[1:]
            with np.errstate(over="ignore"):
                weight = np.exp(np.diff(t, prepend=before) / -fade)
            weight[opens] = 0.0
            course = np.array(list(accumulate(zip(weight, v), lambda y, step: step[0] * y + (1 - step[0]) * step[1], initial=value))[1:])
            starts = np.concatenate([[since], t[opens]])[np.searchsorted(opens, np.arange(len(t)), "right")]
            if len(t):
                last_key, since, before, value = keys[-1].as_py(), starts[-1], t[-1], course[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(starts), pa.array(course)], ["part", "key", "t", "v", "since", "course"])

    return run


def smoothed(
    df: DataFrame,
    key: str = "sensor_id",
    t: str = "t",
    v: str = "v",
    arrived: str = "arrived",
    fade: float = 3600.0,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``key, t, v, smoothed``: a steady course of each key, in which old values fade with time.

    The first smoothed value is the first value. Each later one keeps the share
    ``exp(-gap / fade)`` of the smoothed value before it and takes the rest from its
    own value. Values that are null or not finite are ignored; of several at one
    time the last to arrive counts, then the largest.

    Rows are dealt in ranges of key and time, and each range is smoothed by itself.
    A wrong start fades like any value, so a key that runs over several ranges only
    needs a correction of each start, found by going through the ends of the ranges.
    """
    kind = dict(df.dtypes)[key]
    with scratch(df.sparkSession) as keep:
        points = keep(settled_points(df, key, t, v, arrived).select(F.col(key).alias("key"), F.col(t).cast("double").alias("t"), F.col(v).cast("double").alias("v")))
        parts = partition_count(points, points.count(), rows_per_bucket)
        dealt = points.repartitionByRange(parts, "key", "t").sortWithinPartitions("key", "t").select(F.spark_partition_id().cast("long").alias("part"), "*")
        runs = keep(dealt.mapInArrow(_faded(fade), f"part long, key {kind}, t double, v double, since double, course double"))
        ends = runs.groupBy("key", "part").agg(F.min(F.struct("t", "v")).alias("first"), F.max(F.struct("t", "course")).alias("last"))
        ranges = Window.partitionBy("key")
        # A range shares at most its first and its last key with others.
        spread = keep(ends.withColumn("ranges", F.count(F.lit(1)).over(ranges)).where("ranges > 1"))
        shifts, before = [], None
        for row in spread.orderBy("key", "part").collect():
            shift, (first_t, first_v), (last_t, course) = 0.0, row["first"], row["last"]
            if before and before[0] == row["key"]:
                shift = math.exp((before[1] - first_t) / fade) * (before[2] - first_v)
                shifts.append((row["part"], row["key"], shift))
            before = (row["key"], last_t, course + math.exp((first_t - last_t) / fade) * shift)
        table = df.sparkSession.createDataFrame(shifts, f"part long, key {kind}, shift double")
        fading = F.exp((F.col("since") - F.col("t")) / fade) * F.col("shift")
        found = runs.join(F.broadcast(table), ["part", "key"], "left")
        return saved(found.select(F.col("key").alias(key), F.col("t").alias(t), F.col("v").alias(v), (F.col("course") + F.coalesce(fading, F.lit(0.0))).alias("smoothed")))


def beside(rows: DataFrame, series: DataFrame, t: str = "t", v: str = "v", prefix: str = "other") -> DataFrame:
    """``rows`` with ``<prefix>_t`` and ``<prefix>_v``, the latest point of ``series`` at or before each row's time.

    Both are null where the series starts later. ``series`` has at most one row for
    each time. Rows and series are cut into the same ranges of time; a range
    without an earlier point takes the last one of the ranges before it.
    """
    point = F.struct(F.col(t).alias("t"), F.col(v).alias("v"))
    kind = f"struct<t: {dict(series.dtypes)[t]}, v: {dict(series.dtypes)[v]}>"
    asked = rows.select(F.struct("*").alias("row"), F.col(t).alias("at"), F.lit(None).cast(kind).alias("point"))
    given = series.select(F.lit(None).cast(asked.schema["row"].dataType).alias("row"), F.col(t).alias("at"), point.cast(kind).alias("point"))
    both = with_ranges(asked.unionByName(given), "at")
    # Of one time, the point comes before the rows.
    order = Window.partitionBy("range").orderBy("at", F.col("point").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("range").agg(F.max("point").alias("end")).select("range", F.max("end").over(earlier).alias("carried"))
    found = both.withColumn("last", F.last("point", ignorenulls=True).over(order)).where("row is not null").join(F.broadcast(carried), "range")
    last = F.coalesce("last", "carried")
    return found.select("row.*", last["t"].alias(f"{prefix}_t"), last["v"].alias(f"{prefix}_v"))

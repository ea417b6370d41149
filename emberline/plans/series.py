"""Time-series jobs bound to the ``readings`` table.

Per-sensor series are ordered by ``t``, then ``arrived``, then ``v``; the
single global series by ``t``, then ``sensor_id``, ``arrived`` and ``v``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import timeseries as ts
from emberline.operators.scratch import saved
from emberline.plans.tables import table

KEYED = {"keys": ["sensor_id"], "tiebreak": ["arrived"]}
BOILER = "plant-1/boiler-03/temp"
GLOBAL = {"keys": [], "tiebreak": ["sensor_id", "arrived"]}


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "readings").select("sensor_id", "t", "v", "arrived")


def plateaus(spark: SparkSession, folder: str) -> DataFrame:
    return ts.plateau_windows(_readings(spark, folder), 3, **KEYED).orderBy("sensor_id", "start_t", "start_pos")


def plateau_starts(spark: SparkSession, folder: str) -> DataFrame:
    return ts.plateau_starts(_readings(spark, folder), 3, **KEYED)


def plateau_starts_global(spark: SparkSession, folder: str) -> DataFrame:
    return ts.plateau_starts(_readings(spark, folder), 3, **GLOBAL)


def sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    return ts.sliding_windows(_readings(spark, folder), 3, **KEYED)


def sliding_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return ts.sliding_windows(_readings(spark, folder), 2, **KEYED)


def slopes(spark: SparkSession, folder: str) -> DataFrame:
    return ts.finite_difference(_readings(spark, folder), **KEYED)


def slopes_global(spark: SparkSession, folder: str) -> DataFrame:
    return ts.finite_difference(_readings(spark, folder), **GLOBAL)


def hourly_sensor_means(spark: SparkSession, folder: str) -> DataFrame:
    """A regular hourly series per sensor, from readings at any times."""
    return ts.held_means(_readings(spark, folder))


def smoothed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """A steady course of every noisy sensor, with a memory of about an hour."""
    return ts.smoothed(_readings(spark, folder))


def readings_beside_boiler(spark: SparkSession, folder: str) -> DataFrame:
    """Every other sensor's readings beside the boiler temperature known at that time."""
    points = saved(ts.settled_points(_readings(spark, folder)))
    boiler = F.col("sensor_id") == BOILER
    return ts.beside(points.where(~boiler), points.where(boiler).select("t", "v"), prefix="boiler")


# DuckDB SQL stating the expected results, over a view named readings.
READINGS_BESIDE_BOILER_SQL = f"""
WITH points AS (SELECT sensor_id, t, arg_max(v, (arrived, v)) AS v FROM readings WHERE isfinite(v) GROUP BY sensor_id, t),
     boiler AS (SELECT t, v FROM points WHERE sensor_id = '{BOILER}')
SELECT p.sensor_id, p.t, p.v, b.t AS boiler_t, b.v AS boiler_v
FROM points p ASOF LEFT JOIN boiler b ON p.t >= b.t WHERE p.sensor_id <> '{BOILER}'
"""
HOURLY_SENSOR_MEANS_SQL = """
WITH points AS (SELECT sensor_id, t, arg_max(v, (arrived, v)) AS v FROM readings
                WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY sensor_id, t),
     held AS (SELECT *, lead(t) OVER (PARTITION BY sensor_id ORDER BY t) AS until FROM points),
     spans AS (SELECT *, unnest(range(CAST(floor(t / 3600) AS BIGINT), CAST(floor(until / 3600) AS BIGINT) + 1)) AS h
               FROM held WHERE until IS NOT NULL),
     shared AS (SELECT *, least(until, (h + 1) * 3600) - greatest(t, h * 3600) AS w FROM spans)
SELECT sensor_id, make_timestamp(h * 3600000000) AS hour, sum(v * w) / sum(w) AS mean
FROM shared WHERE w > 0 GROUP BY sensor_id, h
"""
_KEYED_POS = """
SELECT sensor_id, t, v, row_number() OVER (PARTITION BY sensor_id ORDER BY t, arrived, v NULLS FIRST) AS pos
FROM readings
"""
_GLOBAL_POS = """
SELECT t, v, row_number() OVER (ORDER BY t, sensor_id COLLATE "C", arrived, v NULLS FIRST) AS pos FROM readings
"""
PLATEAU_STARTS_SQL = f"""
WITH p AS ({_KEYED_POS}),
     w AS (SELECT *, lead(v, 1) OVER (PARTITION BY sensor_id ORDER BY pos) AS v1,
                     lead(v, 2) OVER (PARTITION BY sensor_id ORDER BY pos) AS v2 FROM p)
SELECT sensor_id, CAST(pos AS BIGINT) AS start_pos, t AS start_t FROM w
WHERE v IS NOT NULL AND NOT isnan(v) AND v1 = v AND v2 = v
"""
PLATEAU_STARTS_GLOBAL_SQL = f"""
WITH p AS ({_GLOBAL_POS}),
     w AS (SELECT *, lead(v, 1) OVER (ORDER BY pos) AS v1, lead(v, 2) OVER (ORDER BY pos) AS v2 FROM p)
SELECT CAST(pos AS BIGINT) AS start_pos, t AS start_t FROM w
WHERE v IS NOT NULL AND NOT isnan(v) AND v1 = v AND v2 = v
"""
SLOPES_SQL = f"""
WITH p AS ({_KEYED_POS}),
     w AS (SELECT *, lag(t) OVER (PARTITION BY sensor_id ORDER BY pos) AS t0,
                     lag(v) OVER (PARTITION BY sensor_id ORDER BY pos) AS v0 FROM p)
SELECT sensor_id, CAST(pos AS BIGINT) AS pos, t,
       CASE WHEN t = t0 THEN NULL ELSE (v - v0) / (t - t0) END AS slope
FROM w WHERE pos > 1
"""
SLOPES_GLOBAL_SQL = f"""
WITH p AS ({_GLOBAL_POS}),
     w AS (SELECT *, lag(t) OVER (ORDER BY pos) AS t0, lag(v) OVER (ORDER BY pos) AS v0 FROM p)
SELECT CAST(pos AS BIGINT) AS pos, t, CASE WHEN t = t0 THEN NULL ELSE (v - v0) / (t - t0) END AS slope
FROM w WHERE pos > 1
"""

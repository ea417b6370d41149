"""Positions, sliding windows, plateaus and slopes over ordered series."""

import math

import pytest
from pyspark.sql import functions as F

from emberline.operators import timeseries as ts
from emberline.operators.ordering import dense_index
from emberline.plans import series as plans
from helpers import assert_same_rows, duck

F3 = [3, 3, 3, 2, 1, 2, 2, 2, 3, 4]


def series_df(spark, values, key="s"):
    return spark.createDataFrame(
        [(key, float(i), None if v is None else float(v)) for i, v in enumerate(values)], "k string, t double, v double"
    )


@pytest.mark.parametrize("block", [2, 3, 7, 1_000_000])
def test_windows_and_plateaus_on_fixture(spark, block):
    df = series_df(spark, F3)
    w3 = ts.sliding_windows(df, 3, keys=["k"], rows_per_bucket=block).collect()
    w2 = ts.sliding_windows(df, 2, keys=["k"], rows_per_bucket=block).collect()
    assert (len(w3), len(w2)) == (8, 9)
    assert [(p.t, p.v) for p in sorted(w3, key=lambda r: r.start_pos)[4].points] == [(4.0, 1.0), (5.0, 2.0), (6.0, 2.0)]
    plats = sorted(ts.plateau_windows(df, 3, keys=["k"], rows_per_bucket=block).collect(), key=lambda r: r.start_pos)
    assert [[(p.t, p.v) for p in r.points] for r in plats] == [
        [(0.0, 3.0), (1.0, 3.0), (2.0, 3.0)],
        [(5.0, 2.0), (6.0, 2.0), (7.0, 2.0)],
    ]
    slopes = {r.pos: r.slope for r in ts.finite_difference(df, keys=["k"], rows_per_bucket=block).collect()}
    assert slopes == {2: 0, 3: 0, 4: -1, 5: -1, 6: 1, 7: 0, 8: 0, 9: 1, 10: 1}


def test_plateau_edge_cases(spark):
    four = ts.plateau_starts(series_df(spark, [5, 5, 5, 5]), 3, keys=["k"]).count()
    two = ts.plateau_starts(series_df(spark, [5, 5]), 3, keys=["k"]).count()
    broken = ts.plateau_starts(series_df(spark, [5, None, 5, 5, float("nan"), 5, 5]), 3, keys=["k"]).count()
    nans = ts.plateau_starts(series_df(spark, [float("nan")] * 4), 3, keys=["k"]).count()
    assert (four, two, broken, nans) == (2, 0, 0, 0)


def test_slopes_for_repeated_time_and_missing_values(spark):
    df = spark.createDataFrame(
        [("s", 0.0, 1.0), ("s", 0.0, 2.0), ("s", 1.0, None), ("s", 2.0, float("nan")), ("s", 3.0, 1.0)],
        "k string, t double, v double",
    )
    got = {r.pos: r.slope for r in ts.finite_difference(df, keys=["k"]).collect()}
    assert got[2] is None and got[3] is None and got[4] is None and math.isnan(got[5])


def test_dense_index_is_independent_of_partitioning_and_buckets(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("double").alias("t"), (F.col("id") % 3).alias("k"))
    a = dense_index(df.repartition(7), order=["t"], keys=["k"], rows_per_bucket=100)
    b = dense_index(df.repartition(1), order=["t"], keys=["k"], rows_per_bucket=1_000_000)
    assert sorted(a.collect()) == sorted(b.collect())
    got = a.groupBy("k").agg(F.min("pos"), F.max("pos"), F.count("*")).collect()
    assert all(r[1] == 1 and r[2] == r[3] for r in got)


def test_hot_key_is_split_across_buckets(spark):
    df = spark.range(0, 3000).select(F.lit("hot").alias("k"), F.col("id").cast("double").alias("t"), F.lit(1.0).alias("v"))
    small = ts.plateau_starts(df, 3, keys=["k"], rows_per_bucket=200).count()
    assert small == 2998


@pytest.mark.parametrize(
    "name,sql",
    [
        ("plateau_starts", plans.PLATEAU_STARTS_SQL),
        ("plateau_starts_global", plans.PLATEAU_STARTS_GLOBAL_SQL),
        ("slopes", plans.SLOPES_SQL),
        ("slopes_global", plans.SLOPES_GLOBAL_SQL),
        ("hourly_sensor_means", plans.HOURLY_SENSOR_MEANS_SQL),
    ],
)
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_series_queries_match_duckdb_sql(spark, data_dir, name, sql, sf):
    folder = f"{data_dir}/{sf}"
    got = getattr(plans, name)(spark, folder).collect()
    assert_same_rows(got, duck(folder).execute(sql).fetchall())


def test_global_series_in_small_blocks_matches_one_block(spark, data_dir):
    readings = spark.read.parquet(f"{data_dir}/sf0.001/readings.parquet")
    kw = {"keys": [], "tiebreak": ["sensor_id", "arrived"]}
    small = ts.finite_difference(readings, rows_per_bucket=50, **kw).collect()
    whole = ts.finite_difference(readings, **kw).collect()
    assert_same_rows(small, whole)


def test_windows_hold_the_next_points(spark, data_dir):
    got = plans.sliding_windows(spark, f"{data_dir}/sf0.001")
    rows = got.collect()
    sizes = duck(f"{data_dir}/sf0.001").execute(
        "SELECT sum(greatest(c - 2, 0)) FROM (SELECT count(*) AS c FROM readings GROUP BY sensor_id)"
    ).fetchall()[0][0]
    assert len(rows) == sizes
    assert all(len(r.points) == 3 and r.points[0].t == r.start_t for r in rows)

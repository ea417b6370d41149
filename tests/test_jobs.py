"""Smoothing, as-of joins, sketches, phone groups, search and trends against SQL or plain loops."""

import math
import random
from collections import defaultdict

import pytest

from emberline.operators import search
from emberline.operators import timeseries as ts
from emberline.plans import logs, people, series, text
from helpers import assert_same_rows, duck

FOLDERS = pytest.mark.parametrize("sf", ["sf0.001", "odd"])


def smoothed_by_loop(rows, fade=3600.0):
    points = {}
    for key, t, v, arrived in rows:
        if v is not None and math.isfinite(v):
            points[key, t] = max(points.get((key, t), (arrived, v)), (arrived, v))
    found, last = {}, {}
    for (key, t), (_, v) in sorted(points.items()):
        if key in last:
            before, value = last[key]
            weight = math.exp((before - t) / fade)
            value = weight * value + (1 - weight) * v
        else:
            value = v
        last[key], found[key, t] = (t, value), (v, value)
    return found


@pytest.mark.parametrize("bucket", [7, 2_000_000])
def test_smoothing_matches_a_plain_loop(spark, bucket):
    # Made-up readings with ties, silences, missing values, a key that holds most rows and huge values.
    rng = random.Random(8)
    rows = [(rng.choice("aaaaaaabc"), rng.randrange(90_000) / 4, rng.choice([1.5, -3.0, 1e300, None, math.nan, math.inf, 7.0]), i) for i in range(600)]
    got = ts.smoothed(spark.createDataFrame(rows, "sensor_id string, t double, v double, arrived int").repartition(3), rows_per_bucket=bucket).collect()
    expected = smoothed_by_loop(rows)
    assert len(got) == len(expected)
    for r in got:
        v, value = expected[r["sensor_id"], r["t"]]
        assert r["v"] == v and r["smoothed"] == pytest.approx(value, rel=1e-9)


@FOLDERS
def test_readings_smoothed_and_beside_the_boiler(spark, data_dir, sf):
    con = duck(f"{data_dir}/{sf}")
    expected = smoothed_by_loop(con.execute("SELECT sensor_id, t, v, arrived FROM readings").fetchall())
    got = {(r["sensor_id"], r["t"]): (r["v"], r["smoothed"]) for r in series.smoothed_readings(spark, f"{data_dir}/{sf}").collect()}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k], abs=1e-9) for k in got)
    got = series.readings_beside_boiler(spark, f"{data_dir}/{sf}").collect()
    assert_same_rows(got, con.execute(series.READINGS_BESIDE_BOILER_SQL).fetchall())


def test_rows_take_the_latest_earlier_point_across_ranges(spark, monkeypatch):
    rng = random.Random(1)
    points = {float(t): t * 0.5 for t in rng.sample(range(100, 400), 12)}
    rows = [(i, float(rng.randrange(500))) for i in range(400)]
    got = ts.beside(spark.createDataFrame(rows, "id int, t double"), spark.createDataFrame(list(points.items()), "t double, v double")).collect()
    latest = lambda t: max((p for p in points if p <= t), default=None)
    assert sorted(map(tuple, got)) == sorted((i, t, latest(t), points.get(latest(t))) for i, t in rows)


@FOLDERS
def test_host_estimates_lie_within_five_per_cent(spark, data_dir, sf):
    true = {r[:2]: r[2] for r in duck(f"{data_dir}/{sf}").execute(logs.DISTINCT_HOSTS_SQL).fetchall()}
    got = {(r["unit"], r["start"]): r["hosts"] for r in logs.distinct_hosts(spark, f"{data_dir}/{sf}").collect()}
    assert got.keys() == true.keys() and all(abs(got[k] - true[k]) <= 0.05 * true[k] for k in true)


@FOLDERS
def test_phone_groups(spark, data_dir, sf):
    got = people.shared_phone_groups(spark, f"{data_dir}/{sf}").collect()
    assert_same_rows(got, duck(f"{data_dir}/{sf}").execute(people.SHARED_PHONE_GROUPS_SQL).fetchall())


@FOLDERS
def test_search_and_trends_match_full_scans(spark, data_dir, sf):
    con = duck(f"{data_dir}/{sf}")
    assert_same_rows(text.search_posts(spark, f"{data_dir}/{sf}").collect(), con.execute(text.SEARCH_POSTS_SQL).fetchall())
    assert_same_rows(text.trending_terms(spark, f"{data_dir}/{sf}").collect(), con.execute(text.TRENDING_TERMS_SQL).fetchall())


def test_a_search_opens_only_the_folders_of_its_terms(spark, scratch):
    docs = spark.createDataFrame([(str(i), f"word{chr(97 + i % 26)} common") for i in range(200)], "doc_id string, text string")
    none = spark.createDataFrame([], "word string")
    search.write_index(docs, none, scratch + "/index")
    ask = lambda limit: search.search_index(spark, scratch + "/index", spark.createDataFrame([("wordc",)], "query string"), none, limit=limit)
    few, every = ask(100), ask(0)
    assert few.collect() == every.collect() and few.count() == 8
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard" in plan or "shard" in plan.split("PartitionFilters")[1][:80]

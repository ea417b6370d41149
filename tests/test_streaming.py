"""Streaming building blocks: revisable slopes, epoch tables and per-file upserts."""

import datetime
import math
import random

from pyspark.sql import functions as F

from emberline.operators.timeseries import finite_difference
from emberline.streaming.logs import failure_alerts_table, ingested_tables, start_failure_alerts, start_ingest
from emberline.streaming.series import revised_slopes
from emberline.streaming.tables import latest_per_key, read_epochs, write_epoch
from emberline.streaming.upsert import hourly_counts_table, upsert_hourly_counts

SCHEMA = "sensor_id string, t double, v double, arrived timestamp_ntz"


def _same(a, b):
    if a[0] != b[0]:
        return False
    x, y = a[1], b[1]
    if x is None or y is None:
        return x is None and y is None
    return x == y or (math.isnan(x) and math.isnan(y))


def test_revised_slopes_rebuild_the_batch_result(spark):
    # Made-up readings arriving out of time order, with ties, nulls and NaN.
    rng = random.Random(3)
    start = datetime.datetime(2025, 8, 1)
    rows = [
        (rng.choice("abc"), float(rng.randint(0, 60)), rng.choice([1.0, 2.0, None, float("nan")]),
         start + datetime.timedelta(seconds=i))
        for i in range(300)
    ]
    current = {}
    for lo in range(0, 300, 50):
        stored = spark.createDataFrame(rows[: lo + 50], SCHEMA)
        batch = spark.createDataFrame(rows[lo : lo + 50], SCHEMA)
        for r in revised_slopes(stored, batch).collect():
            current[(r.sensor_id, r.pos)] = (r.t, r.slope)
    whole = finite_difference(spark.createDataFrame(rows, SCHEMA), keys=["sensor_id"], tiebreak=["arrived"])
    expected = {(r.sensor_id, r.pos): (r.t, r.slope) for r in whole.collect()}
    assert set(current) == set(expected)
    assert all(_same(current[k], expected[k]) for k in expected)


def test_epoch_tables_skip_replayed_batches(spark, scratch):
    df = spark.createDataFrame([("x", 1), ("y", 2)], "k string, n long")
    write_epoch(df, f"{scratch}/t", 0)
    write_epoch(df, f"{scratch}/t", 0)
    write_epoch(spark.createDataFrame([("x", 5)], "k string, n long"), f"{scratch}/t", 1)
    rows = read_epochs(spark, f"{scratch}/t", "k string, n long")
    assert rows.count() == 3
    assert sorted(latest_per_key(rows, ["k"]).collect()) == [("x", 5), ("y", 2)]


def test_reprocessing_a_file_replaces_its_counts(spark, scratch):
    # Made-up log lines from two files.
    line = 'h - - [01/Aug/2025:{h}:00:00 -0400] "GET / HTTP/1.0" 200 1'
    a = [("f1", line.format(h="03"))] * 3
    b = [("f2", line.format(h="04"))] * 2 + [("f2", "junk")]
    df = spark.createDataFrame(a + b, "source string, value string")
    upsert_hourly_counts(df, f"{scratch}/u")
    upsert_hourly_counts(df.where(F.col("source") == "f1"), f"{scratch}/u")
    upsert_hourly_counts(df.where(F.col("source") == "f2"), f"{scratch}/u")
    got = sorted(tuple(r) for r in hourly_counts_table(spark, f"{scratch}/u").collect())
    assert got == [("f1", 3, 3), ("f2", -1, 1), ("f2", 4, 2)]


def test_alerts_are_final_and_wait_for_late_lines(spark, scratch):
    # Made-up log lines; the last one of each step moves the clock.
    line = 'h - - [{d:02d}/Aug/2025:{h:02d}:10:00 -0400] "GET /{u} HTTP/1.0" {s} 1'
    steps = [
        [(1, 3, "a", 404), (1, 3, "a", 404), (1, 3, "b", 404), (1, 4, "a", 200), (2, 3, "c", 200)],
        [(1, 3, "a", 404), (1, 3, "a", 200), (8, 2, "z", 200)],
        [(1, 3, "b", 404), (1, 3, "b", 404), (9, 3, "z", 200)],
        [(1, 3, "a", 404), (30, 3, "z", 200)],
    ]
    hour = datetime.datetime(2025, 8, 1, 7)
    expected = [[], [], [("a", 3), ("b", 3)], [("a", 3), ("b", 3)]]
    number = 0
    for step, want in zip(steps, expected):
        rows = [(line.format(d=d, h=h, u=u, s=s), "f", number + k) for k, (d, h, u, s) in enumerate(step)]
        number += len(step)
        # Every line is delivered twice.
        spark.createDataFrame(rows * 2, "value string, source string, line_no long").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        lines = spark.readStream.schema("value string, source string, line_no long").parquet(f"{scratch}/in")
        start_failure_alerts(lines, f"{scratch}/alerts", f"{scratch}/state", available_now=True).awaitTermination()
        assert sorted(map(tuple, failure_alerts_table(spark, f"{scratch}/alerts").collect())) == [(hour, *row) for row in want]


def test_ingestion_only_holds_the_lines_to_quarantine(spark, scratch, monkeypatch):
    # Made-up log lines, one of them broken.
    line = 'h - - [01/Aug/2025:03:00:00 -0400] "GET /a HTTP/1.0" 200 1'
    rows = [(line, "f", 1), ("junk", "f", 2), (line, "f", 3)]
    spark.createDataFrame(rows, "value string, source string, line_no long").write.parquet(f"{scratch}/in")
    held, kind = [], type(spark.range(1))
    persist = kind.persist
    monkeypatch.setattr(kind, "persist", lambda df, *a: held.append(df.columns) or held.extend(r.value for r in df.collect()) or persist(df, *a))
    lines = spark.readStream.schema("value string, source string, line_no long").parquet(f"{scratch}/in")
    start_ingest(lines, f"{scratch}/r", f"{scratch}/q", f"{scratch}/state", available_now=True).awaitTermination()
    requests, quarantine = ingested_tables(spark, f"{scratch}/r", f"{scratch}/q")
    assert sorted(map(tuple, requests.collect())) == [("f", 1, 3, "a", 200), ("f", 3, 3, "a", 200)]
    assert list(map(tuple, quarantine.collect())) == [("f", 2, "junk")]
    assert sorted(filter(None, held[1:])) == ["junk"]

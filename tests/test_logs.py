"""Access-log parsing and reports: golden lines and DuckDB SQL."""

import pytest

from emberline.operators import logs
from emberline.plans import logs as plans
from helpers import assert_same_rows, duck

# Made-up access-log lines covering the odd cases of the format.
LINES = [
    'h1 - - [01/Jul/1995:00:00:06 -0400] "GET /a/b/ HTTP/1.0" 200 3985',
    'h2 - - [01/Jul/1995:23:59:59 -0400] "GET /x.txt HTTP/1.0" 404 -',
    'h3 - - [02/Jul/1995:23:10:00 +0900] "HEAD /x.txt HTTP/1.0" 404 -',
    'h4 - - [02/Jul/1995:05:00:00 -0400] "GET / HTTP/1.0" 404 0',
    'h5 - - [02/Jul/1995:05:00:01 -0400] "GET /old" 404 -',
    'h6 - - [02/Jul/1995:05:00:02 -0400] "GET /a /b HTTP/1.0" 404 -',
    'h7 - - [not a date] "GET /y HTTP/1.0" 404 -',
    'h8 - - [02/Jul/1995:06:00:00 -0400] "GET /z HTTP/1.0" 404',
    "truncated",
    'h9 - - [02/jul/1995:06:00:00 -0400] "GET /z HTTP/1.0" 99999999999 1',
    'h10 - - [32/Jul/1995:06:00:00 -0400] "GET /q?x=%20 HTTP/1.0" 404 1',
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(v, "f", i) for i, v in enumerate(LINES)], "value string, source string, line_no long")


def test_hours_are_read_as_written(lines):
    got = {r.hour: r["count"] for r in logs.visits_per_hour(lines).collect()}
    assert got == {-1: 4, 0: 1, 5: 3, 6: 1, 23: 2}


def test_hours_ignore_session_time_zone(spark, lines):
    before = logs.visits_per_hour(lines).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert logs.visits_per_hour(lines).collect() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_request_pattern_is_greedy(lines):
    got = sorted((r.url, r.status_code) for r in logs.parse_requests(lines).collect())
    assert got == sorted(
        [("a/b/", 200), ("x.txt", 404), ("x.txt", 404), ("", 404), ("b", 404), ("y", 404), ("q?x=%20", 404)]
    )


def test_top_urls_break_ties_by_url(lines):
    got = [(r.url, r["count"]) for r in logs.top_urls_by_status(lines, 404, 20).collect()]
    assert got == [("x.txt", 2), ("", 1), ("b", 1), ("q?x=%20", 1), ("y", 1)]


def test_top_urls_per_status_positions(lines):
    got = [(r.status_code, r.pos, r.url) for r in logs.top_urls_per_status(lines, 2).orderBy("status_code", "pos").collect()]
    assert got == [(200, 1, "a/b/"), (404, 1, "x.txt"), (404, 2, "")]


def test_top_k_plan_is_bounded(lines):
    plan = logs.top_urls_by_status(lines)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "name,sql",
    [
        ("hourly_visits", plans.HOURLY_VISITS_SQL),
        ("top_404_urls", plans.TOP_404_URLS_SQL),
        ("log_hours", plans.LOG_HOURS_SQL),
        ("parse_requests", plans.PARSE_REQUESTS_SQL),
        ("url_status_counts", plans.URL_STATUS_COUNTS_SQL),
        ("top_urls_per_status", plans.TOP_URLS_PER_STATUS_SQL),
        ("hourly_404_counts", plans.HOURLY_404_COUNTS_SQL),
        ("hourly_status_counts", plans.HOURLY_STATUS_COUNTS_SQL),
        ("count_lines", plans.COUNT_LINES_CONTAINING_SQL),
        ("ingest_access_log", plans.INGEST_ACCESS_LOG_SQL),
        ("visitor_sessions", plans.VISITOR_SESSIONS_SQL),
        ("dead_links", plans.DEAD_LINKS_SQL),
    ],
)
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_reports_match_duckdb_sql(spark, data_dir, name, sql, sf):
    folder = f"{data_dir}/{sf}"
    got = getattr(plans, name)(spark, folder).collect()
    assert_same_rows(got, duck(folder).execute(sql).fetchall())


@pytest.mark.parametrize("kept", ["true", "value like '%x.txt%'", "value = 'truncated'", "false"])
def test_ingest_gives_both_tables_and_can_be_rerun(lines, spark, scratch, kept):
    delivered = lines.where(kept).unionByName(lines.where(kept))
    wanted = {r.line_no for r in logs.parse_requests(lines.where(kept), keep=("line_no",)).collect()}
    for _ in range(2):
        logs.ingest_access_log(delivered, f"{scratch}/log")
        # A load that stopped half-way has files but no commit marker.
        lines.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/log/load-{_}")
        requests, quarantine = logs.read_ingested(spark, f"{scratch}/log")
        assert sorted(r.line_no for r in requests.collect()) == sorted(wanted)
        assert sorted(r.line_no for r in quarantine.collect()) == sorted({r.line_no for r in lines.where(kept).collect()} - wanted)


def test_ingest_keeps_each_line_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = plans.ingest_access_log(spark, folder)
    assert got.count() == got.select("source", "line_no").distinct().count()

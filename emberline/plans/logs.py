"""Access-log reports bound to the ``access_log`` table.

Each function takes ``(spark, folder)`` where ``folder`` holds the Parquet
tables. The ``value`` column of ``access_log`` is the raw line; only it (and
``source``/``line_no`` where the output needs them) is read, so the scan prunes
the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import logs, visits
from emberline.operators.pagerank import pagerank_converged
from emberline.operators.relational import count_lines_containing
from emberline.operators.scratch import saved
from emberline.plans.tables import fresh_output, job_state, table
from emberline.sources.text import read_lines


def _lines(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    return table(spark, folder, "access_log").select("value", *extra)


def hourly_visits(spark: SparkSession, folder: str) -> DataFrame:
    return logs.visits_per_hour(_lines(spark, folder))


def top_404_urls(spark: SparkSession, folder: str) -> DataFrame:
    return logs.top_urls_by_status(_lines(spark, folder), status=404, k=20)


def log_hours(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_hours(_lines(spark, folder, "source", "line_no"))


def parse_requests(spark: SparkSession, folder: str) -> DataFrame:
    return logs.parse_requests(_lines(spark, folder, "source", "line_no"), keep=("source", "line_no"))


def top_urls_per_status(spark: SparkSession, folder: str) -> DataFrame:
    return logs.top_urls_per_status(_lines(spark, folder), k=20)


def url_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return logs.url_status_counts(_lines(spark, folder))


def hourly_404_counts(spark: SparkSession, folder: str) -> DataFrame:
    return logs.hourly_counts_for_status(_lines(spark, folder), 404)


def hourly_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return logs.hourly_status_counts(_lines(spark, folder))


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return count_lines_containing(_lines(spark, folder), ("a", "b"))


def ingest_access_log(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_output(spark, "ingest_access_log", folder)
    logs.ingest_access_log(_lines(spark, folder, "source", "line_no"), out)
    requests, _quarantine = logs.read_ingested(spark, out)
    return requests


def distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Different hosts per hour, day and month, from hourly sketches that are stored and merged."""
    return visits.distinct_hosts(saved(visits.host_sketches(_lines(spark, folder, "source", "line_no"))))


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits: requests of one host without a pause of more than 30 minutes."""
    return visits.sessions(_lines(spark, folder, "source", "line_no"))


def dead_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pages to mend: still linked to, but not found when last requested."""
    return visits.dead_links(table(spark, folder, "links"), _lines(spark, folder, "source", "line_no"))


def traffic_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Pages ranked by the moves that visitors made, instead of by the links they could follow."""
    moves = visits.moves(_lines(spark, folder, "source", "line_no")).checkpoint()
    state = job_state(spark, "traffic_pagerank", folder, 0.1, 1e-12)
    return pagerank_converged(spark, moves, state, epsilon=0.1).withColumnRenamed("id", "url")


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines from text files, for the command-line jobs."""
    return read_lines(spark, path)


# DuckDB SQL stating the expected result of the reports above, over the table registered as a
# view named access_log. Hours and requests follow the same patterns as the
# Spark expressions.
_HOUR_SQL = r"""
CASE WHEN regexp_full_match(
        regexp_extract(value, '^[^\[]*\[([^\[\]]*)', 1),
        '(0[1-9]|[12][0-9]|3[01])/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{4}')
      AND contains(value, '[')
     THEN CAST(substr(regexp_extract(value, '^[^\[]*\[([^\[\]]*)', 1), 13, 2) AS INTEGER)
     ELSE -1 END
"""
_REQ_PATTERN = r"""'(?s)^.*".* /(.*) HTTP.*" ([0-9]+) .*$'"""
_REQUESTS_SQL = f"""
SELECT source, line_no, value, {_HOUR_SQL} AS hour,
       regexp_extract(value, {_REQ_PATTERN}, 1) AS url,
       TRY_CAST(NULLIF(regexp_extract(value, {_REQ_PATTERN}, 2), '') AS INTEGER) AS status_code
FROM access_log
"""

HOURLY_VISITS_SQL = f"""
SELECT CAST(hour AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS count
FROM (SELECT {_HOUR_SQL} AS hour FROM access_log) GROUP BY hour ORDER BY hour
"""
TOP_404_URLS_SQL = f"""
SELECT url, CAST(404 AS INTEGER) AS status_code, CAST(count(*) AS BIGINT) AS count
FROM ({_REQUESTS_SQL}) WHERE status_code = 404
GROUP BY url ORDER BY count DESC, url LIMIT 20
"""
LOG_HOURS_SQL = f"SELECT source, line_no, CAST({_HOUR_SQL} AS INTEGER) AS hour FROM access_log"
PARSE_REQUESTS_SQL = f"""
SELECT source, line_no, url, status_code FROM ({_REQUESTS_SQL}) WHERE status_code IS NOT NULL
"""
URL_STATUS_COUNTS_SQL = f"""
SELECT url, status_code, CAST(count(*) AS BIGINT) AS count
FROM ({_REQUESTS_SQL}) WHERE status_code IS NOT NULL GROUP BY url, status_code
"""
TOP_URLS_PER_STATUS_SQL = f"""
SELECT status_code, CAST(pos AS INTEGER) AS pos, url, count FROM (
  SELECT status_code, url, count,
         row_number() OVER (PARTITION BY status_code ORDER BY count DESC, url) AS pos
  FROM ({URL_STATUS_COUNTS_SQL})
) WHERE pos <= 20
"""
HOURLY_404_COUNTS_SQL = f"""
SELECT CAST(hour AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS count
FROM ({_REQUESTS_SQL}) WHERE status_code = 404 GROUP BY hour
"""
HOURLY_STATUS_COUNTS_SQL = f"""
SELECT CAST(hour AS INTEGER) AS hour, status_code, CAST(count(*) AS BIGINT) AS count
FROM ({_REQUESTS_SQL}) WHERE status_code IS NOT NULL GROUP BY hour, status_code
"""
COUNT_LINES_CONTAINING_SQL = """
SELECT 'a' AS needle, CAST(count(*) FILTER (WHERE contains(value, 'a')) AS BIGINT) AS n_lines FROM access_log
UNION ALL
SELECT 'b', CAST(count(*) FILTER (WHERE contains(value, 'b')) AS BIGINT) FROM access_log
"""
INGEST_ACCESS_LOG_SQL = f"""
SELECT source, line_no, CAST(hour AS INTEGER) AS hour, url, status_code FROM (
  SELECT *, row_number() OVER (PARTITION BY source, line_no) AS copy FROM ({_REQUESTS_SQL})
) WHERE copy = 1 AND status_code IS NOT NULL
"""
HOURLY_VISITS_PER_SOURCE_SQL = f"""
SELECT source, CAST(hour AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS count
FROM (SELECT source, {_HOUR_SQL} AS hour FROM access_log) GROUP BY source, hour
"""
_TIMED_REQUESTS_SQL = rf"""
SELECT source, line_no, split_part(value, ' ', 1) AS host, url, regexp_matches(digits, '^0*404$') AS missing,
       moment - to_minutes(CAST(substr(stamp, 22, 1) || '1' AS INTEGER)
                       * (CAST(substr(stamp, 23, 2) AS INTEGER) * 60 + CAST(substr(stamp, 25, 2) AS INTEGER))) AS moment
FROM (
  SELECT *, regexp_extract(value, {_REQ_PATTERN}, 2) AS digits,
         try_strptime(substr(stamp, 1, 20), '%d/%b/%Y:%H:%M:%S') AS moment,
         row_number() OVER (PARTITION BY source, line_no) AS copy
  FROM (SELECT *, regexp_extract(value, '^[^\[]*\[([^\[\]]*)', 1) AS stamp FROM ({_REQUESTS_SQL}) WHERE hour >= 0)
) WHERE copy = 1 AND digits <> '' AND moment IS NOT NULL
"""
VISITOR_SESSIONS_SQL = f"""
WITH ordered AS (SELECT *, lag(moment) OVER (PARTITION BY host ORDER BY moment, source, line_no) AS before FROM ({_TIMED_REQUESTS_SQL})),
     numbered AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR moment - before > INTERVAL 30 MINUTE)
                            OVER (PARTITION BY host ORDER BY moment, source, line_no ROWS UNBOUNDED PRECEDING) AS visit FROM ordered)
SELECT host, min(moment) AS started, max(moment) AS ended, count(*) AS requests,
       arg_min(url, (moment, source, line_no)) AS entry_url, arg_max(url, (moment, source, line_no)) AS exit_url
FROM numbered GROUP BY host, visit
"""
DEAD_LINKS_SQL = f"""
SELECT page, linking_pages, failed_requests
FROM (SELECT '/' || url AS page, arg_max(missing, (moment, source, line_no)) AS dead,
             count(*) FILTER (WHERE missing) AS failed_requests FROM ({_TIMED_REQUESTS_SQL}) GROUP BY url)
JOIN (SELECT dst AS page, count(DISTINCT src) AS linking_pages FROM links GROUP BY dst) USING (page)
WHERE dead
"""
DISTINCT_HOSTS_SQL = f"""
WITH seen AS (SELECT DISTINCT host, date_trunc('hour', moment) AS h FROM ({_TIMED_REQUESTS_SQL}))
SELECT 'hour' AS unit, h AS start, CAST(count(DISTINCT host) AS DOUBLE) AS hosts FROM seen GROUP BY h
UNION ALL SELECT 'day', date_trunc('day', h), count(DISTINCT host) FROM seen GROUP BY ALL
UNION ALL SELECT 'month', date_trunc('month', h), count(DISTINCT host) FROM seen GROUP BY ALL
"""
URL_404_ALERTS_SQL = f"""
WITH r AS ({_TIMED_REQUESTS_SQL}), hours AS (SELECT *, date_trunc('hour', moment) AS hour FROM r)
SELECT hour, url, count(*) AS failures FROM hours
WHERE missing AND hour + INTERVAL 169 HOUR <= (SELECT max(moment) FROM r) GROUP BY hour, url HAVING count(*) >= 3
"""

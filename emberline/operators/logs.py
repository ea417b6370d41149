"""Access-log reports: hour-of-day traffic, request parsing and top URLs.

Every operator takes a DataFrame of raw lines with a ``value`` column (other
columns such as ``source`` and ``line_no`` pass through where noted) and
returns a DataFrame. Parsing is pure column expressions, so the scan, the
regexes and the partial aggregation run in one codegen stage; each report
shuffles only its small per-key partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.logs import log_hour, request_status, request_url
from emberline.operators.iteration import committed_folders, new_run_id


def with_log_hour(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``hour``: the hour written in each line's stamp, -1 if unreadable."""
    return lines.withColumn("hour", log_hour(value))


def log_hours(lines: DataFrame) -> DataFrame:
    """One row per line with its ``source``, ``line_no`` and ``hour``."""
    return lines.select("source", "line_no", log_hour("value").alias("hour"))


def visits_per_hour(lines: DataFrame) -> DataFrame:
    """Lines per hour of day, ascending, with -1 for unreadable stamps.

    Hours with no lines are absent. The group key has at most 25 values, so the
    map-side partial count leaves a handful of rows per task to shuffle.
    """
    return (
        lines.select(log_hour("value").alias("hour"))
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("hour")
    )


def parse_requests(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines that have the request form, as ``url`` and ``status_code``.

    ``keep`` names input columns to carry along (for example ``source`` and
    ``line_no``). Lines that do not match, or whose status does not fit an
    int, are dropped.
    """
    parsed = lines.select(
        *keep,
        request_url("value").alias("url"),
        request_status("value").alias("status_code"),
    )
    return parsed.where(F.col("status_code").isNotNull())


def url_status_counts(lines: DataFrame) -> DataFrame:
    """Number of request lines for every (url, status_code) that occurs."""
    return parse_requests(lines).groupBy("url", "status_code").agg(F.count(F.lit(1)).alias("count"))


def top_urls_by_status(lines: DataFrame, status: int = 404, k: int = 20) -> DataFrame:
    """The ``k`` URLs most often requested with one status.

    Ties go to the URL that sorts first. The status filter runs before the
    aggregation and the final ordering is a bounded top-k
    (``TakeOrderedAndProject``), so no task ever holds more than ``k`` rows
    per partition.
    """
    counts = (
        parse_requests(lines)
        .where(F.col("status_code") == F.lit(status))
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return (
        counts.orderBy(F.col("count").desc(), F.col("url").asc())
        .limit(k)
        .select("url", F.lit(status).cast("int").alias("status_code"), "count")
    )


def top_urls_per_status(lines: DataFrame, k: int = 20) -> DataFrame:
    """For every status code, its ``k`` most requested URLs with a 1-based ``pos``.

    The rank filter over a window is planned as a per-partition group limit
    before the sort, so each status keeps only ``k`` candidates per task.
    """
    counts = url_status_counts(lines)
    w = Window.partitionBy("status_code").orderBy(F.col("count").desc(), F.col("url").asc())
    return (
        counts.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= k)
        .select("status_code", F.col("pos").cast("int").alias("pos"), "url", "count")
    )


def hourly_status_counts(lines: DataFrame) -> DataFrame:
    """Request lines per (hour, status_code)."""
    parsed = lines.select(
        log_hour("value").alias("hour"), request_status("value").alias("status_code")
    ).where(F.col("status_code").isNotNull())
    return parsed.groupBy("hour", "status_code").agg(F.count(F.lit(1)).alias("count"))


def hourly_counts_for_status(lines: DataFrame, status: int = 404) -> DataFrame:
    """Request lines with one status per hour of day."""
    parsed = lines.select(
        log_hour("value").alias("hour"), request_status("value").alias("status_code")
    ).where(F.col("status_code") == F.lit(status))
    return parsed.groupBy("hour").agg(F.count(F.lit(1)).alias("count"))


def parsed_log(lines: DataFrame) -> DataFrame:
    """Every line with ``hour``, ``url`` and ``status_code`` (null when not a request)."""
    return lines.select(
        "source",
        "line_no",
        "value",
        log_hour("value").alias("hour"),
        request_url("value").alias("url"),
        request_status("value").alias("status_code"),
    )


_INGESTED = "source string, line_no long, value string, hour int, url string, status_code int, kind string"


def ingest_access_log(lines: DataFrame, out_dir: str) -> None:
    """Load delivered lines once each into a request table and a quarantine table.

    A delivered line is identified by ``(source, line_no)``; later copies are
    dropped (a shuffle on that key, which has no hot values). The parse runs
    once and both tables come from one write, partitioned by ``kind``, so the
    input is scanned a single time. Every call writes a new folder below
    ``out_dir``, and :func:`read_ingested` reads the last one that was finished,
    so a call that stopped half-way leaves no trace in the tables.
    """
    once = lines.select("source", "line_no", "value").dropDuplicates(["source", "line_no"])
    parsed = parsed_log(once).withColumn(
        "kind", F.when(F.col("status_code").isNotNull(), F.lit("request")).otherwise(F.lit("quarantine"))
    )
    parsed.write.partitionBy("kind").parquet(f"{out_dir.rstrip('/')}/load-{new_run_id()}")


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The request and quarantine tables of the last finished :func:`ingest_access_log` into ``out_dir``."""
    loads = committed_folders(spark, out_dir)
    if not loads:
        raise FileNotFoundError(f"no finished load in {out_dir}")
    # The schema is given because a log without a line of one kind has no folder for it.
    rows = spark.read.schema(_INGESTED).parquet(loads[-1])
    requests = rows.where("kind = 'request'").select("source", "line_no", "hour", "url", "status_code")
    quarantine = rows.where("kind = 'quarantine'").select("source", "line_no", "value")
    return requests, quarantine

"""Streaming access-log jobs: running hourly counts, running 404 URL counts, and ingestion.

Each job reads log lines as a stream (any streaming DataFrame with ``value``,
and ``source``/``line_no`` for ingestion), keeps its state in Structured
Streaming's state store under ``checkpoint``, and writes every micro-batch to
an idempotent epoch table (:mod:`emberline.streaming.tables`). A stopped job
restarted with the same checkpoint continues from its saved offsets and state,
so no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.logs import log_hour, request_status, request_url
from emberline.operators.logs import parsed_log
from emberline.operators.visits import request_times
from emberline.streaming.tables import latest_per_key, read_epochs, write_epoch


def _start(updates: DataFrame, sink, checkpoint: str, output_mode: str, available_now: bool) -> StreamingQuery:
    writer = updates.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_hourly_visits(lines: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep running line counts per hour of day; each batch upserts the changed hours."""
    counts = lines.select(log_hour("value").alias("hour")).groupBy("hour").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, lambda df, epoch: write_epoch(df, table, epoch), checkpoint, "update", available_now)


def hourly_visits_table(spark: SparkSession, table: str) -> DataFrame:
    """Current per-hour counts from the table kept by :func:`start_hourly_visits`."""
    rows = read_epochs(spark, table, "hour int, count bigint")
    return latest_per_key(rows, ["hour"]).select("hour", "count").orderBy("hour")


def start_url_counts(
    lines: DataFrame, table: str, checkpoint: str, status: int = 404, available_now: bool = False
) -> StreamingQuery:
    """Keep running counts for every URL requested with ``status`` (not only the top ones)."""
    requests = lines.select(request_url("value").alias("url"), request_status("value").alias("status_code"))
    counts = requests.where(F.col("status_code") == F.lit(status)).groupBy("url").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, lambda df, epoch: write_epoch(df, table, epoch), checkpoint, "update", available_now)


def top_urls_table(spark: SparkSession, table: str, status: int = 404, k: int = 20) -> DataFrame:
    """The ``k`` URLs with the highest running count, ties by URL."""
    rows = read_epochs(spark, table, "url string, count bigint")
    current = latest_per_key(rows, ["url"])
    return (
        current.orderBy(F.col("count").desc(), F.col("url").asc())
        .limit(k)
        .select("url", F.lit(status).cast("int").alias("status_code"), "count")
    )


def start_ingest(
    lines: DataFrame, requests_table: str, quarantine_table: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Load each delivered ``(source, line_no)`` once into requests or quarantine.

    Later copies are dropped by the streaming deduplication, whose seen keys
    live in the checkpointed state store and so survive restarts.
    """
    once = lines.select("source", "line_no", "value").dropDuplicates(["source", "line_no"])

    def sink(batch: DataFrame, epoch: int) -> None:
        # The executors hold the batch until both tables are written; only the quarantine needs whole lines.
        whole = F.when(F.col("status_code").isNull(), F.col("value"))
        parsed = parsed_log(batch).select("source", "line_no", "hour", "url", "status_code", whole.alias("value")).persist()
        write_epoch(
            parsed.where(F.col("status_code").isNotNull()).select("source", "line_no", "hour", "url", "status_code"),
            requests_table,
            epoch,
        )
        write_epoch(
            parsed.where(F.col("status_code").isNull()).select("source", "line_no", "value"), quarantine_table, epoch
        )
        parsed.unpersist()

    return _start(once, sink, checkpoint, "append", available_now)


def ingested_tables(spark: SparkSession, requests_table: str, quarantine_table: str) -> tuple[DataFrame, DataFrame]:
    """The request and quarantine tables loaded by :func:`start_ingest`."""
    requests = read_epochs(
        spark, requests_table, "source string, line_no bigint, hour int, url string, status_code int"
    ).drop("epoch")
    quarantine = read_epochs(spark, quarantine_table, "source string, line_no bigint, value string").drop("epoch")
    return requests, quarantine


def start_failure_alerts(
    lines: DataFrame, table: str, checkpoint: str, status: str = "404", least: int = 3, delay: str = "7 days", available_now: bool = False
) -> StreamingQuery:
    """Raise an alert for each UTC hour and URL with at least ``least`` requests that ended in ``status``.

    Lines may come late: an hour is settled once a request stamped ``delay`` after
    its end has arrived. Its alerts are then written once and its state is dropped,
    as are the seen line numbers. Later lines of that hour are ignored. A month of
    busy hours may not fit the executors' memory; keep the state on disk with
    ``spark.sql.streaming.stateStore.providerClass`` set to Spark's RocksDB provider.
    """
    # Every request moves the clock, so the others are only left out after the copies.
    requests = request_times(lines).withWatermark("at", delay).dropDuplicates(["source", "line_no", "at"])
    counts = (
        requests.where(F.col("status") == status)
        .groupBy(F.window("at", "1 hour").alias("hour"), "url")
        .agg(F.count(F.lit(1)).alias("failures"))
        .where(F.col("failures") >= least)
        .select(F.col("hour.start").alias("hour"), "url", "failures")
    )
    return _start(counts, lambda df, epoch: write_epoch(df, table, epoch), checkpoint, "append", available_now)


def failure_alerts_table(spark: SparkSession, table: str) -> DataFrame:
    """All alerts that :func:`start_failure_alerts` has raised."""
    return read_epochs(spark, table, "hour timestamp, url string, failures bigint").drop("epoch")

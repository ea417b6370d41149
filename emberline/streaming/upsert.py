"""Per-file hourly counts kept in a stored table where reprocessing a file replaces its rows.

Each processing of a batch of files writes its counts as a new version under
``<table>/source=<file>/version=<v>``; readers keep, per file, only the newest
version. Replacing therefore never deletes or rewrites earlier files, and a
reprocessed file can never be counted twice.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.logs import log_hour
from emberline.operators.iteration import _fs, new_run_id


def upsert_hourly_counts(lines: DataFrame, table: str) -> str:
    """Count lines per (source, hour) and store them as the newest version of each source.

    ``lines`` holds every row of the files being processed (``source`` and
    ``value``). Returns the version written.
    """
    version = f"{time.time_ns():020d}-{new_run_id()}"
    counts = lines.select("source", log_hour("value").alias("hour")).groupBy("source", "hour").agg(
        F.count(F.lit(1)).alias("count")
    )
    counts.withColumn("version", F.lit(version)).write.mode("append").partitionBy("source", "version").parquet(table)
    return version


def hourly_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored ``source, hour, count`` rows, newest version of every source."""
    fs, hpath = _fs(spark, table)
    if not fs.exists(hpath):
        return spark.createDataFrame([], "source string, hour int, count bigint")
    rows = spark.read.schema("hour int, count bigint, source string, version string").parquet(table)
    newest = rows.groupBy("source").agg(F.max("version").alias("version"))
    return rows.join(newest, ["source", "version"]).select("source", "hour", "count")



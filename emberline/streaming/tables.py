"""Idempotent micro-batch tables for streaming sinks without a table format.

Each micro-batch is written to ``<table>/epoch=N/attempt=<id>``. A batch whose
epoch already has a committed attempt is skipped, so a batch replayed after a
restart never lands twice, and nothing is ever deleted or overwritten. A crashed
write leaves only Spark's hidden ``_temporary`` folder, which readers ignore.
Readers resolve the table they need from the epochs: appended rows are read as
they are, and upserted keys take their value from the latest epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.operators.iteration import _fs, new_run_id


def epoch_committed(spark: SparkSession, table: str, epoch: int) -> bool:
    """True when some attempt of ``epoch`` in ``table`` committed."""
    fs, hpath = _fs(spark, f"{table.rstrip('/')}/epoch={epoch}")
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        if status.isDirectory() and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            return True
    return False


def write_epoch(batch: DataFrame, table: str, epoch: int) -> None:
    """Write one micro-batch unless its epoch is already committed."""
    spark = batch.sparkSession
    if epoch_committed(spark, table, epoch):
        return
    batch.write.parquet(f"{table.rstrip('/')}/epoch={epoch}/attempt={new_run_id()}")


def read_epochs(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All committed rows of ``table`` with their ``epoch`` (empty if none yet)."""
    fs, hpath = _fs(spark, table)
    if not fs.exists(hpath):
        return spark.createDataFrame([], f"{schema}, epoch int")
    # Attempts of one epoch carry identical rows; read the first that committed.
    marks = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(hpath, "epoch=*/attempt=*/_SUCCESS"))
    first: dict[str, str] = {}
    for path in sorted(mark.getPath().getParent().toString() for mark in marks):
        first.setdefault(path.rpartition("/")[0], path)
    if not first:
        return spark.createDataFrame([], f"{schema}, epoch int")
    reader = spark.read.schema(f"{schema}, epoch int, attempt string").option("basePath", table)
    return reader.parquet(*first.values()).drop("attempt")


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, the row from the newest epoch that wrote it."""
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "epoch")

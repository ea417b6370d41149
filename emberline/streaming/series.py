"""Per-sensor slopes kept correct while readings arrive, late rows included.

Every micro-batch is appended to a readings store (an idempotent epoch table).
For each sensor the batch touches, only the tail of its series can change:
the points from the last one before the batch's earliest reading onwards. The
sink counts the points ahead of that tail, recomputes the tail's slopes with
the batch :func:`emberline.operators.timeseries.finite_difference`
(distributed positions, so a hot sensor is not held by one task), shifts
their positions by that count and writes them as the epoch's slopes. A point
never leaves a series, so each position's newest write is its current slope;
readers keep, per ``(sensor_id, pos)``, the row of the newest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline.operators.timeseries import finite_difference
from emberline.streaming.tables import epoch_committed, latest_per_key, read_epochs, write_epoch

READING_SCHEMA = "sensor_id string, t double, v double, arrived timestamp_ntz"
SLOPE_SCHEMA = "sensor_id string, pos bigint, t double, slope double"


def revised_slopes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Slopes whose value or position may change when ``batch`` joins ``stored``.

    ``stored`` already holds the batch rows. Returns ``sensor_id, pos, t, slope``
    for every point after the last point that precedes the batch's earliest
    reading of the same sensor.
    """
    earliest = batch.groupBy("sensor_id").agg(F.min("t").alias("_t_new"))
    touched = stored.join(earliest, "sensor_id")
    before = touched.where(F.col("t") < F.col("_t_new"))
    # Per sensor: the time of the last earlier point, and how many points come
    # strictly before that time.
    anchor = before.groupBy("sensor_id").agg(F.max("t").alias("_t_anchor"))
    counted = (
        touched.join(anchor, "sensor_id", "left")
        .groupBy("sensor_id")
        .agg(
            F.first("_t_anchor", ignorenulls=True).alias("_t_anchor"),
            F.count_if(F.col("_t_anchor").isNotNull() & (F.col("t") < F.col("_t_anchor"))).alias("_ahead"),
        )
    )
    tail = touched.join(counted, "sensor_id").where(
        F.col("_t_anchor").isNull() | (F.col("t") >= F.col("_t_anchor"))
    )
    slopes = finite_difference(tail.select("sensor_id", "t", "v", "arrived"), keys=["sensor_id"], tiebreak=["arrived"])
    return slopes.join(counted.select("sensor_id", "_ahead"), "sensor_id").select(
        "sensor_id", (F.col("pos") + F.col("_ahead")).alias("pos"), "t", "slope"
    )


def start_slopes(
    readings: DataFrame, store: str, slopes_table: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Maintain per-sensor slopes over the readings stream."""

    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("sensor_id", "t", "v", F.col("arrived").cast("timestamp_ntz").alias("arrived"))
        write_epoch(rows, store, epoch)
        if epoch_committed(spark, slopes_table, epoch):
            return
        # Only readings up to this epoch, so a replayed batch recomputes the
        # same slopes it wrote before.
        stored = read_epochs(spark, store, READING_SCHEMA).where(F.col("epoch") <= epoch)
        new = stored.where(F.col("epoch") == epoch).drop("epoch")
        write_epoch(revised_slopes(stored.drop("epoch"), new), slopes_table, epoch)

    writer = readings.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def slopes_table(spark: SparkSession, table: str) -> DataFrame:
    """Current slopes: for each ``(sensor_id, pos)``, the row of the newest epoch."""
    rows = read_epochs(spark, table, SLOPE_SCHEMA)
    return latest_per_key(rows, ["sensor_id", "pos"]).select("sensor_id", "pos", "t", "slope")

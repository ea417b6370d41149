"""Line-oriented text sources: log files and stop-word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of the text files at ``path``, as ``value``.

    Only a line feed ends a line, so carriage returns and trailing blanks stay
    part of the value; empty lines are kept. Files of any size are split across
    tasks by the text reader.
    """
    return spark.read.option("lineSep", "\n").text(path)


def read_stopwords(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Distinct lines of a stop-word file as ``word``, neither trimmed nor lower-cased."""
    return read_lines(spark, path).select("value").distinct().withColumnRenamed("value", "word")


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one column as UTF-8 text, one value per line (line feed separated)."""
    df.select(column).write.mode("overwrite").option("lineSep", "\n").text(path)

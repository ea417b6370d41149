"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table (doc_id, text, lang, source, n_chars) in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")

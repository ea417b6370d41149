"""Tables written between the steps of a job, on storage that the whole cluster shares.

A written table cuts the lineage, so what follows only reads files that outlive any
executor, and Spark plans with its real size. (After ``checkpoint()`` it goes on
multiplying old estimates, which stalls loops of joins after some ten rounds.)
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.iteration import checkpoint_root, delete_path


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder below the checkpoint directory, and read back."""
    return _written(df, f"{checkpoint_root(df.sparkSession).rstrip('/')}/saved/{uuid.uuid4().hex}")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that saves tables until the block ends, when all of them are deleted.

    What the block returns must be saved with :func:`saved`, as it is read later.
    """
    folder = f"{checkpoint_root(spark).rstrip('/')}/scratch/{uuid.uuid4().hex}"
    try:
        yield lambda df: _written(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        delete_path(spark, folder)

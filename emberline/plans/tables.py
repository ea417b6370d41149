"""Loading the input tables and choosing output folders for the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.iteration import new_run_id, state_dir_for


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def job_state(spark: SparkSession, job: str, folder: str, *params: object) -> str:
    """Stable per-input state folder: a stopped run over the same input files resumes there."""
    return state_dir_for(spark, job, folder, *_input_files(spark, folder), *params)


def _input_files(spark: SparkSession, folder: str) -> list[str]:
    """Name, size and time of every table in ``folder``, and of the files in it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    tables = list(fs.listStatus(path))
    parts = [part for table in tables if table.isDirectory() for part in fs.listStatus(table.getPath())]
    return sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in tables + parts)


def fresh_output(spark: SparkSession, job: str, folder: str, *params: object) -> str:
    """A new output folder for one run, never shared with another run."""
    return f"{state_dir_for(spark, job, folder, *params)}/run-{new_run_id()}"

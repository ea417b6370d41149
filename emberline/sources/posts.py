"""Posts stored as headerless CSV with six positional fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.relational import lenient_int

POST_FIELDS = ["target", "id", "date", "flag", "user", "text"]
RAW_SCHEMA = ", ".join(f"{f} string" for f in POST_FIELDS)


def read_posts(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read posts by position; ``target`` becomes an int, the rest stay strings.

    Quoted fields may span lines and contain doubled quotes; no field is
    trimmed. An unquoted empty field is null and a quoted empty field ("") is
    an empty string, so both survive a round trip written by :func:`write_posts`.
    """
    raw = (
        spark.read.schema(RAW_SCHEMA)
        .option("header", "false")
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.select(lenient_int(F.col("target")).alias("target"), *POST_FIELDS[1:])


def write_posts(df: DataFrame, path: str) -> None:
    """Write posts as headerless CSV.

    Fields holding a quote, comma or line break are quoted with doubled inner
    quotes; an empty string is written as ``""`` and a null as an empty field,
    so :func:`read_posts` tells them apart.
    """
    (
        df.select(*[F.col(c).cast("string") for c in POST_FIELDS])
        .write.mode("overwrite")
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", '""')
        .csv(path)
    )

"""Projections, filters and SQL over small record types: line counts, people, views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INT_MIN, INT_MAX = -2147483648, 2147483647


def lenient_int(text: Column) -> Column:
    """An int from text: a decimal literal (white space trimmed) truncated toward zero.

    Anything else, or a value outside the int range, gives null rather than
    an error.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    # Casting rounds, so digits beyond the decimal's scale are cut off first.
    value = F.regexp_replace(trimmed, r"(\.[0-9]{17})[0-9]+\z", "$1").try_cast("decimal(38,18)")
    in_range = (value > F.lit(INT_MIN - 1)) & (value < F.lit(INT_MAX + 1))
    # A decimal cast to int goes through a double, which rounds 17.99999999999999999 up.
    whole = F.when(value < 0, F.ceil(value)).otherwise(F.floor(value))
    return F.when(trimmed.rlike(DECIMAL_LITERAL) & in_range, whole.cast("int")).cast("int")


def count_lines_containing(lines: DataFrame, needles: Sequence[str] = ("a", "b")) -> DataFrame:
    """``needle, n_lines``: lines containing each literal needle (case-sensitive).

    One pass over the lines computes every count; the result has one row per
    needle even when its count is 0.
    """
    counts = lines.agg(
        *[F.count_if(F.col("value").contains(F.lit(n))).alias(f"c{i}") for i, n in enumerate(needles)]
    )
    pairs = F.array(
        *[F.struct(F.lit(n).alias("needle"), F.col(f"c{i}").cast("long").alias("n_lines")) for i, n in enumerate(needles)]
    )
    return counts.select(F.inline(pairs))


def conform_people(people: DataFrame) -> DataFrame:
    """``name string, age int`` from ``name, age_text`` with the lenient int rule."""
    return people.select(F.col("name").cast("string").alias("name"), lenient_int(F.col("age_text")).alias("age"))


def filter_adults(people: DataFrame, min_age: int = 18) -> DataFrame:
    """People whose (non-null) age is at least ``min_age``."""
    return people.where(F.col("age") >= F.lit(min_age))


def query_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)


def conform(df: DataFrame, schema: str | dict[str, str]) -> DataFrame:
    """Cast the named columns to a record type with lenient casts.

    ``schema`` is a DDL string (``"name string, age int"``) or a mapping of
    column to type. Integral targets use :func:`lenient_int` semantics for
    text (``"18.9"`` gives 18); other casts give null instead of failing. A
    missing column is an error; other columns are kept.
    """
    from pyspark.sql.types import IntegralType, StructType

    if isinstance(schema, str):
        parsed = StructType.fromDDL(schema)
        targets = {f.name: f.dataType for f in parsed.fields}
    else:
        targets = {k: v for k, v in schema.items()}
    missing = [c for c in targets if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    cols = {}
    for name, dtype in targets.items():
        c = F.col(name)
        if isinstance(dtype, IntegralType):
            cols[name] = F.when(lenient_int(c.cast("string")).isNotNull(), lenient_int(c.cast("string")).try_cast(dtype))
        else:
            cols[name] = c.try_cast(dtype)
    return df.withColumns(cols)

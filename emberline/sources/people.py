"""Person records in JSON: flat JSON Lines people, nested phone books, and a generator.

Flat records keep the raw ``age`` value as text, exactly as written in the
line, so that conforming it to an int is a separate, lenient step (see
:func:`emberline.operators.relational.conform_people`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.sources.text import read_lines

# A JSON number literal following an "age" key at any depth, captured as written.
AGE_NUMBER = r'"age"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'

PHONEBOOK_SCHEMA = "id bigint, name string, phones array<struct<number:string,model:string>>"


def parse_person_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """``name, age_text`` from JSON Lines text, one row per non-blank line.

    A line that is not one valid JSON object gives a row of nulls. ``name`` is
    the value of "name" when it is a JSON string. ``age_text`` is a string's
    content, a number's literal as written (``1e2`` stays ``1e2``), the JSON
    text of any other value, or null when missing or JSON null.
    """
    raw = F.col(value)
    doc = F.try_parse_json(raw)
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    name_v = F.try_variant_get(doc, "$.name", "variant")
    age_v = F.try_variant_get(doc, "$.age", "variant")
    name_type = F.schema_of_variant(name_v)
    age_type = F.schema_of_variant(age_v)
    numeric = age_type.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    # Nested objects may have an age too: the literal wanted has the top-level value.
    literals = F.regexp_extract_all(raw, F.lit(AGE_NUMBER), F.lit(1))
    age_value = F.try_variant_get(age_v, "$", "double")
    literal = F.get(F.filter(literals, lambda x: x.try_cast("double") == age_value), F.lit(0))
    age_text = (
        F.when(age_type == F.lit("STRING"), F.try_variant_get(age_v, "$", "string"))
        .when(numeric, literal)
        .when(~F.is_variant_null(age_v), F.to_json(age_v))
    )
    name = F.when(name_type == F.lit("STRING"), F.try_variant_get(name_v, "$", "string"))
    return (
        lines.where(~raw.rlike(r"^\s*$"))
        .select(
            F.when(is_object, name).cast("string").alias("name"),
            F.when(is_object, age_text).cast("string").alias("age_text"),
        )
    )


def read_person_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read JSON Lines person files as ``name, age_text``."""
    return parse_person_lines(read_lines(spark, path))


def read_json(spark: SparkSession, path: str | list[str], schema: str | None = None) -> DataFrame:
    """JSON records with an inferred (or given) schema.

    Inference sorts struct fields by name. A one-line top-level array gives
    one row per element.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write records as JSON Lines files, one object per record per line.

    Null fields are written explicitly so that a null list reads back as null
    and an empty list as empty.
    """
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def generate_people(spark: SparkSession, n: int = 100, max_phones: int = 5, seed: int = 42) -> DataFrame:
    """``n`` nested person records with ids ``0 … n-1``.

    Every value is derived from ``md5(seed:id:field)``, so the rows depend only
    on ``n`` and ``seed`` and not on how the id range is partitioned.
    """
    ids = spark.range(0, n).withColumnRenamed("id", "id")

    def h(field: F.Column | str, hex_chars: int = 8) -> F.Column:
        key = F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), field if isinstance(field, F.Column) else F.lit(field))
        return F.conv(F.substring(F.md5(key), 1, hex_chars), 16, 10).cast("long")

    syllables = F.array(*[F.lit(s) for s in ["ka", "lo", "mi", "ra", "ten", "sol", "vik", "du", "ne", "or"]])
    models = F.array(*[F.lit(s) for s in ["A1", "B2", "C3", "D4", "E5", "F6"]])
    name = F.concat(
        F.initcap(F.concat(syllables[h("n1") % 10], syllables[h("n2") % 10])),
        F.lit(" "),
        F.initcap(F.concat(syllables[h("n3") % 10], syllables[h("n4") % 10], syllables[h("n5") % 10])),
    )
    count = (h("phones") % (max_phones + 1)).cast("int")
    # sequence(0, -1) would count down, so an empty list is built explicitly.
    slots = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))

    def phone(i: F.Column) -> F.Column:
        tag = F.concat(F.lit("p"), i.cast("string"))
        digits = F.lpad((F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), tag)), 1, 10), 16, 10).cast("long") % 10_000_000_000).cast("string"), 10, "0")
        number = F.concat_ws("-", F.substring(digits, 1, 3), F.substring(digits, 4, 3), F.substring(digits, 7, 4))
        model_i = (F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.concat(tag, F.lit("m")))), 1, 8), 16, 10).cast("long") % 6).cast("int")
        return F.struct(number.alias("number"), models[model_i].alias("model"))

    return ids.select("id", name.alias("name"), F.transform(slots, phone).alias("phones"))

"""Nested person-record jobs bound to the ``phonebook`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import contacts
from emberline.operators.relational import query_view
from emberline.plans.tables import fresh_output, table
from emberline.sources.people import PHONEBOOK_SCHEMA, generate_people as generate, read_json, write_json


def people_view(spark: SparkSession, folder: str) -> DataFrame:
    """Write the phone book as JSON, read it back with inference, select through a view."""
    out = fresh_output(spark, "people_view", folder)
    write_json(table(spark, folder, "phonebook"), out)
    return query_view(spark, read_json(spark, out), "people", "SELECT * FROM people")


def write_people_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the phone book as JSON Lines and read the folder back with its schema."""
    out = fresh_output(spark, "write_people_json", folder)
    write_json(table(spark, folder, "phonebook"), out)
    return read_json(spark, out, schema=PHONEBOOK_SCHEMA)


def generate_people(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """As many generated people as the phone book has rows, written as JSON and read back."""
    n = table(spark, folder, "phonebook").count()
    out = fresh_output(spark, "generate_people", folder, n, seed)
    write_json(generate(spark, n=n, seed=seed), out)
    return read_json(spark, out, schema=PHONEBOOK_SCHEMA)


def shared_phone_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Phone book entries that are likely the same household or firm, as they share numbers."""
    return contacts.shared_phone_groups(table(spark, folder, "phonebook"))


# DuckDB SQL stating the expected result, over a view named phonebook.
SHARED_PHONE_GROUPS_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT id, regexp_replace(p.number, '[^0-9]', '', 'g') AS number
                     FROM (SELECT id, unnest(phones) AS p FROM phonebook)),
     near AS (SELECT DISTINCT a.id, b.id AS other FROM n a JOIN n b ON a.number = b.number AND a.number <> ''),
     reached AS (SELECT id, id AS other FROM phonebook UNION SELECT r.id, n.other FROM reached r JOIN near n ON r.other = n.id)
SELECT id, min(other) AS group_id, count(*) AS size FROM reached GROUP BY id
"""

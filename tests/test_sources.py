"""Text, JSON and CSV sources and sinks, the person records and the generator."""

import json

import pytest

from emberline.operators.relational import conform_people, count_lines_containing, filter_adults, query_view
from emberline.sources.people import PHONEBOOK_SCHEMA, generate_people, parse_person_lines, read_json, write_json
from emberline.sources.posts import read_posts, write_posts
from emberline.sources.text import read_lines, read_stopwords, write_lines


def test_count_lines_containing(spark):
    lines = spark.createDataFrame([("this is aaa text file",), ("that i use to test bbb.",), ("ABC",)], "value string")
    got = {r.needle: r.n_lines for r in count_lines_containing(lines).collect()}
    assert got == {"a": 2, "b": 1}
    none = {r.needle: r.n_lines for r in count_lines_containing(lines.limit(0)).collect()}
    assert none == {"a": 0, "b": 0}


def test_text_round_trip_keeps_blanks_and_repeats(spark, scratch):
    values = ["a", "", "a", "  trailing  ", "carriage\rreturn", "ünï"]
    df = spark.createDataFrame([(v,) for v in values], "value string").repartition(3)
    write_lines(df, "value", f"{scratch}/t")
    assert sorted(r.value for r in read_lines(spark, f"{scratch}/t").collect()) == sorted(values)


def test_stopwords_are_distinct_lines_as_written(spark, scratch):
    words = ["the", "The", "is ", "", "the"]
    write_lines(spark.createDataFrame([(w,) for w in words], "word string"), "word", f"{scratch}/s")
    assert sorted(r.word for r in read_stopwords(spark, f"{scratch}/s").collect()) == sorted({"the", "The", "is ", ""})


# Made-up person lines covering the lenient age rule.
PEOPLE = [
    ('{"name":"p1","age":17}', "p1", "17", 17),
    ('{"name":"p2","age":18}', "p2", "18", 18),
    ('{"name":"p3","age":"42"}', "p3", "42", 42),
    ('{"name":"p4","age":"18.9"}', "p4", "18.9", 18),
    ('{"name":"p5","age":"x"}', "p5", "x", None),
    ('{"name":"p6"}', "p6", None, None),
    ('{"age":1e2,"name":"p7"}', "p7", "1e2", 100),
    ('{"name":"p8","age":" 42"}', "p8", " 42", 42),
    ('{"name":"p9","age":-3.7}', "p9", "-3.7", -3),
    ('{"name":"p10","age":99999999999}', "p10", "99999999999", None),
    ('{"name":7,"age":null}', None, None, None),
    ('{"name":"p12","age":3', None, None, None),
    ('{"parent":{"age":50},"name":"p13","age":7}', "p13", "7", 7),
    ('{"name":"p14","age":17.9999999999999999999}', "p14", "17.9999999999999999999", 17),
]


def test_person_lines_parse_and_conform(spark):
    lines = spark.createDataFrame([(p[0],) for p in PEOPLE] + [("   ",), ("",)], "value string")
    parsed = parse_person_lines(lines)
    assert sorted(parsed.collect(), key=repr) == sorted([(p[1], p[2]) for p in PEOPLE], key=repr)
    conformed = conform_people(parsed)
    assert sorted(conformed.collect(), key=repr) == sorted([(p[1], p[3]) for p in PEOPLE], key=repr)
    adults = sorted((r.name, r.age) for r in filter_adults(conformed).collect())
    assert adults == [("p2", 18), ("p3", 42), ("p4", 18), ("p7", 100), ("p8", 42)]


def test_posts_csv_round_trip(spark, scratch):
    # Made-up posts with awkward text.
    rows = [
        ("4", "1", "Fri Aug 01 13:05:00 UTC 2025", "NO_QUERY", "u", 'say "hi"\nthere,\tok '),
        (" 4", "2", "", "q", "u", ""),
        ("4.0", "3", None, "q", "u", None),
        ("x", "4", "d", "q", "u", " lead"),
        (None, "5", "d", "q", "u", "ünï 😀"),
    ]
    df = spark.createDataFrame(rows, "target string, id string, date string, flag string, user string, text string")
    write_posts(df.repartition(2), f"{scratch}/p")
    got = sorted(read_posts(spark, f"{scratch}/p").collect(), key=lambda r: r.id)
    assert [r.target for r in got] == [4, 4, 4, None, None]
    assert [r.text for r in got] == [rows[0][5], "", None, " lead", "ünï 😀"]
    assert [r.date for r in got] == [rows[0][2], "", None, "d", "d"]


def test_json_round_trip_keeps_nulls_and_empty_lists(spark, scratch):
    rows = [(0, "A", []), (1, None, None), (2, "B" * 5000, [("1", None), ("1", None), (None, "m")])]
    df = spark.createDataFrame(rows, PHONEBOOK_SCHEMA)
    write_json(df, f"{scratch}/j")
    back = read_json(spark, f"{scratch}/j", schema=PHONEBOOK_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = query_view(spark, read_json(spark, f"{scratch}/j"), "people", "SELECT * FROM people")
    assert [f.name for f in inferred.schema["phones"].dataType.elementType.fields] == ["model", "number"]


def test_generator_is_reproducible_under_any_partitioning(spark):
    a = generate_people(spark, n=500, seed=42)
    b = generate_people(spark, n=500, seed=42).repartition(7)
    rows = sorted(a.collect())
    assert rows == sorted(b.collect())
    assert [r.id for r in rows] == list(range(500))
    counts = {len(r.phones) for r in rows}
    assert counts == set(range(6))
    assert all(r.name and all(p.number and p.model for p in r.phones) for r in rows)
    assert sorted(generate_people(spark, n=500, seed=7).collect()) != rows


def test_generator_with_zero_rows(spark):
    assert generate_people(spark, n=0).count() == 0


def test_generated_people_survive_json(spark, scratch):
    df = generate_people(spark, n=50, seed=1)
    write_json(df, f"{scratch}/g")
    assert sorted(read_json(spark, f"{scratch}/g", schema=PHONEBOOK_SCHEMA).collect()) == sorted(df.collect())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_phonebook_round_trip(spark, data_dir, sf):
    from emberline.plans import people

    folder = f"{data_dir}/{sf}"
    src = sorted(spark.read.parquet(f"{folder}/phonebook.parquet").collect())
    assert sorted(people.write_people_json(spark, folder).collect()) == src
    view = people.people_view(spark, folder)
    # Inferred schemas sort the fields of a struct by name.
    key = lambda r: json.dumps(r.asDict(recursive=True), sort_keys=True)
    assert sorted(map(key, view.collect())) == sorted(map(key, src))


def test_generic_conform_casts_leniently(spark):
    from emberline.operators.relational import conform

    df = spark.createDataFrame([("a", "18.9", "x"), ("b", "nope", "1.5")], "name string, age string, score string")
    got = conform(df, "age int, score double").collect()
    assert [(r.name, r.age, r.score) for r in got] == [("a", 18, None), ("b", None, 1.5)]
    with pytest.raises(ValueError):
        conform(df, "missing int")

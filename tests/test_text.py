"""Tokens, frequencies, TF-IDF and the concept analysis."""

import math

import numpy as np
import pytest
from emberline.operators.text import TextModel
from emberline.plans import text as plans
from helpers import assert_same_rows, duck

# Made-up posts and stop words.
POSTS = [("1", "The cat cat sat"), ("2", "cat DOG 42"), ("3", "the dog is here!"), ("4", "@bob #tag a1 café"), ("5", "cat")]


@pytest.fixture()
def corpus(spark):
    posts = spark.createDataFrame([(i, t) for i, t in POSTS], "id string, text string")
    stop = spark.createDataFrame([("the",), ("is",)], "word string")
    return posts, stop


def test_tokens_and_weights(spark, corpus):
    m = TextModel(*corpus, size=2000, order="rarest")
    toks = {r.doc_id: r.tokens for r in m.tokens.collect()}
    assert toks == {"1": ["cat", "cat", "sat"], "2": ["cat", "dog", "42"], "3": ["dog"], "4": [], "5": ["cat"]}
    df = {r.term: r.df for r in m.df.collect()}
    assert df == {"42": 1, "cat": 3, "dog": 2, "sat": 1}
    assert {r.term: r.term_id for r in m.terms().collect()} == {"42": 0, "cat": 1, "dog": 2, "sat": 3}
    w = {(r.doc_id, r.term): r.weight for r in m.weights().collect()}
    assert w == pytest.approx(
        {("1", "cat"): 0, ("1", "sat"): math.log(5) / 3 * 1, ("2", "cat"): 0, ("2", "dog"): math.log(2) / 3,
         ("2", "42"): math.log(5) / 3, ("3", "dog"): math.log(2), ("5", "cat"): 0}
    )
    vec = {r.doc_id: (r.size, r.indices, r.values) for r in m.vectors().collect()}
    assert vec["4"] == (4, [], [])
    assert vec["2"][1] == [0, 1, 2]


def test_smaller_vocabulary_keeps_weights(spark, corpus):
    rare = TextModel(*corpus, size=2, order="rarest")
    assert sorted(r.term for r in rare.vocab.collect()) == ["42", "sat"]
    freq = TextModel(*corpus, size=2, order="frequent")
    assert sorted(r.term for r in freq.vocab.collect()) == ["cat", "dog"]
    w = {(r.doc_id, r.term): r.weight for r in rare.weights().collect()}
    assert w[("1", "sat")] == pytest.approx(0.536479, abs=1e-6)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("tokenize", plans.TOKENIZE_SQL),
        ("term_frequencies", plans.TERM_FREQUENCIES_SQL),
        ("document_frequencies", plans.DOCUMENT_FREQUENCIES_SQL),
        ("vocabulary_rarest", plans.VOCABULARY_RAREST_SQL),
        ("vocabulary_frequent", plans.VOCABULARY_FREQUENT_SQL),
        ("inverse_document_frequencies", plans.INVERSE_DOCUMENT_FREQUENCIES_SQL),
        ("index_terms", plans.INDEX_TERMS_SQL),
        ("tfidf", plans.TFIDF_SQL),
        ("tfidf_frequent", plans.TFIDF_FREQUENT_SQL),
    ],
)
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_text_queries_match_duckdb_sql(spark, data_dir, name, sql, sf):
    folder = f"{data_dir}/{sf}"
    got = getattr(plans, name)(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    if name == "tokenize":
        got = [(r.doc_id, tuple(r.tokens)) for r in got]
        want = [(d, tuple(t)) for d, t in want]
    assert_same_rows(got, want)


def test_top_lists_are_bounded_and_ordered(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    terms = plans.top_terms_per_concept(spark, folder).collect()
    docs = plans.top_docs_per_concept(spark, folder).collect()
    assert len(terms) <= 40 and len(docs) <= 40
    for c in range(4):
        ws = [r.weight for r in sorted((r for r in terms if r.concept == c), key=lambda r: r.pos)]
        assert ws == sorted(ws, reverse=True)


def test_classifier_learns_a_separable_labelling(spark):
    from emberline.operators.classify import holdout_accuracy, polarity_predictions

    # Made-up posts whose label follows one word, so the held-out accuracy must be high.
    rows = []
    for i in range(600):
        label = (0, 2, 4)[i % 3]
        word = {0: "awful", 2: "average", 4: "lovely"}[label]
        rows.append((str(label), str(i), "d", "NO_QUERY", "u", f"the day was {word} number {i % 7}"))
    rows.append(("x", "9999", "d", "NO_QUERY", "u", "lovely"))
    posts = spark.createDataFrame(rows, "target string, id string, date string, flag string, user string, text string")
    stop = spark.createDataFrame([("the",)], "word string")
    pred = polarity_predictions(posts, stop, features=1 << 10, max_iter=30, reg=0.01)
    acc = holdout_accuracy(pred).first()
    assert acc.accuracy > 0.95
    assert pred.where("split = 'unlabelled'").count() == 1


def test_related_terms_match_all_cosines(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    weights = plans.tfidf_frequent(spark, folder).toPandas()
    a = weights.pivot_table(index="doc_id", columns="term", values=weights.columns[-1], fill_value=0.0)
    _, sigmas, v = np.linalg.svd(a.to_numpy(), full_matrices=False)
    points = (sigmas[:100, None] * v[:100]).T
    length = np.linalg.norm(points, axis=1)
    known = {t: x / n for t, x, n in zip(a.columns, points, length) if n >= 1e-9}
    got = plans.related_terms(spark, folder).toPandas()
    assert len(got) == 10 * len(known) and set(got.term) == set(known)
    assert got.similarity.to_numpy() == pytest.approx([known[t] @ known[r] for t, r in zip(got.term, got.related)], abs=1e-7)
    table = np.array(list(known.values()))
    for term, rows in list(got.sort_values("pos").groupby("term"))[::50]:
        assert rows.similarity.to_numpy() == pytest.approx(np.sort(table @ known[term])[::-1][1:11], abs=2e-6)

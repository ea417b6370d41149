"""Nearest vectors, whitening and ranked search against brute force, odd rows included."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from emberline.llm import nearest, search, whitening
from emberline.llm.vectors import whole_vectors

VECTORS = "vec_id long, embedding array<float>, score int, asked string"


def made_vectors(width: int = 7) -> list[tuple]:
    """Made-up vectors: a third are copies of one, some are scaled copies, and some cannot be used."""
    rng = random.Random(5)
    rows = [[rng.gauss(0, 0.3 + 0.1 * k) for k in range(width)] for _ in range(120)]
    rows += [rows[0]] * 60 + [[2 * x for x in rows[1]], rows[2][:3], [3000.0] * width, [0.0] * width]
    odd = [None, [], [None] * width, [math.nan] + rows[3][1:], rows[4][:-1] + [math.inf], [1e30] * width]
    found = [(3 * i - 50, row, i, "clash") for i, row in enumerate(rows + odd)]
    return found + found[:5] + [(None, rows[5], 0, None)]


def usable(rows) -> dict[int, np.ndarray]:
    fits = lambda v: v and all(x is not None and math.isfinite(x) and abs(x) < 1 << 20 for x in v)
    padded = lambda v: np.floor(256 * np.float32(v + [0.0] * (7 - len(v))).astype(float)).astype(np.int64)
    return {i: padded(v) for i, v, *_ in rows if i is not None and fits(v)}


@pytest.mark.parametrize("k,block", [(5, 16_384), (2, 20), (500, 16_384)])
def test_nearest_vectors_match_all_products(spark, k, block):
    rows = made_vectors()
    vectors = spark.createDataFrame(rows, VECTORS).repartition(5)
    known = usable(rows)
    expected = set()
    for i, v in known.items():
        if i % 2 == 0:
            best = sorted((-int(v @ w), j) for j, w in known.items() if j != i)[:k]
            expected |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    got = nearest.nearest_vectors(vectors, vectors.where("vec_id % 2 = 0"), k=k, block=block).collect()
    assert len(got) == len(expected) and {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got} == expected


def test_segment_statistics_bound_every_product():
    x = np.random.default_rng(0).normal(size=(50, 13))
    for length in (1, 2, 5, 13, 20):
        stats = nearest.segment_statistics(x, length)
        assert (stats @ stats.T >= x @ x.T - 1e-9).all()


@pytest.mark.parametrize("weighted", [False, True])
def test_whitened_vectors_match_numpy(spark, weighted):
    rows = made_vectors()
    known = [(i, v) for i, v, *_ in rows if i is None or i in usable(rows)]
    x = np.array([np.floor(256 * np.float32(v + [0.0] * (7 - len(v))).astype(float)) for _, v in known])
    fit = x if weighted else np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    size, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = np.abs((x - total / n) @ axes[:, ::-1][:, :3] / np.sqrt(size[::-1][:3]))
    deviation = ((n * x.astype(np.int64) - total.astype(np.int64)) ** 2).sum(axis=1)
    place = lambda i: (i is None, i or 0)
    expected = sorted((*place(i), c + 1, n, int(d), w[c]) for (i, _), d, w in zip(known, deviation, white) for c in range(3))
    got = whitening.whiten_vectors(spark.createDataFrame(rows, VECTORS).repartition(5), 3, weighted).collect()
    found = sorted((*place(r["vec_id"]), r["component"], r["n"], int(r["deviation"]), abs(r["whitened"])) for r in got)
    assert [r[:-1] for r in found] == [r[:-1] for r in expected]
    assert [r[-1] for r in found] == pytest.approx([r[-1] for r in expected], abs=1e-9)
    assert {r["identity_error"] for r in got} <= {got[0]["identity_error"]} and got[0]["identity_error"] < 1e-9
    assert {r["component"]: r["explained"] for r in got} == pytest.approx({c + 1: e / size.sum() for c, e in enumerate(size[::-1][:3])})


def test_equal_vectors_have_no_components(spark):
    assert whitening.whiten_vectors(spark.createDataFrame([(i, [0.5, 1.0], 0, "") for i in range(9)], VECTORS)).isEmpty()


def made_documents() -> list[tuple]:
    """Made-up texts with ties, copies, an empty and a null text, one of a single word and a very long one."""
    rng = random.Random(2)
    words = ["The", "the", "a", "übung", "Übung", "x1", "春眠", *("".join(rng.choices("abcde", k=3)) for _ in range(60))]
    prose = lambda n: "".join(w + rng.choice([" ", ", ", "\n", "-"]) for w in rng.choices(words, k=n))
    texts = [prose(rng.randint(1, 60)) for _ in range(300)]
    texts += texts[:40] + [None, "", " .", "z" * 3_000_000, prose(600_000), "the"]
    return [(i * 7 % 1000 if i else None, t, 9, "clash") for i, t in enumerate(texts)]


def brute_search(docs, items, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(terms(t))) for i, t, *_ in docs if i is not None]
    texts, tokens = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    frequency, expected = Counter(t for _, c in held for t in c), []
    for item, asked in items.items():
        scores = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * texts // tokens
            score = 0
            for term in terms(asked):
                weight = math.floor(1000 * math.log((2 * texts + 2) / (2 * frequency[term] + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        expected += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(expected)


@pytest.mark.parametrize("chunk,block", [(2_000_000, 2000), (300, 2)])
def test_ranked_search_matches_scoring_every_text(spark, monkeypatch, chunk, block):
    monkeypatch.setattr(search, "_CHUNK", chunk)
    docs = made_documents()
    items = {1: "the THE übung", 2: docs[5][1], 3: "nowhere", 4: None, 5: "", 6: docs[9][1] + " x1 x1", 7: "春眠"}
    asked = spark.createDataFrame([*items.items(), (1, items[1]), (None, "the")], "item_id int, text string")
    got = search.best_texts(spark.createDataFrame(docs, "doc_id long, text string, rank int, item string").repartition(3), asked, k=4, block=block)
    assert sorted(map(tuple, got.collect())) == brute_search(docs, items, 4)


def test_empty_tables_have_no_neighbours_components_or_matches(spark):
    none = spark.createDataFrame([], VECTORS)
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert nearest.nearest_vectors(none, none).isEmpty() and whitening.whiten_vectors(none).isEmpty()
    assert search.best_texts(docs, items).isEmpty() and search.best_texts(docs, items.limit(0)).isEmpty()


def test_vectors_of_any_length_become_rows():
    import pyarrow as pa

    column = pa.array([[1.0, 0.5], None, [-0.001], [None], []], pa.list_(pa.float32()))
    rows, x = whole_vectors(column.slice(0))
    assert rows.tolist() == [0, 2] and x.tolist() == [[256, 128], [-1, 0]]

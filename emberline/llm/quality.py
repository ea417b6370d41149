"""A quality classifier trained by co-training on two views of a page.

One classifier sees the text (hashed byte trigrams), the other what is known
about the page around it: source, language, size and layout. Each labels the
unlabelled texts it is most sure of for the other, over a few rounds. A last
fit on labelled texts that neither has seen weighs the two scores against each
other and turns them into a probability.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.textbytes import utf8

_TEXT = 1024  # hashed trigram features
_NAMES = 64  # hashed features for source and language
_KINDS = np.zeros(256, np.int64)  # 0 other, then upper case, digits, blanks, line ends, punctuation
_KINDS[65:91], _KINDS[48:58], _KINDS[32], _KINDS[10] = 1, 2, 3, 4
_KINDS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 5


def text_slots(data: np.ndarray) -> np.ndarray:
    """The feature of the trigram that starts at each byte."""
    a, b, c = data[:-2].astype(np.uint32), data[1:-1].astype(np.uint32), data[2:].astype(np.uint32)
    return (((a * np.uint32(65_599) + b) * np.uint32(65_599) + c) * np.uint32(2_654_435_761)) >> np.uint32(22)


@lru_cache(maxsize=100_000)
def _name_slot(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") % _NAMES


def page_features(data: np.ndarray, names: list[str]) -> np.ndarray:
    """Size, layout and hashed names of one page."""
    out = np.zeros(8 + _NAMES, np.float32)
    shares = np.bincount(_KINDS[data], minlength=6)[:6] / max(1, len(data))
    out[:6] = shares * 10
    out[6] = np.log1p(len(data)) / 5
    out[7] = np.log1p(len(data) / (1 + shares[4] * len(data))) / 5
    for name in names:
        out[8 + _name_slot(name)] = 1
    return out


def _names(batch: pa.RecordBatch, k: int) -> list[str]:
    return [f"{place}:{batch.column(place)[k].as_py()}" for place in (2, 3)]


def _features(batches):
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        text, page = [], []
        for k in range(len(batch)):
            own = data[offsets[k] : offsets[k + 1]]
            counts = np.bincount(text_slots(own), minlength=_TEXT) if len(own) > 2 else np.zeros(_TEXT)
            text.append((np.sqrt(counts / max(1, counts.sum()))).astype(np.float16).tobytes())
            page.append(page_features(own, _names(batch, k)).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(4), pa.array(text, pa.binary()), pa.array(page, pa.binary())],
            ["id", "label", "text", "page"],
        )


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float, begin: np.ndarray | None = None, steps: int = 150, even: bool = True) -> np.ndarray:
    """Weights of a logistic regression, the last one its constant.

    ``begin`` continues from earlier weights. With ``even`` both classes count
    alike; without it the scores are probabilities at the classes' own shares.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6) if even else 0.5
    weight = np.where(y > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32) / len(y)
    w = np.zeros(x.shape[1], np.float32) if begin is None else begin
    ahead, momentum = w, 1.0
    rate = 1 / (0.25 * float((weight * (x * x).sum(axis=1)).sum()) + penalty)
    for _ in range(steps):
        error = (1 / (1 + np.exp(-(x @ ahead))) - y) * weight
        slope = x.T @ error + penalty * np.append(ahead[:-1], 0)
        new, grown = ahead - rate * slope, (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = new + (momentum - 1) / grown * (new - w), new, grown
    return w


def co_train(text: np.ndarray, page: np.ndarray, label: np.ndarray, rounds: int = 3, share: float = 0.1, lift: float = 1.0) -> dict[str, np.ndarray]:
    """Weights of both views and of their combination; ``label`` is 1, 0, or NaN where unknown.

    ``lift`` says how many times likelier a good text was to be in the sample than
    a bad one; the combined score is a probability at the shares before sampling.
    """
    known = np.flatnonzero(~np.isnan(label))
    check, train = known[::4], known[np.arange(len(known)) % 4 != 0]
    views = {"text": text, "page": page}
    penalties = {"text": 1e-5, "page": 1e-4}
    given = {view: np.full(len(label), np.nan, np.float32) for view in views}
    for view in views:
        given[view][train] = label[train]
    weights = {}
    free = np.isnan(label)
    for turn in range(rounds + 1):
        for view, x in views.items():
            rows = ~np.isnan(given[view])
            weights[view] = fit_logistic(x[rows], given[view][rows], penalties[view], weights.get(view), 50 if turn else 150)
        if turn == rounds or not free.any():
            break
        for view, other in (("text", "page"), ("page", "text")):
            score = views[view] @ weights[view][:-1] + weights[view][-1]
            waiting = np.flatnonzero(free & np.isnan(given[other]))
            ordered = waiting[np.argsort(score[waiting], kind="stable")]
            good = label[train].mean()
            good /= good + (1 - good) * lift
            low, high = int(len(ordered) * share * (1 - good)), int(len(ordered) * share * good)
            sure_low, sure_high = ordered[:low], ordered[len(ordered) - high :]
            given[other][sure_low[score[sure_low] < -1]] = 0
            given[other][sure_high[score[sure_high] > 1]] = 1
    scores = np.stack([views[v][check] @ weights[v][:-1] + weights[v][-1] for v in ("text", "page")], axis=1)
    weights["both"] = fit_logistic(scores.astype(np.float32), label[check].astype(np.float32), 1e-3, steps=500, even=False)
    weights["both"][-1] -= np.log(lift)
    return weights


def _sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of their id."""
    total = rows.count()
    return rows.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, size / max(1, total))))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
    label_col: str = "quality",
    threshold: float = 0.5,
    max_labelled: int = 8000,
    max_unlabelled: int = 4000,
    row: Column | None = None,
) -> DataFrame:
    """One row per input row: ``id_col``, ``text_score``, ``page_score``, ``score`` and ``accepted``.

    Scores run from 0 to 1; ``score`` combines the views, and a text is accepted
    from ``threshold`` on. ``labels`` has ``id_col`` and ``label_col`` (1 good, 0
    bad, null unknown). The classifiers are fit on about ``max_labelled`` labelled
    and ``max_unlabelled`` other texts chosen by a hash of their id, whatever the
    size of the corpus; a rare class keeps up to a quarter of ``max_labelled``, or
    all its texts. Every text is scored. Null and empty texts are scored by
    their page alone. Where the labels hold fewer than 8 texts of either class,
    nothing can be learnt: all scores are null, and so is ``accepted``. Rows that
    repeat an id are each scored. ``row`` is any column of ``docs`` to return as ``row``.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("body"),
        F.col(source_col).cast("string").alias("source"),
        F.col(lang_col).cast("string").alias("lang"),
    )
    kind = dict(rows.dtypes)["id"]
    carried = [] if row is None else [row.alias("row")]
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    ).dropDuplicates(["id"])
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    common = max_labelled / max(1, sum(sizes.values()))
    rates = {label: min(1.0, max(common, max_labelled / 4 / sizes.get(label, 1))) for label in (0.0, 1.0)}
    limit = F.when(F.col("label") == 1, int((1 << 30) * rates[1.0])).otherwise(int((1 << 30) * rates[0.0]))
    chosen = known.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) < limit)
    others = _sample(rows.select("id"), max_unlabelled, 2).join(known, "id", "left_anti").distinct()
    sample = chosen.unionByName(others.withColumn("label", F.lit(None).cast("double")))
    found = (
        rows.join(sample, "id")
        .mapInArrow(_features, f"id {kind}, label double, text binary, page binary")
        .orderBy("id")
        .toArrow()
    )
    label = np.array([np.nan if x is None else x for x in found["label"].to_pylist()], np.float64)
    if min(np.sum(label == 1), np.sum(label == 0)) < 8:
        unknown = [F.lit(None).cast("double").alias(name) for name in ("text_score", "page_score", "score")]
        return docs.select(id_col, *unknown, F.lit(None).cast("boolean").alias("accepted"), *carried)
    stack = lambda name, form: np.stack([np.frombuffer(x.as_buffer(), form) for x in found[name]]).astype(np.float32)
    text, page = stack("text", np.float16), stack("page", np.float32)
    weights = co_train(text, page, label, lift=rates[1.0] / rates[0.0])

    def score(batches):
        probability = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            z = np.zeros((len(batch), 2))
            for k in range(len(batch)):
                own = data[offsets[k] : offsets[k + 1]]
                if len(own) > 2:
                    counts = np.bincount(text_slots(own), minlength=_TEXT)
                    z[k, 0] = np.sqrt(counts / counts.sum()) @ weights["text"][:-1]
                z[k, 1] = page_features(own, _names(batch, k)) @ weights["page"][:-1]
            z += (weights["text"][-1], weights["page"][-1])
            both = probability(z @ weights["both"][:-1] + weights["both"][-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.float64()) for x in (*probability(z).T, both)), pa.array(both >= threshold), *batch.columns[4:]],
                ["id", "text_score", "page_score", "score", "accepted", *batch.schema.names[4:]],
            )

    asked = docs.select(
        F.col(id_col), F.col(text_col), F.col(source_col).cast("string"), F.col(lang_col).cast("string"), *carried
    ).toDF("id", "body", "source", "lang", *(["row"] if carried else []))
    schema = f"id {kind}, text_score double, page_score double, score double, accepted boolean"
    schema += f", row {dict(asked.dtypes)['row']}" if carried else ""
    return asked.mapInArrow(score, schema).withColumnRenamed("id", id_col)


def accepted_texts(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that :func:`quality_scores` rejects, all columns unchanged.

    Where too few labels are known to judge them, all rows stay.
    """
    return quality_scores(docs, labels, row=F.struct("*"), **options).where(F.coalesce("accepted", F.lit(True))).select("row.*")

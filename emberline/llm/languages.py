"""Language identification by mixtures: which languages a text holds, and how much of each.

A model holds the log-probability of hashed letter trigrams in each language.
Expectation-maximisation over a text's words estimates the share of every
language; then the text is fit again with only its one, two or more strongest
languages, and the set with the best likelihood after a penalty for its size
is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.textbytes import groups_of_texts, utf8

_SLOTS = 1 << 15
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # log-probabilities, one row per slot and one column per language


def _trigrams(column: pa.Array, first: int, last: int, data: np.ndarray, offsets: np.ndarray):
    """Slots of all trigrams around a letter in texts ``first`` to ``last``, and where words start.

    Returns the slots, the position in them at which each word starts, and the
    number of words that start before each text.
    """
    bounds = offsets[first : last + 1] - offsets[first]
    region = data[offsets[first] : offsets[last]]
    padded = np.zeros(len(region) + last - first + 2, np.int64)
    at = np.arange(len(region)) + np.repeat(np.arange(last - first), np.diff(bounds)) + 1
    letter = _LETTER[region]
    padded[at] = np.where(letter, region, 0)
    centre = at[letter]
    slots = ((padded[centre - 1] * 65_599 + padded[centre]) * 65_599 + padded[centre + 1]) * 2_654_435_761 >> 17 & (_SLOTS - 1)
    opens = np.flatnonzero(padded[centre - 1] == 0)
    texts = np.searchsorted(centre[opens], bounds + np.arange(last - first + 1) + 1)
    return slots, opens, texts


def _counts(languages: list[str]):
    place = {name: k for k, name in enumerate(languages)}

    def run(batches):
        total = np.zeros((len(languages), _SLOTS), np.int64)
        for batch in batches:
            data, offsets = utf8(pc.utf8_lower(batch.column(0)))
            names = batch.column(1).to_pylist()
            for k, name in enumerate(names):
                slots, _, _ = _trigrams(batch.column(0), k, k + 1, data, offsets)
                total[place[name]] += np.bincount(slots, minlength=_SLOTS)
        lang, slot = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(slot), pa.array(total[lang, slot])], ["lang", "slot", "n"])

    return run


def learn_languages(texts: DataFrame, text_col: str = "text", lang_col: str = "lang", max_texts: int = 5_000) -> LanguageModel:
    """Learn from about ``max_texts`` texts of each language, chosen by a hash of the text.

    A language with fewer is learnt from all its texts. Nulls are skipped. Repeated texts are chosen or left out together.
    """
    known = texts.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    limits = [F.when(F.col("lang") == name, int(max_texts / n * (1 << 30))) for name, n in sizes.items() if n > max_texts]
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.coalesce(*limits, F.lit(1 << 30)))
    counted = chosen.mapInArrow(_counts(languages), "lang long, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    table = np.full((_SLOTS, max(1, len(languages))), 0.5)
    table[found["slot"].to_numpy(), found["lang"].to_numpy()] += found["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _mixtures(odds: np.ndarray, cuts: np.ndarray, allowed: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages and the log-likelihood of each text.

    ``odds`` holds each word's likelihoods, scaled to at most 1; the words of text
    ``k`` start at ``cuts[k]``. No text may be without words.
    """
    words = np.diff(np.append(cuts, len(odds)))
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(steps):
        joint = odds * np.repeat(shares, words, axis=0)
        total = joint.sum(axis=1, keepdims=True) + 1e-30
        shares = np.add.reduceat(joint / total, cuts, axis=0) / words[:, None]
        shares *= allowed
    total = (odds * np.repeat(shares, words, axis=0)).sum(axis=1) + 1e-30
    return shares, np.add.reduceat(np.log(total), cuts)


def language_mix(odds: np.ndarray, cuts: np.ndarray, most: int, steps: int = 6) -> np.ndarray:
    """Shares of the languages in the set that explains each text best."""
    every = np.ones((len(cuts), odds.shape[1]), np.float32)
    full, _ = _mixtures(odds, cuts, every, steps)
    order = np.argsort(-full, axis=1, kind="stable")
    words = np.diff(np.append(cuts, len(odds)))
    best, best_score = full, np.full(len(cuts), -np.inf)
    for size in range(1, min(most, odds.shape[1]) + 1):
        allowed = np.zeros_like(every)
        np.put_along_axis(allowed, order[:, :size], 1, axis=1)
        shares, fit = _mixtures(odds, cuts, allowed, steps if size > 1 else 0)
        score = fit - (size - 1) * (1 + np.log(words))
        better = score > best_score
        best = np.where(better[:, None], shares, best)
        best_score = np.where(better, score, best_score)
    return best


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", most: int = 3) -> DataFrame:
    """One row per input row: ``id_col``, ``lang_pred``, ``score`` and ``languages``.

    ``languages`` maps each language found in the text, at most ``most``, to its
    share of the words; ``lang_pred`` is the largest and ``score`` its share. Texts
    that are null or have no letter are ``und`` with score 0, as are all texts when
    the model knows no language. Repeated rows each get a row.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    kind = dict(rows.dtypes)["id"]
    names = np.array(model.languages + ["und"], object)

    def run(batches):
        for batch in batches:
            lettered = pc.match_substring_regex(batch.column(1), r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            data, offsets = utf8(pc.utf8_lower(batch.column(1)))
            shares = np.zeros((len(batch), model.table.shape[1]), np.float32)
            for first, last in groups_of_texts(offsets, 1 << 20):
                slots, opens, texts = _trigrams(batch.column(1), first, last, data, offsets)
                filled = np.flatnonzero(np.diff(texts))
                if len(filled):
                    word = np.add.reduceat(model.table[slots], opens, axis=0)
                    odds = np.exp(word - word.max(axis=1, keepdims=True))
                    shares[first + filled] = language_mix(odds, texts[filled], most)
            if not model.languages:
                lettered[:] = False
            top = np.where(lettered, shares.argmax(axis=1), len(model.languages))
            found = [
                [(names[j], float(row[j])) for j in np.flatnonzero(row > 0)] if known else [] for row, known in zip(shares, lettered)
            ]
            score = np.clip(np.where(lettered, shares.max(axis=1), 0), 0, 1).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[top], pa.string()), pa.array(score), pa.array(found, pa.map_(pa.string(), pa.float64()))],
                ["id", "lang_pred", "score", "languages"],
            )

    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double, languages map<string, double>").withColumnRenamed("id", id_col)

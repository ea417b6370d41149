"""Near-duplicate texts: every pair whose word shingles reach a Jaccard similarity.

Two sets that are similar enough share a shingle among the first few of each, in any
order that is the same for all texts. Here the rare shingles come first, so texts that
only have common phrases between them seldom meet. Each of these first shingles is a
join key.

Texts with equal sets are one vertex. Links are then found in several passes. In
each, every shared key chooses one of its texts, and every other text is compared
with the nearest of those that its keys chose. This joins up large families in a few
passes over ever fewer texts. Once a pass adds little, all texts that share a key and
are still apart are compared. Sketches, in which each shingle flips one bit, rule out nearly
all pairs that are no links; what passes is compared by its shingles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.textbytes import RangeHash, groups_of_texts, mix, utf8
from emberline.operators.components import connected_components
from emberline.operators.scratch import saved, scratch

_COARSE = 8  # 64-bit words of the coarse sketch
_BLOCK_ROWS = 2000  # texts of one shared key that one task compares with the others
_COMMON = 1 << 20  # most frequent shingles whose counts are known to all tasks
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    data, offsets = utf8(column)
    for first, last in groups_of_texts(offsets, 1 << 20):
        region = _LOWER[data[offsets[first] : offsets[last]]]
        bounds = offsets[first : last + 1] - offsets[first]
        gap = np.ones(len(region) + 2, bool)
        gap[1:-1] = _SPACE[region]
        # A text's first byte starts a word even when the text before ends in one.
        starts = np.union1d(np.flatnonzero(gap[:-2] & ~gap[1:-1]), bounds[:-1][np.diff(bounds) > 0])
        starts = starts[~gap[starts + 1]]
        ends = np.union1d(np.flatnonzero(~gap[1:-1] & gap[2:]) + 1, bounds[1:][np.diff(bounds) > 0])
        ends = ends[~gap[ends]]
        word = RangeHash(region).of(starts, ends)
        rolled = np.zeros(max(0, len(word) - words + 1), np.uint64)
        for k in range(words):
            rolled = mix(rolled * np.uint64(31) + word[k : k + len(rolled)])
        cuts = np.searchsorted(starts, bounds)
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a >= words:
                yield np.unique(rolled[a : b - words + 1])
            elif b > a:
                short = np.zeros(1, np.uint64)
                for k in range(a, b):
                    short = mix(short * np.uint64(31) + word[k : k + 1] + np.uint64(1))
                yield short
            else:
                yield word[:0]


def parity(hashes: np.ndarray, words: int = _COARSE) -> np.ndarray:
    """A short sketch of ``64 * words`` bits, of which each hash flips one."""
    sketch = np.zeros(words, np.uint64)
    word = ((hashes >> np.uint64(32)) * np.uint64(words)) >> np.uint64(32)
    np.bitwise_xor.at(sketch, word.astype(np.int64), np.uint64(1) << (hashes & np.uint64(63)))
    return sketch


def first_shingles(hashes: np.ndarray, percent: int, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rarest shingles of a set, so many that every similar set has one of them among its own.

    ``common`` holds the sorted hashes of frequent shingles and ``counts`` how often
    they were seen; all others come before them. Any counts give the same links.
    """
    shared = -(-percent * len(hashes) // 100)
    seen = np.zeros(len(hashes), np.int64)
    if len(common):
        place = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        seen = np.where(common[place] == hashes, counts[place], 0)
    return hashes[np.lexsort((hashes, seen))[: len(hashes) - shared + 1]]


def size_bytes(size: int, percent: int) -> int:
    """Two bytes, of which one at least is the same for two sets whose sizes allow a link."""
    # Sizes of linked sets are less than one step apart; the steps are a little wider for rounding.
    step = int(math.log(size) / (math.log(max(1.1, 100 / percent)) * 1.000001))
    return step // 2 | (step + 1) // 2 << 8


def _describe(words: int):
    def run(batches):
        for batch in batches:
            size, key, coarse, wide, half = [], [], [], [], []
            for hashes in shingle_sets(batch.column(1), words):
                size.append(len(hashes))
                key.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
                coarse.append(parity(hashes).view(np.int64))
                # At least two bits a shingle; the half is for partners whose sketch is half as long.
                wide.append(parity(hashes, 1 << (len(hashes) // 32).bit_length()).view(np.int64))
                half.append(np.bitwise_xor.reduce(wide[-1].reshape(-1, min(2, len(wide[-1]))), axis=1))
            columns = [batch.column(0), pa.array(size, pa.int64()), pa.array(key, pa.binary())]
            columns += [pa.array(sketch, pa.list_(pa.int64())) for sketch in (wide, half)]
            table = np.array(coarse, np.int64).reshape(-1, _COARSE)
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(table[:, k]) for k in range(_COARSE)], ["id", "n", "set_key", "wide", "half"] + [f"c{k}" for k in range(_COARSE)]
            )

    return run


def _repeated(words: int):
    def run(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), words))
            found, counts = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            again = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(found[again].view(np.int64)), pa.array(counts[again])], ["shingle", "n"])

    return run


def _common_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and rough counts of the most frequent shingles.

    Only repeats within a batch of texts are counted, so rare shingles are never shuffled.
    """
    found = texts.mapInArrow(_repeated(words), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = found.orderBy(F.desc("n"), "shingle").limit(_COMMON).toArrow()
    hashes, counts = (table.column(c).to_numpy() for c in ("shingle", "n"))
    order = np.argsort(hashes.view(np.uint64))
    return hashes.view(np.uint64)[order], counts[order]


def _keys(words: int, percent: int, common: Broadcast):
    def run(batches):
        for batch in batches:
            each = [
                (first_shingles(hashes, percent, *common.value), size_bytes(len(hashes), percent)) if len(hashes) else (hashes, 0)
                for hashes in shingle_sets(batch.column(1), words)
            ]
            for first in range(0, len(each), 500):
                part = each[first : first + 500]
                lengths = [len(keys) for keys, _ in part]
                owner = np.repeat(np.arange(first, first + len(part)), lengths)
                sizes = np.repeat(np.array([size for _, size in part], np.uint64), lengths)
                # One number holds 48 bits of the key and the two bytes, as this is by far the largest table to shuffle.
                slot = ((np.concatenate([keys for keys, _ in part]) >> np.uint64(16) << np.uint64(16)) | sizes).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(slot), batch.column(0).take(pa.array(owner))], ["slot", "v"])

    return run


def _sets(words: int):
    def run(batches):
        for batch in batches:
            sets = [hashes.tobytes() for hashes in shingle_sets(batch.column(1), words)]
            for first in range(0, len(sets), 500):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, 500), pa.array(sets[first : first + 500], pa.binary())], ["v", "shingles"]
                )

    return run


def _similar(percent: int):
    def run(batches):
        for batch in batches:
            linked = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _verified(keep, pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets are similar enough."""
    kind = dict(texts.dtypes)["id"]
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = keep(texts.join(needed, "id", "left_semi").mapInArrow(_sets(words), f"v {kind}, shingles binary"))
    both = pairs.join(sets.select(F.col("v").alias("b"), F.col("shingles").alias("of_b")), "b").join(
        sets.select(F.col("v").alias("a"), F.col("shingles").alias("of_a")), "a"
    )
    return keep(both.select("a", "b", "of_a", "of_b").mapInArrow(_similar(percent), f"a {kind}, b {kind}"))


def _differing(left: str, right: str) -> Column:
    """In how many bits the full sketches of two texts differ, both taken at the length of the shorter one."""
    a, b = F.col(f"{left}.wide"), F.col(f"{right}.wide")
    bits = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, n: total + n)
    return (
        F.when(F.size(a) == F.size(b), bits(a, b))
        .when(F.size(a) > F.size(b), bits(F.col(f"{left}.half"), b))
        .otherwise(bits(a, F.col(f"{right}.half")))
    )


def _coarsely_differing(left: str, right: str) -> Column:
    return sum((F.bit_count(F.col(f"{left}.c{k}").bitwiseXOR(F.col(f"{right}.c{k}"))) for k in range(_COARSE)), F.lit(0))


def _few(differing: Column, left: str, right: str, percent: int) -> Column:
    """Whether two linked texts could differ in so many bits."""
    return differing * (100 + percent) <= (F.col(f"{left}.n") + F.col(f"{right}.n")) * (100 - percent)


def _may_link(left: str, right: str, percent: int) -> Column:
    """False only for pairs whose sizes or short sketches rule out a link."""
    a, b = F.col(f"{left}.n"), F.col(f"{right}.n")
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & _few(_coarsely_differing(left, right), left, right, percent)


def _agree(a: Column, b: Column) -> Column:
    """Whether one of the two bytes that come with a key is the same."""
    differ = a.bitwiseXOR(b)
    return (differ.bitwiseAND(F.lit(0xFF)) == 0) | (differ.bitwiseAND(F.lit(0xFF00)) == 0)


def _chosen(rows: DataFrame, turn: int) -> DataFrame:
    """The rows ``(key, after, v, label)`` of keys with several labels, with the text ``first`` that each key chooses in this pass."""
    key = Window.partitionBy("key")
    draw = F.struct(*(F.xxhash64(c, F.lit(turn)).alias(f"{c}_draw") for c in ("label", "v")), "v", "label", "after")
    found = rows.select("key", "after", "v", "label", F.count(F.lit(1)).over(key).alias("m"), F.min(draw).over(key).alias("first"), F.max("label").over(key).alias("high"), F.min("label").over(key).alias("low"))
    first = F.struct("first.v", "first.label", "first.after").alias("first")
    return found.where("low <> high").select("key", "after", "v", "label", "m", first)


def _alike(keep, pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (with ``a`` and ``b``) whose full sketches allow a link."""
    pairs = keep(pairs)
    sketches = keep(full.join(pairs.select(F.explode(F.array("a", "b")).alias("v")).distinct(), "v", "left_semi"))
    both = pairs.join(sketches.alias("l"), F.col("a") == F.col("l.v")).join(sketches.alias("r"), F.col("b") == F.col("r.v"))
    return keep(both.where(_few(_differing("l", "r"), "l", "r", percent)).select(*pairs.columns))


def _links(keep, vertices: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Enough links ``(a, b)`` between vertices to join up every component."""
    kind = dict(texts.dtypes)["id"]
    common = texts.sparkSession.sparkContext.broadcast(_common_shingles(texts, words))
    keyed = texts.join(vertices.select(F.col("v").alias("id")), "id", "left_semi").mapInArrow(_keys(words, percent, common), f"slot long, v {kind}")
    key = F.shiftright("slot", 16)
    keyed = keyed.repartition(key).select(key.alias("key"), F.col("slot").bitwiseAND(F.lit(0xFFFF)).cast("int").alias("after"), "v")
    apart = keep(_chosen(keyed.withColumn("label", F.col("v")), 0))
    short = vertices.select("v", "n", *(f"c{k}" for k in range(_COARSE)))
    full = vertices.select("v", "n", "wide", "half")
    links, turn = None, 0
    while True:
        asked = apart.where((F.col("label") != F.col("first.label")) & _agree(F.col("after"), F.col("first.after")))
        asked = asked.select(F.col("first.v").alias("a"), F.col("v").alias("b"), F.col("first.label").alias("of_a"), F.col("label").alias("of_b")).distinct()
        near = (
            asked.join(short.alias("l"), F.col("a") == F.col("l.v"))
            .join(short.alias("r"), (F.col("b") == F.col("r.v")) & _may_link("l", "r", percent))
            .groupBy("b")
            .agg(F.min(F.struct(_coarsely_differing("l", "r").alias("differ"), "a", "of_a", "of_b")).alias("best"))
            .select("b", "best.a", "best.of_a", "best.of_b")
        )
        near = _alike(keep, near, full, percent)
        found = _verified(keep, near.select("a", "b"), texts, words, percent)
        links = found if links is None else links.unionByName(found)
        # Each label becomes the one it is linked to, which comes first in the order of
        # this pass, and then that one's. That joins up most of a family; texts of one
        # component whose labels still differ are only compared once more.
        to = keep(near.join(found, ["a", "b"]).groupBy(F.col("of_b").alias("label")).agg(F.min_by("of_a", F.xxhash64("of_a", F.lit(turn))).alias("to")))
        onward = to.select(F.col("label").alias("to"), F.col("to").alias("onward"))
        moves = keep(to.join(onward, "to", "left").select("label", F.coalesce("onward", "to").alias("to")))
        turn += 1
        apart = keep(_chosen(apart.join(moves, "label", "left").withColumn("label", F.coalesce("to", "label")), turn))
        if found.count() * 2 <= near.count():
            break
    apart = apart.select("key", "after", "v", "label", F.ceil(F.col("m") / _BLOCK_ROWS).cast("int").alias("parts"))
    left = apart.withColumn("part", F.pmod(F.xxhash64("v"), F.col("parts")).cast("int")).alias("l")
    right = apart.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("r")
    close = (
        (F.col("l.key") == F.col("r.key"))
        & (F.col("l.part") == F.col("r.part"))
        & (F.col("l.v") < F.col("r.v"))
        & (F.col("l.label") != F.col("r.label"))
        & _agree(F.col("l.after"), F.col("r.after"))
    )
    rest = keep(left.join(right, close).select(F.col("l.v").alias("a"), F.col("r.v").alias("b")).distinct())
    rest = rest.join(short.alias("l"), F.col("a") == F.col("l.v")).join(short.alias("r"), (F.col("b") == F.col("r.v")) & _may_link("l", "r", percent))
    rest = _alike(keep, rest.select("a", "b"), full, percent)
    return links.unionByName(_verified(keep, rest, texts, words, percent))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: ``id_col``, ``n_shingles`` and ``component_id``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    text's set holds its distinct shingles of ``words`` words, or the whole
    sequence when it has fewer. Two texts link when ``100 * intersection >=
    percent * union``. ``component_id`` is the smallest id reachable by links.
    A text that is null or has no words has size 0 and links with nothing.
    Rows that repeat an id must repeat its text. Rows without an id have neither
    links nor a component. Other columns are not looked at.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    kind, coarse = dict(texts.dtypes)["id"], [f"c{k}" for k in range(_COARSE)]
    with scratch(docs.sparkSession) as keep:
        schema = f"id {kind}, n long, set_key binary, wide array<long>, half array<long>, " + ", ".join(f"{c} long" for c in coarse)
        described = keep(texts.mapInArrow(_describe(words), schema))
        known = described.where("n > 0 and id is not null")
        vertices = keep(known.groupBy("set_key").agg(F.min("id").alias("v"), *(F.first(c).alias(c) for c in ["n", "wide", "half", *coarse])))
        joined = connected_components(_links(keep, vertices, texts, words, percent)).select(F.col("id").alias("v"), "component")
        named = vertices.select("set_key", "v").join(joined, "v", "left").select("set_key", F.coalesce("component", "v").alias("found"))
        found = described.select("id", "n", "set_key").join(named, "set_key", "left")
        return saved(
            found.select(
                F.col("id").alias(id_col),
                F.col("n").alias("n_shingles"),
                F.when(F.col("id").isNotNull(), F.coalesce("found", "id")).alias("component_id"),
            )
        )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component of near copies, all columns unchanged."""
    found = near_copies(docs, id_col, text_col, words, percent)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped_id"))
    return docs.join(dropped, docs[id_col] == dropped["_dropped_id"], "left_anti")

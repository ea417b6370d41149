"""Ranked search for the texts that fit a query best, by the Best Position Algorithm.

Each query term has a list of the texts that hold it, by falling impact on the
score. The lists are read side by side from the top. Every text met is scored at
once by looking it up in the other lists, which also tells its positions there.
In each list all positions down to some best position are then known, and no
text beyond these can score more than their impacts together. Reading stops when
that sum falls below the worst of the best texts so far.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.textbytes import RangeHash, groups_of_texts, utf8
from emberline.operators.scratch import saved

_CHUNK = 2_000_000  # entries of the impact lists that are held at once
_FIRST = 32  # positions read from each list before the first check
_PIECE = 1 << 20  # bytes hashed at once
_TERM = np.ones(256, bool)
_TERM[:128] = [chr(c).isalnum() for c in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def term_hashes(column: pa.Array):
    """``(owner, hash)`` arrays of all terms of the texts, in pieces.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, with only A-Z lower-cased. Null texts have none.
    """
    data, offsets = utf8(column)
    for first, last in groups_of_texts(offsets, _PIECE):
        low, end = int(offsets[first]), int(offsets[last])
        while low < end:
            high = min(end, low + 2 * _PIECE)
            if high < end:
                gaps = np.flatnonzero(~_TERM[data[low:high]])
                # A piece ends at a gap; a single longer term is taken whole.
                if len(gaps):
                    high = low + int(gaps[-1]) + 1
                else:
                    gaps = np.flatnonzero(~_TERM[data[high:end]])
                    high = high + int(gaps[0]) if len(gaps) else end
            region = _LOWER[data[low:high]]
            inside = np.zeros(len(region) + 2, bool)
            inside[1:-1] = _TERM[region]
            cuts = offsets[first : last + 1] - low
            cuts = cuts[(cuts > 0) & (cuts < len(region))]
            opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
            # A term never runs on into the next text.
            opens[cuts] |= inside[cuts + 1]
            closes[cuts - 1] |= inside[cuts]
            starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            owner = first + np.searchsorted(offsets[first : last + 1], starts + low, "right") - 1
            yield owner, RangeHash(region).of(starts, ends)
            low = high


def _postings(terms: np.ndarray):
    """A task: each text's number of terms, and which of the sorted ``terms`` it holds how often."""

    def run(batches):
        for batch in batches:
            size = np.zeros(len(batch), np.int64)
            codes = []
            for owner, hashes in term_hashes(batch.column(1)):
                size += np.bincount(owner, minlength=len(batch))
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[place] == hashes
                codes.append(owner[known] * len(terms) + place[known])
            code, often = np.unique(np.concatenate([np.zeros(0, np.int64), *codes]), return_counts=True)
            text, slot = np.divmod(code, len(terms))
            ends = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (slot, often)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), *lists], ["id", "size", "slots", "counts"])

    return run


def _frequencies(count: int):
    def run(batches):
        total = np.zeros(count, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=count)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count)), pa.array(total)], ["slot", "texts"])

    return run


class _Lists:
    """Impact lists of one chunk of texts: per term the texts by falling impact, and back."""

    def __init__(self, ids, size, slots, counts, starts, weight, texts: int, tokens: int):
        self.ids, self.starts, self.slot = ids, starts, slots
        owner = np.repeat(np.arange(len(ids)), np.diff(starts))
        length = 25 + (75 * size * texts) // tokens
        self.impact = weight[slots] * ((1_000_000_000 * counts) // (1000 * counts + 8 * length[owner]))
        order = np.lexsort((owner, -self.impact, slots))
        self.text, self.falling = owner[order], self.impact[order]
        self.begin = np.searchsorted(slots[order], np.arange(len(weight) + 1))
        self.position = np.empty(len(order), np.int64)
        self.position[order] = np.arange(len(order)) - self.begin[slots[order]]

    def best(self, item: np.ndarray, repeats: np.ndarray, share: np.ndarray, k: int, least: int):
        """Ids and scores of the best texts for the terms ``item``; only those that reach ``least`` matter."""
        share[item] = repeats
        place = {int(s): k for k, s in enumerate(item)}
        begin, size = self.begin[item], np.diff(self.begin)[item]
        seen = [np.zeros(n + 1, bool) for n in size]
        known, best_position = np.zeros(len(self.ids), bool), np.zeros(len(item), np.int64)
        texts, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, done = _FIRST, 0
        while True:
            read = [self.text[b + done : b + min(n, depth)] for b, n in zip(begin, size) if n > done]
            new = np.unique(np.concatenate(read)) if read else texts[:0]
            new = new[~known[new]]
            known[new] = True
            # Direct access: every entry of the new texts, kept where it belongs to the item.
            many = self.starts[new + 1] - self.starts[new]
            entry = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(self.starts[new], many)
            owner = np.repeat(np.arange(len(new)), many)
            ours = share[self.slot[entry]] > 0
            entry, owner = entry[ours], owner[ours]
            score = np.zeros(len(new), np.int64)
            np.add.at(score, owner, self.impact[entry] * share[self.slot[entry]])
            order = np.argsort(self.slot[entry], kind="stable")
            slots, edges = np.unique(self.slot[entry][order], return_index=True)
            for slot, positions in zip(slots, np.split(self.position[entry][order], edges[1:])):
                seen[place[int(slot)]][positions] = True
            texts, scores = np.concatenate([texts, new]), np.concatenate([scores, score])
            if len(texts) > k:
                keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                texts, scores = texts[keep], scores[keep]
            if len(texts) >= k:
                least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
            # The entry after each list is never seen, so the search for a gap always ends.
            best_position = [at + int(np.argmin(s[at:])) for at, s in zip(best_position, seen)]
            reach = sum(int(self.falling[b + at - 1]) * int(r) for b, n, at, r in zip(begin, size, best_position, repeats) if at < n)
            done, depth = depth, depth * 2
            if reach < least or all(at >= n for at, n in zip(best_position, size)):
                break
        share[item] = 0
        good = (scores > 0) & (scores >= least)
        return self.ids[texts[good]], scores[good]


def _search(items: list[tuple[np.ndarray, np.ndarray]], weight: np.ndarray, texts: int, tokens: int, k: int):
    """A task: its best texts for every item."""

    def run(batches):
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        share = np.zeros(len(weight), np.int64)

        def search(group: list[pa.RecordBatch]):
            table = pa.Table.from_batches(group).combine_chunks()
            ids, size = table["id"].to_numpy(), table["size"].to_numpy()
            lists = [table[name].combine_chunks() for name in ("slots", "counts")]
            lists = [x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in lists]
            slots, counts = (x.flatten().to_numpy().astype(np.int64) for x in lists)
            many = lists[0].value_lengths().to_numpy().astype(np.int64)
            starts = np.concatenate([[0], np.cumsum(many)])
            index = _Lists(ids, size, slots, counts, starts, weight, texts, tokens)
            for number, (item, repeats) in enumerate(items):
                old_ids, old_scores = found[number]
                least = int(old_scores[-1]) if len(old_scores) == k else 1
                new_ids, new_scores = index.best(item, repeats, share, k, least)
                both_ids, both = np.concatenate([old_ids, new_ids]), np.concatenate([old_scores, new_scores])
                order = np.lexsort((both_ids, -both))[:k]
                found[number] = both_ids[order], both[order]

        group, entries = [], 0
        for batch in batches:
            group.append(batch)
            entries += len(batch.column(2).flatten())
            if entries >= _CHUNK:
                search(group)
                group, entries = [], 0
        if group:
            search(group)
        owner = np.repeat(np.arange(len(items)), [len(ids) for ids, _ in found])
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *(one[side] for one in found)]) for side in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(ids), pa.array(scores)], ["item", "id", "score"])

    return run


def best_texts(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block: int = 2000,
) -> DataFrame:
    """``item_col, rank, id_col, score``: the ``k`` texts of ``docs`` that fit each item best.

    A term weighs more the fewer texts hold it, and counts more the oftener it
    occurs in a text and the shorter that text is (BM25 with k1 = 0.8, b = 0.75, in
    whole numbers). A term that an item repeats counts repeatedly. Only scores
    above 0 are returned; ranks start at 1, and equal scores go by id. Rows of
    ``docs`` are texts of their own, also where they repeat an id (whole numbers);
    rows without an id are left out. Items that are equal in id and text count
    once, and the texts of one item id are searched together. Items without terms
    and items with a null id have no rows.

    Items are searched in blocks of about ``block``, whose terms are sent to every
    task. For each block, what the texts hold of its terms is written to shared
    storage as an index.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body"))
    kind = dict(items.dtypes)[item_col]
    asked = saved(
        items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("body")).dropna().distinct()
    )
    blocks = max(1, math.ceil(asked.select("item").distinct().count() / block))
    results = []
    for number in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number).toArrow().combine_chunks()
        names = part["item"].to_pylist()
        rows = sorted(set(names))
        row_of = {name: k for k, name in enumerate(rows)}
        owners = np.array([row_of[name] for name in names], np.int64)
        found = [(owners[owner], hashes) for column in part["body"].chunks for owner, hashes in term_hashes(column)]
        owner = np.concatenate([np.zeros(0, np.int64), *(o for o, _ in found)])
        terms, slot = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h for _, h in found)]), return_inverse=True)
        if not len(terms):
            continue
        wanted = [np.unique(slot[owner == k], return_counts=True) for k in range(len(rows))]
        index = saved(texts.mapInArrow(_postings(terms), "id long, size long, slots array<int>, counts array<int>"))
        size = index.agg(F.count(F.when(F.col("size") > 0, 1)), F.coalesce(F.sum("size"), F.lit(0))).first()
        held = index.select("slots").mapInArrow(_frequencies(len(terms)), "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()
        frequency = np.zeros(len(terms), np.int64)
        frequency[held["slot"].to_numpy()] = held["texts"].to_numpy()
        weight = np.array([math.floor(1000 * math.log((2 * size[0] + 2) / (2 * int(f) + 1))) for f in frequency], np.int64)
        best = index.where(F.size("slots") > 0).mapInArrow(_search(wanted, weight, size[0], max(1, size[1]), k), "item long, id long, score long")
        labels = docs.sparkSession.createDataFrame(list(enumerate(rows)), f"item long, name {kind}")
        results.append(saved(best.join(F.broadcast(labels), "item").select(F.col("name").alias("item"), "id", "score")))
    if not results:
        return docs.sparkSession.createDataFrame([], f"{item_col} {kind}, rank int, {id_col} long, score long")
    every = results[0]
    for one in results[1:]:
        every = every.unionByName(one)
    place = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return every.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"
    )

"""Long passages that occur more than once anywhere in a corpus, removed byte by byte.

Every string of ``length`` bytes is judged by the suffix that starts with it.
Suffixes whose first ``length`` bytes agree lie together in suffix order, and
the previous or next smaller text position in that run is an earlier match. A
corpus has far too many suffixes to sort, so most are settled beforehand:

* The smallest hash of a short substring anchors each string. Equal strings
  have equal anchors, so strings with an anchor of their own cannot repeat.
* Neighbouring strings with one anchor form a stretch. Stretches that are equal
  as a whole settle all their strings at once.

Only the rest, around the edges of repeated passages, is brought into suffix
order, by an 80-bit fingerprint of the first ``length`` bytes (64 bits of their
hash and 16 of their anchor's) instead of the bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.textbytes import RangeHash, groups_of_texts, utf8

_ANCHOR = 48  # bytes of the substrings that anchors are chosen from
_PIECE = 1 << 20  # strings judged at once; longer texts are taken in overlapping pieces
_PLACE = np.uint64((1 << 22) - 1)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _pieces(offsets: np.ndarray, length: int):
    """``(first text, last text, start, end)``: texts in groups, and long texts in overlapping parts."""
    for first, last in groups_of_texts(offsets, _PIECE):
        start, end = int(offsets[first]), int(offsets[last])
        if end - start <= 2 * _PIECE:
            yield first, last, start, end
        else:
            for part in range(start, end, _PIECE):
                yield first, last, part, min(end, part + _PIECE + length - 1)


def _stretches(length: int):
    anchor = min(_ANCHOR, length)

    def run(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for first, last, start, end in _pieces(offsets, length):
                if end - start < length:
                    continue
                hashes = RangeHash(data[start:end])
                short = hashes.every(anchor)
                ordered = (short & ~_PLACE) | np.arange(len(short), dtype=np.uint64)
                place = (_smallest(ordered, length - anchor + 1) & _PLACE).astype(np.int64)
                at = np.arange(len(place))
                bounds = np.clip(offsets[first : last + 1] - start, 0, end - start)
                text = np.searchsorted(bounds, at, "right") - 1 if last - first > 1 else np.zeros(len(at), np.int64)
                inside = at + length <= bounds[text + 1]
                opens = inside.copy()
                opens[1:] &= ~inside[:-1] | (place[1:] != place[:-1])
                low = np.flatnonzero(opens)
                if not len(low):
                    continue
                seen = np.cumsum(inside)
                count = np.diff(np.append(seen[low] - 1, seen[-1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(short[place[low]].view(np.int64)),
                        pa.array(hashes.of(low, low + count - 1 + length).view(np.int64)),
                        batch.column(0).take(pa.array(first + text[low])),
                        pa.array(low + start - offsets[first + text[low]]),
                        pa.array(count),
                    ],
                    ["anchor", "whole", "id", "start", "count"],
                )

    return run


def _prefixes(length: int):
    def run(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for k in range(len(batch)):
                spans = batch.column(2)[k].values
                start, count, anchor = (spans.field(x).to_numpy() for x in range(3))
                low, high = int(start.min()), int((start + count).max()) - 1 + length
                hashes = RangeHash(data[offsets[k] + low : offsets[k] + high])
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(batch.column(0)[k], len(at)),
                        pa.array(np.repeat(anchor & 0xFFFF, count)),
                        pa.array(hashes.of(at - low, at - low + length).view(np.int64)),
                        pa.array(at),
                    ],
                    ["id", "anchor", "prefix", "start"],
                )

    return run


def _cut(length: int):
    def run(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            removed, kept = [], []
            for k in range(len(batch)):
                text, spans = data[offsets[k] : offsets[k + 1]], batch.column(2)[k].values
                if spans is None or not len(spans):
                    removed.append([])
                    kept.append(text.tobytes())
                    continue
                start, count = np.divmod(spans.to_numpy(), length + 1)
                depth = np.zeros(len(text) + 1, np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + count - 1 + length, -1)
                covered = np.cumsum(depth[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
                removed.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(text[~covered].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.diff(offsets)),
                    pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(kept, pa.binary()),
                ],
                ["id", "n_bytes", "removed", "kept"],
            )

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, keep_first: bool = True) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also occurs elsewhere.

    Returns one row per input row: ``id_col``, ``n_bytes``, ``removed`` (array
    of ``start, end`` byte offsets into the original text, maximal runs) and
    ``kept`` (the remaining bytes, joined). With ``keep_first`` the earliest
    occurrence, by id and position, stays; without it every occurrence goes.
    Matches never cross texts, and are judged on the input. Null texts count as
    empty. Rows that repeat an id must repeat its text; their copies count as
    occurrences. Rows without an id are left out. Other columns are not looked at.
    """
    kind = dict(docs.dtypes)[id_col]
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    same_anchor, same_whole = Window.partitionBy("anchor"), Window.partitionBy("anchor", "whole")
    stretches = (
        texts.mapInArrow(_stretches(length), f"anchor long, whole long, id {kind}, start long, count long")
        .repartition("anchor")
        .withColumn("copies", F.count(F.lit(1)).over(same_whole))
        .withColumn("first", F.min(F.struct("id", "start")).over(same_whole) == F.struct("id", "start"))
        .withColumn("others", F.count(F.lit(1)).over(same_anchor) - F.col("copies"))
    )
    settled = (F.col("copies") > 1) & (~F.col("first") if keep_first else F.lit(True))
    span = F.collect_list(F.struct("start", "count", "anchor")).alias("spans")
    open_ones = stretches.where((F.col("others") > 0) & F.col("first")).groupBy("id").agg(span)
    suffixes = (
        texts.join(open_ones, "id")
        .select("id", "body", "spans")
        # What neighbouring rows share comes first, so that shuffle files compress better.
        .mapInArrow(_prefixes(length), f"id {kind}, anchor long, prefix long, start long")
        .repartition("prefix")
    )
    run = Window.partitionBy("prefix", "anchor").orderBy("id", "start")
    match = F.lag("start").over(run).isNotNull()
    if not keep_first:
        match = match | F.lead("start").over(run).isNotNull()
    repeated = suffixes.withColumn("match", match).where("match").select("id", "start", F.lit(1).cast("long").alias("count"))
    spans = (
        stretches.where(settled)
        .select("id", "start", "count")
        .unionByName(repeated)
        .groupBy("id")
        # One number for both, as a stretch has at most ``length`` strings.
        .agg(F.collect_list(F.col("start") * (length + 1) + F.col("count")).alias("spans"))
    )
    return (
        texts.join(spans, "id", "left")
        .select("id", "body", "spans")
        .mapInArrow(_cut(length), f"id {kind}, n_bytes long, removed array<struct<start long, end long>>, kept binary")
        .withColumnRenamed("id", id_col)
    )

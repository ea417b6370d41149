"""Lines and sentences that many texts share, removed everywhere but where they come first.

A passage copied into another text rarely keeps its line ends, but its sentences
survive. Both are hashed. Short units such as ``and.`` repeat by chance, so
repeated text is only removed where it runs on for long enough.
"""

from __future__ import annotations

import hashlib
import re
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_GROUP_CHARS = 4_000_000  # characters of text whose units a task compares at once
_SENTENCE = re.compile(r"([^\s.!?,;:。！？，；：、][^.!?,;:。！？，；：、]*)[.!?,;:。！？，；：、]*")


def _spans(text: str, separator: str, sentences: bool):
    """``(start, end, wording)`` of every line, and of every sentence or part of one between commas that is not a line itself."""
    at, found = 0, set()
    for line in text.split(separator):
        found.add((at, at + len(line)))
        yield at, at + len(line), line
        at += len(line) + len(separator)
    for match in _SENTENCE.finditer(text) if sentences else ():
        if match.span() not in found:
            yield match.start(), match.end(), match[1]


def _order(value) -> tuple:
    """Sorts nulls first and NaN last, as Spark does."""
    return (0, 0) if value is None else (2, 0) if value != value else (1, value)


def _units(separator: str, sentences: bool):
    """Every unit with its digest, which is null where it repeats an earlier one of the same group of texts.

    So however often a unit occurs, few rows share its digest.
    """

    def run(batches):
        for batch in batches:
            ids, ranks, texts = (column.to_pylist() for column in batch.columns)
            owner, start, end, digest = [], [], [], []
            seen: dict[str, tuple] = {}
            chars = 0

            def flushed():
                places = pa.array(owner, pa.int64())
                columns = [pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(digest, pa.binary())]
                names = ["id", "rank", "start", "end", "digest"]
                return pa.RecordBatch.from_arrays([batch.column(0).take(places), batch.column(1).take(places), *columns], names)

            for k in sorted(range(len(ids)), key=lambda k: (_order(ranks[k]), ids[k])):
                for first, last, wording in _spans(texts[k] or "", separator, sentences):
                    unit = " ".join(wording.lower().split())
                    if unit:
                        place = (ids[k], first)
                        # A row that repeats an id has the same units in the same places.
                        repeated = seen.setdefault(unit, place) != place
                        owner.append(k)
                        start.append(first)
                        end.append(last)
                        digest.append(None if repeated else hashlib.blake2b(unit.encode(), digest_size=16).digest())
                chars += len(texts[k] or "")
                if chars > _GROUP_CHARS:
                    yield flushed()
                    owner, start, end, digest = [], [], [], []
                    seen, chars = {}, 0
            yield flushed()

    return run


def _pairs(column: pa.Array):
    """The ``(start, end)`` pairs of each row, without a Python dictionary for every one."""
    places = column.flatten()
    starts, ends = (places.field(name).to_pylist() for name in ("start", "end"))
    at = 0
    for n in pc.fill_null(pc.list_value_length(column), 0).to_pylist():
        yield list(zip(starts[at : at + n], ends[at : at + n]))
        at += n


def _long_and_short(text: str, spans: list[tuple[int, int]], min_chars: int) -> tuple[list, list]:
    """Repeated stretches of ``text``, and whether each is part of a run of at least ``min_chars`` characters."""
    joined: list[list[int]] = []
    for start, end in spans:
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    runs: list[list] = []
    for one in joined:
        # Blanks and punctuation between two stretches do not end a run.
        if runs and not any(c.isalnum() for c in text[runs[-1][-1][1] : one[0]]):
            runs[-1].append(one)
        else:
            runs.append([one])
    long, short = [], []
    for run in runs:
        (long if run[-1][1] - run[0][0] >= min_chars else short).extend(run)
    return long, short


def _places(rows: list[list]) -> pa.Array:
    """An array of ``start, end`` for each row."""
    bounds = pa.array([0, *accumulate(map(len, rows))], pa.int32())
    ends = [pa.array([place[k] for row in rows for place in row], pa.int64()) for k in (0, 1)]
    return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(ends, ["start", "end"]))


def _without(separator: str, min_chars: int):
    def run(batches):
        for batch in batches:
            kept, removed, listed = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), _pairs(batch.column(2))):
                long, short = _long_and_short(text, spans, min_chars) if spans else ([], [])
                parts, at = [], 0
                for (start, end), (following, _) in zip(long, [*long[1:], (0, 0)]):
                    parts.append(text[at:start])
                    whole = start == 0 or text.endswith(separator, 0, start)
                    if whole and text.startswith(separator, end):
                        at = end + len(separator)
                    elif whole and end == len(text):
                        # The last line goes with the line end before it.
                        left = "".join(parts)
                        parts, at = [left.removesuffix(separator)], end
                    elif text[end:following].isspace():
                        at = following
                    else:
                        at = end
                        while text[at : at + 1] in (" ", "\t"):
                            at += 1
                kept.append("".join([*parts, text[at:]]) if long else text)
                removed.append(long)
                listed.append(short)
            columns = [pa.array(kept, pa.string()), _places(removed), _places(listed)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "text", "removed", "short_repeats"])

    return run


def remove_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rank_col: str | None = None,
    separator: str = "\n",
    sentences: bool = True,
    min_chars: int = 130,
) -> DataFrame:
    """Remove every long stretch of lines and sentences that occurred before, in this or another text.

    Units are compared in lower case with runs of white space as one blank; without
    ``sentences`` they are lines only. Use a ``separator`` of two line ends for
    paragraphs. Of equal units the earliest by ``rank_col`` (lowest first, nulls
    before all), id and position stays. Repeated units with nothing but blanks and
    punctuation between them form a run; runs of at least ``min_chars`` characters are
    removed, shorter ones stay.

    Returns one row per input row: ``id_col``, ``text`` without the removed stretches (and
    without the line ends of lines removed whole), ``removed`` and ``short_repeats``,
    arrays of ``start, end`` character offsets into the original text. Null texts stay
    null and empty ones empty; blank lines stay. Rows that repeat an id must
    repeat its text; a line first seen in them stays in each. Rows without an id
    are returned as they are. Other columns are not looked at.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("body"),
        (F.col(rank_col).cast("double") if rank_col else F.lit(None).cast("double")).alias("rank"),
    )
    kind = dict(texts.dtypes)["id"]
    units = texts.where("id is not null").select("id", "rank", "body").mapInArrow(
        _units(separator, sentences), f"id {kind}, rank double, start long, end long, digest binary"
    )
    # Rows that repeat an id are in the same place and share a number.
    alone = F.xxhash64("id", "start").cast("string").cast("binary")  # spreads the units known to be repeats
    number = F.rank().over(Window.partitionBy(F.coalesce("digest", alone)).orderBy("rank", "id", "start"))
    repeats = units.withColumn("number", number).where("digest is null or number > 1")
    spans = repeats.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    places = "array<struct<start long, end long>>"
    return (
        texts.join(spans, "id", "left")
        .select("id", "body", "spans")
        .mapInArrow(_without(separator, min_chars), f"id {kind}, text string, removed {places}, short_repeats {places}")
        .withColumnRenamed("id", id_col)
    )

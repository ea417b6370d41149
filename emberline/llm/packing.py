"""Packing tokenised texts into training sequences under several limits at once.

A sequence holds so many tokens, so many segments and so many tokens that bear
loss. Every segment is a vector of these three sizes. A sequence under way takes
the waiting segment whose sizes have the largest dot product with the room left
in it, each size as a share of its limit, until nothing fits; a gap that remains
is closed by cutting one more segment.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WAITING = 4096  # segments that one task chooses from
_LONGEST_RUN = 20_000  # characters handed to the tokenizer at once
_END = "<|endoftext|>"  # the one special token, numbered after all others
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer(ranks: bytes):
    """A byte-level tokenizer from the lines of a rank file (base64 token, rank)."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={_END: len(table)})


def token_ids(encoding, text: str | None) -> np.ndarray:
    """The ids of a whole text; a special token written out in it gets its own id.

    Long texts are handed over in parts that end before a blank between two
    letters, where the tokenizer never joins anything.
    """
    text, parts, start = text or "", [], 0
    encode = (lambda part: encoding.encode(part, allowed_special="all")) if _END in text else encoding.encode_ordinary
    while len(text) - start > _LONGEST_RUN:
        cut = start + _LONGEST_RUN
        while cut < len(text) and not (text[cut] == " " and text[cut - 1].isalpha() and text[cut + 1 : cut + 2].isalpha()):
            cut += 1
        parts.append(encode(text[start:cut]))
        start = cut
    parts.append(encode(text[start:]))
    return np.concatenate([np.array(p, np.uint32) for p in parts])


class _Packer:
    """Fills sequences from the segments of one task, in the order in which they come."""

    def __init__(self, limits: tuple[int, int, int], slack: int):
        self.limits, self.slack = np.array(limits, np.int64), slack
        self.sizes = np.zeros((0, 3), np.int64)
        self.waiting: list[tuple] = []
        self.sequence = TaskContext.get().partitionId() << 33 if TaskContext.get() else 0

    def add(self, row: int | object, tokens: np.ndarray, context: int) -> Iterator[tuple]:
        """Queue one text whose first ``context`` tokens bear no loss; yield what is placed meanwhile."""
        length, _, loss = (int(x) for x in self.limits)
        sizes, start = [], 0
        while start < len(tokens):
            free = max(0, context - start)
            size = min(length, free + loss, len(tokens) - start)
            piece = (row, start, tokens[start : start + size], len(tokens), min(free, size))
            if size == length:
                yield (*piece[:4], self.sequence, 0)
                self.sequence += 1
            else:
                sizes.append((size, 1, size - piece[4]))
                self.waiting.append(piece)
            start += size
        if sizes:
            self.sizes = np.concatenate([self.sizes, np.array(sizes, np.int64)])
        if len(self.waiting) >= _WAITING:
            yield from self.pack(_WAITING // 2)

    def pack(self, leave: int = 0) -> Iterator[tuple]:
        """Fill sequences until at most ``leave`` segments wait."""
        there = np.ones(len(self.waiting), bool)
        shares = self.sizes / self.limits
        while (count := int(there.sum())) > leave:
            room, offset = self.limits.copy(), 0
            while count and room.min() > 0:
                fits = there & (self.sizes <= room).all(axis=1)
                if fits.any():
                    k = int(np.argmax(np.where(fits, shares @ (room / self.limits), -1.0)))
                    piece = self.waiting[k]
                    there[k] = False
                    count -= 1
                elif room[0] > self.slack:
                    k = int(np.argmax(np.where(there, self.sizes[:, 0], -1)))
                    row, start, tokens, total, free = self.waiting[k]
                    size = int(min(room[0], free + room[2], len(tokens) - 1))
                    piece = (row, start, tokens[:size], total, min(free, size))
                    self.waiting[k] = (row, start + size, tokens[size:], total, free - piece[4])
                    self.sizes[k] = (len(tokens) - size, 1, len(tokens) - size - (free - piece[4]))
                    shares[k] = self.sizes[k] / self.limits
                else:
                    break
                yield (*piece[:4], self.sequence, offset)
                offset += len(piece[2])
                room -= (len(piece[2]), 1, len(piece[2]) - piece[4])
            self.sequence += 1
        self.waiting = [piece for piece, left in zip(self.waiting, there) if left]
        self.sizes = self.sizes[there]


def pack_sequences(
    docs: DataFrame,
    ranks_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    context_col: str | None = None,
    length: int = 1024,
    max_segments: int = 256,
    max_loss: int | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Pack every text into sequences of at most ``length`` tokens.

    A text's tokens are those of ``context_col`` (if given; they bear no loss),
    those of ``text_col``, and ``end_id``. Null texts count as empty and still
    have their end token. Returns one row per piece: ``id_col``, ``start``
    (tokens of its text before it), ``length``, ``tokens`` (32-bit little-endian
    ids), ``doc_tokens``, ``sequence_id`` and ``offset``. Each token is in exactly
    one piece, and offsets leave no gap. A text is cut where it is longer than a
    sequence, or where a sequence would keep over one hundredth of padding.

    Each task packs the rows it reads, so nothing is shuffled and at most one
    sequence per task stays short. Repeated rows are packed as often as they
    come. ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    kind = dict(docs.dtypes)[id_col]
    context = F.col(context_col) if context_col else F.lit(None).cast("string")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"), context.alias("context"))
    id_type = pa.int64() if kind == "bigint" else None

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        ids, start, tokens, total, sequence, offset = zip(*pieces)
        columns = [
            pa.array(ids, id_type),
            pa.array(start, pa.int64()),
            pa.array([len(t) for t in tokens], pa.int64()),
            pa.array([t.astype("<u4").tobytes() for t in tokens], pa.binary()),
            pa.array(total, pa.int64()),
            pa.array(sequence, pa.int64()),
            pa.array(offset, pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

    def run(batches):
        encoding = tokenizer(ranks)
        packer = _Packer((length, max_segments, max_loss or length), length // 100)

        def placed():
            for batch in batches:
                for row, body, before in zip(*(column.to_pylist() for column in batch.columns)):
                    lead = token_ids(encoding, before)
                    tokens = np.concatenate([lead, token_ids(encoding, body), np.array([end_id], np.uint32)])
                    yield from packer.add(row, tokens, len(lead))
            yield from packer.pack()

        ready = []
        for piece in placed():
            ready.append(piece)
            if len(ready) == 4096:
                yield rows(ready)
                ready = []
        if ready:
            yield rows(ready)

    schema = f"id {kind}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)

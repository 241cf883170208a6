"""Packs documents into training sequences that cost about the same to train on.

The cost of a piece of n tokens is linear in n for most of a transformer and
quadratic for its attention. Documents are assigned by descending length, each to
the sequence with the lowest cost so far that has room for all of it. Where
none has, the one with the most room takes the document's first part, so that
no sequence keeps free places.

Each task packs its own documents, some millions of tokens at a time, while it
holds their ids. Nothing is shuffled, and a lost task is simply repeated.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.hashing import text_slices
from bidscope.llm.tokens import ByteTokenizer

SIZE = 1024
#: Hidden size of the model to train. A piece of n tokens costs 6 * HIDDEN * n + n * n:
#: the ratio of the matrix products per token to attention over the tokens before it.
HIDDEN = 1024
#: Tokens packed together; bounds a task's memory.
PART_TOKENS = 4_000_000


def capacities(total: int, size: int) -> np.ndarray:
    """Room of the sequences for `total` tokens: full ones, then powers of two, which need no padding."""
    rest = total % size
    return np.array([size] * (total // size) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1], np.int64)


def deal(lengths: np.ndarray, size: int = SIZE, hidden: int = HIDDEN) -> np.ndarray:
    """Assigns documents to sequences: rows (document, start, length, sequence, offset), by document and start.

    Every sequence ends up full. Documents longer than `size` give full pieces
    first, and their rest is assigned like the others.
    """
    room = capacities(int(lengths.sum()), size)
    cost = [0] * len(room)
    room, offset, placed, full = room.tolist(), [0] * len(room), [], 0
    for doc in np.flatnonzero(lengths >= size).tolist():
        for start in range(0, int(lengths[doc]) - size + 1, size):
            placed.append((doc, start, size, full, 0))
            full += 1
    rest = lengths % size
    todo = [(-n, doc, total - n) for doc, (n, total) in enumerate(zip(rest.tolist(), lengths.tolist())) if n]
    heapq.heapify(todo)
    ready: list[tuple[int, int]] = []  # by cost
    small = [(-room[b], b) for b in range(full, len(room))]  # too little room for the document at hand, by room
    heapq.heapify(small)
    while todo:
        n, doc, start = heapq.heappop(todo)
        n = -n
        while small and -small[0][0] >= n:
            b = heapq.heappop(small)[1]
            heapq.heappush(ready, (cost[b], b))
        while ready and room[ready[0][1]] < n:
            b = heapq.heappop(ready)[1]
            heapq.heappush(small, (-room[b], b))
        if ready:
            b, part = heapq.heappop(ready)[1], n
        else:
            b = heapq.heappop(small)[1]
            part = room[b]
            heapq.heappush(todo, (part - n, doc, start + part))
        placed.append((doc, start, part, b, offset[b]))
        offset[b] += part
        room[b] -= part
        cost[b] += 6 * hidden * part + part * part
        if room[b]:
            heapq.heappush(ready, (cost[b], b))
    rows = np.array(placed, np.int64).reshape(-1, 5)
    return rows[np.lexsort((rows[:, 1], rows[:, 0]))]


def _packer(model: str, end: int, size: int, hidden: int, part_tokens: int):
    """A function for mapInArrow: (part, doc, text) to packed pieces."""

    def packed(part: int, first: int, docs: list[pa.Array], held: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
        ids, lengths = np.concatenate(held), np.concatenate(sizes)
        doc, start, length, sequence, offset = deal(lengths, size, hidden).T
        # The pieces by document and start follow each other in `ids`.
        bounds = np.concatenate([[0], np.cumsum(length)]) * 4
        tokens = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
        return pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays(docs).take(pa.array(doc)),
                *map(pa.array, (start, length, lengths[doc], (part << 32) + first + sequence, offset)),
                tokens.cast(pa.binary()),
            ],
            ["doc", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(model)
        part, first, waiting, tokens = 0, 0, ([], [], []), 0
        for batch in text_slices(batches, "text"):
            part = batch.column("part")[0].as_py()
            ids, edge = tokenizer.column(batch.column("text"))
            lengths = np.diff(edge) + 1
            for all_, new in zip(waiting, (batch.column("doc"), np.insert(ids, edge[1:], end), lengths)):
                all_.append(new)
            tokens += int(lengths.sum())
            if tokens >= part_tokens:
                yield packed(part, first, *waiting)
                first, waiting, tokens = first + len(capacities(tokens, size)), ([], [], []), 0
        if tokens:
            yield packed(part, first, *waiting)

    return pack


def balanced_sequences(
    docs: DataFrame,
    vocabulary: str,
    doc: str = "doc_id",
    text: str = "text",
    end: int = 0,
    size: int = SIZE,
    hidden: int = HIDDEN,
    part_tokens: int = PART_TOKENS,
) -> DataFrame:
    """All documents as pieces of sequences: id, start, length, doc_tokens, sequence_id, offset and ids.

    `vocabulary` is the path of a byte-level BPE file in the JSON format of the
    tokenizers library. Each document ends with the token `end`, and
    `doc_tokens` counts its tokens with it. A piece holds `length` tokens of its
    document from `start` on, and stands at `offset` in its sequence. `ids` has
    little-endian 32-bit numbers. Sequences hold exactly `size` tokens, but for
    up to log2(size) shorter ones per `part_tokens` tokens or input partition;
    the length of those is a power of two, so that they need no padding.

    A null text counts as empty, and has the one token `end`. Repeated rows and
    null ids are kept as documents of their own, other columns are ignored, and
    an empty table gives an empty table.
    """
    with open(vocabulary, encoding="utf-8") as file:
        model = file.read()
    kind = docs.schema[doc].dataType.simpleString()
    given = docs.select(F.spark_partition_id().alias("part"), F.col(doc).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    schema = f"doc {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return given.mapInArrow(_packer(model, end, size, hidden, part_tokens), schema).withColumnRenamed("doc", doc)

"""Packs tokenised documents into sequences of a fixed size.

Documents are dealt into parts, and each part is packed by best-fit decreasing.
Dual feasible functions give a lower bound on the sequences that a part needs.
A part that meets its bound is finished, but for its emptiest sequence. From
the others, all sequences with room left are opened. The documents of opened
sequences are dealt anew together and packed again, as long as that saves
sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidscope.llm.hashing import text_slices
from bidscope.llm.tables import stored
from bidscope.llm.tokens import ByteTokenizer

SIZE = 2048
#: Documents packed in one task.
PART_ROWS = 50_000


def _tokenizer(model: str, end: int, size: int):
    """A function for mapInArrow: (doc, text) to pieces of at most `size` tokens."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(model)
        for batch in text_slices(batches, "text", 6 << 20):
            ids, edge = tokenizer.column(batch.column("text"))
            rows, piece, at, length, held = [], [], [], [], []
            for row, (a, b) in enumerate(zip(edge[:-1].tolist(), edge[1:].tolist())):
                own = np.append(ids[a:b], np.uint32(end))
                first = (len(own) - 1) % size + 1
                cuts = [0, *range(first, len(own) + 1, size)]
                for k, (c, d) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    piece.append(k)
                    at.append(c)
                    length.append(d - c)
                    held.append(own[c:d].astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(at, pa.int64()), pa.array(length, pa.int64()), pa.array(held, pa.binary())],
                ["doc", "piece", "start", "length", "ids"],
            )

    return tokenize


def tokenized(docs: DataFrame, vocabulary: str, doc: str = "doc_id", text: str = "text", end: int = 0, size: int = SIZE) -> DataFrame:
    """The tokens of every document in pieces: id, piece, start, length and ids.

    `vocabulary` is the path of a byte-level BPE file in the JSON format of the
    tokenizers library, read here and sent with the job. Each document ends
    with the token `end`. One longer than `size` tokens is cut into pieces of that size, of
    which the first may be shorter. `ids` holds little-endian 32-bit numbers.

    A null text counts as empty, and has the one token `end`. The strings of
    special tokens get the ids of these. Repeated rows and null ids are kept.
    """
    with open(vocabulary, encoding="utf-8") as file:
        model = file.read()
    kind = docs.schema[doc].dataType.simpleString()
    given = docs.select(F.col(doc).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    pieces = given.mapInArrow(_tokenizer(model, end, size), f"doc {kind}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("doc", doc)


def fewest_bins(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the bins of `size` for items of these lengths.

    The best bound over the dual feasible functions that, for some e up to half
    the size, count items over size - e as full bins and ignore those under e.
    """
    count = np.bincount(lengths, minlength=size + 1)
    items, total = np.cumsum(count), np.cumsum(count * np.arange(size + 1))
    e = np.arange(0, size // 2 + 1)
    full = items[size] - items[size - e]
    between = total[size - e] - np.where(e > 0, total[e - 1], 0)
    return int((full + -(-between // size)).max())


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin and place in it, and the room left in each bin.

    Bins are kept by the room they have left, and a number with a bit for each
    room that occurs gives the tightest fit at once.
    """
    bins, places = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms, left = 0, []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = size, len(left)
            left.append(size)
        bins[i], places[i], left[b] = b, size - room, room - n
        if room > n:
            with_room[room - n].append(b)
            rooms |= 1 << (room - n)
    return bins, places, np.array(left, np.int64)


def _packer(size: int):
    """A function for applyInArrow over a part: adds bin, offset, and whether the bin is final."""

    def pack(part: pa.Table) -> pa.Table:
        lengths = part["length"].to_numpy()
        bins, places, left = best_fit(lengths, size)
        met = len(left) == fewest_bins(lengths, size)
        last = int(left.argmax())
        part = part.append_column("bin", pa.array(bins)).append_column("offset", pa.array(places))
        return part.append_column("final", pa.array((left[bins] == 0) | (met & (bins != last))))

    return pack


def packed(pieces: DataFrame, length: str = "length", size: int = SIZE) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: where each piece stands, without gaps.

    Every piece is packed once, and its other columns are carried along. Null
    lengths and lengths of 0 or less or over `size` raise an error. Repeated
    rows are pieces of their own. An empty table gives an empty table.
    """
    checked = F.when(F.col(length).between(1, size), F.col(length)).otherwise(F.raise_error(F.lit(f"a length is not from 1 to {size}")))
    rest = stored(pieces.select(F.struct("*").alias("row"), checked.cast("long").alias("length")), "pieces")
    done, before, turn = None, None, 0
    while True:
        parts = -(-rest.count() // PART_ROWS)
        dealt = rest.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(max(parts, 1))))
        schema = StructType([*dealt.schema, *StructType.fromDDL("bin long, offset long, final boolean")])
        now = stored(dealt.groupBy("part").applyInArrow(_packer(size), schema), "packed")
        now = now.withColumn("sequence_id", (F.lit(turn).cast("long") * 2**56) + F.col("part") * 2**24 + F.col("bin"))
        opened = now.where("NOT final")
        bins = now.where("offset = 0").count()
        if before is not None and bins >= before[0]:
            return _result(done, before[1], pieces)
        final = now.where("final")
        done = final if done is None else done.unionByName(final)
        before = opened.where("offset = 0").count(), opened
        if parts <= 1 or not before[0]:
            return _result(done, opened, pieces)
        rest, turn = opened.select("row", "length"), turn + 1


def _result(done: DataFrame, opened: DataFrame, pieces: DataFrame) -> DataFrame:
    kept = [F.col("row").getField(c).alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")]
    return done.unionByName(opened).select(*kept, "sequence_id", "offset")

"""Compresses vectors to one byte per part, with codebooks fitted on all rows.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry of its codebook (product quantisation). Components are integers,
so that sums don't depend on the order of rows and every run gives equal codes.

The nearest entry is found by slicing and intersecting: the entries' coordinates
are sorted in each dimension, and position k of that order carries a mask of its
first k entries. The distance to any one entry bounds the search. Two masks per
dimension give the entries within that radius, and the masks of all dimensions,
ANDed, leave the few entries whose distances are computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.tables import stored

PARTS = 16
#: Entries of a codebook; a mask of 64 bits holds them all.
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Larger integer components could overflow a squared distance.
LARGEST = 1 << 26
#: Vectors assigned at once; bounds a task's memory.
ROWS = 20_000


def prefix_masks(entries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each dimension of `entries`, its sorted coordinates, and the masks of the first 0, 1, ... entries in that order."""
    found = []
    for values in entries.T:
        order = np.argsort(values, kind="stable")
        bits = np.uint64(1) << order.astype(np.uint64)
        found.append((values[order], np.concatenate([np.zeros(1, np.uint64), np.bitwise_or.accumulate(bits)])))
    return found


def candidates(points: np.ndarray, entries: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """A mask for each point: the entries within its `radius` in every dimension."""
    near = np.full(len(points), np.iinfo(np.uint64).max, np.uint64)
    for x, (values, masks) in zip(points.T, prefix_masks(entries)):
        near &= masks[np.searchsorted(values, x + radius, "right")] ^ masks[np.searchsorted(values, x - radius, "left")]
    return near


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance; of equally near entries, the first."""
    # The entry that is next in the first dimension bounds the distance to the nearest.
    order = np.argsort(entries[:, 0], kind="stable")
    guess = order[np.minimum(np.searchsorted(entries[order, 0], points[:, 0]), len(order) - 1)]
    bound = ((points - entries[guess]) ** 2).sum(axis=1)
    near = candidates(points, entries, np.sqrt(bound.astype(np.float64)).astype(np.int64) + 1)
    bits = np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, entry = np.nonzero(bits)
    distance = ((points[row] - entries[entry]) ** 2).sum(axis=1)
    heads = np.searchsorted(row, np.arange(len(points)))
    least = np.minimum.reduceat(distance, heads)
    hits = np.flatnonzero(distance == least[row])
    return entry[hits[np.searchsorted(row[hits], np.arange(len(points)))]], least


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of scaled integers."""
    if (np.diff(vectors.offsets.to_numpy()) != width).any():
        raise ValueError(f"a vector does not have {width} components like the first one")
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if (np.abs(values) > LARGEST).any():
        raise ValueError(f"a component is beyond {LARGEST // SCALE}")
    return values.astype(np.int64).reshape(len(vectors), width)


def _blocks(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple]:
    """Slices of rows with their integer parts, codes and squared distances."""
    parts, _, width = books.shape
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            rows = batch.slice(at, ROWS)
            values = _integers(rows.column("vector"), parts * width).reshape(rows.num_rows, parts, width)
            found = [nearest(values[:, p], books[p]) for p in range(parts)]
            yield rows, values, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _summer(books: np.ndarray):
    """A function for mapInArrow: one row per part, entry and dimension with the sum and number of a task's vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for _, values, codes, _ in _blocks(batches, books):
            for p in range(len(books)):
                np.add.at(total[p], codes[:, p], values[:, p])
                count[p] += np.bincount(codes[:, p], minlength=books.shape[1])
        part, entry, place = np.nonzero(np.broadcast_to(count[:, :, None] > 0, books.shape))
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, (part, entry, place, total[part, entry, place], count[part, entry]))], ["part", "entry", "place", "total", "n"]
        )

    return add


def _coder(books: np.ndarray):
    """A function for mapInArrow: (id, label, vector) to (id, label, code, error)."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, codes, distances in _blocks(batches, books):
            text = [c.tobytes().hex() for c in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("label"), pa.array(text, pa.string()), pa.array(distances.sum(axis=1))], ["id", "label", "code", "error"]
            )

    return code


def usable(vector: Column) -> Column:
    """Whether a vector is not null and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, place) for usable vectors (id, vector).

    They start as the parts of the vectors with the smallest ids. In each round,
    every entry moves to the mean of the parts nearest to it. Only sums reach
    the driver: one number per task, entry and place is shuffled.
    """
    first = vectors.orderBy("id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    width = len(first[0]) if len(first) else parts
    if width % parts or not width:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    books = _integers(first, width).reshape(len(first), parts, width // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds if len(first) else 0):
        sums = vectors.select("vector").mapInArrow(_summer(books), "part long, entry long, place long, total long, n long")
        sums = sums.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        books = books.copy()
        for part, entry, place, total, n in sums.collect():
            books[part, entry, place] = int(total) // n
    return books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per usable vector: id, `code`, `error`, `label_error` and `codebooks_sha256`.

    `code` has two hex digits per part, `error` is the squared distance between
    the vector and its code in units of 1/256, and `label_error` the sum of
    `error` over all rows with the same label.

    Vectors that are null or have a null, NaN or infinite component are left
    out. Repeated rows count each time, null ids and labels are kept (null
    labels are summed together), other columns are ignored, and an empty table
    gives an empty table. Vectors of different lengths and components beyond
    260,000 raise an error.
    """
    kinds = [vectors.schema[c].dataType.simpleString() for c in (id, label)]
    given = vectors.where(usable(F.col(vector))).select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    books = fit_codebooks(given)
    coded = stored(given.mapInArrow(_coder(books), f"id {kinds[0]}, label {kinds[1]}, code string, error long"), "codes")
    total = coded.groupBy(F.col("label").alias("label_")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(total, F.col("label").eqNullSafe(F.col("label_")))
    return joined.select(F.col("id").alias(id), "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))

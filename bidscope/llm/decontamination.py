"""Finds documents that contain benchmark items, also with their passages reordered.

Greedy string tiling over word sequences: shared five-word seeds are joined,
neighbouring seeds grow into matches, and the longest match that overlaps no
earlier one is marked until none is left. An item counts as contained when the
marked matches cover enough of its words, in whatever order they stand.

Seeds are compared by Karp-Rabin hashes of 64 bits. A bit table of fixed size,
made from the benchmark's seeds, keeps other seeds out of the shuffle; the join
drops the few that pass it by chance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.hashing import lower_words, sequences, text_slices
from bidscope.llm.tables import stored

#: Words in a seed, and so in the shortest match.
SEED_WORDS = 5
#: Share of an item's words that the matches must cover.
COVERAGE = 0.6
#: The bit table has 2 ** SLOT_BITS words of 64 bits (2 MB).
SLOT_BITS = 18


def bit_table(seeds: DataFrame) -> np.ndarray:
    """A table of 64-bit words with a bit set for each value of column `seed`; its size is fixed."""
    slot = F.col("seed").bitwiseAND((1 << SLOT_BITS) - 1).cast("int")
    bit = F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(seed, {SLOT_BITS}) & 63 AS INT))")
    rows = seeds.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << SLOT_BITS, np.int64)
    table[rows["slot"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint64)


def _seeder(keys: list[str], lengths: list[int], table: np.ndarray | None = None):
    """A function for mapInArrow: the seeds of each text that are in `table`, with their place.

    Rows are (*keys, at, seed, words), `words` being the number of words in the
    text. With a table, seeds of all `lengths` are looked up; without one, each
    text has seeds of the greatest length that fits it.
    """

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words, rows = lower_words(batch.column("text"))
            count = np.bincount(rows, minlength=batch.num_rows)
            each = [sequences(words, rows, n) for n in lengths]
            if table is None:
                right = [np.minimum(count[rows[at]], max(lengths)) == n for n, (_, at) in zip(lengths, each)]
                each = [(found[r], at[r]) for r, (found, at) in zip(right, each)]
            found, at = map(np.concatenate, zip(*each))
            if table is not None:
                slot = (found & np.uint64(len(table) - 1)).astype(np.int64)
                bit = (found >> np.uint64(SLOT_BITS)) & np.uint64(63)
                kept = ((table[slot] >> bit) & np.uint64(1)).astype(bool)
                found, at = found[kept], at[kept]
            row = rows[at]
            place = at - (np.cumsum(count) - count)[row]
            names = [*keys, "at", "seed", "words"]
            own = [batch.column(k).take(pa.array(row)) for k in keys]
            yield pa.RecordBatch.from_arrays([*own, pa.array(place), pa.array(found.view(np.int64)), pa.array(count[row])], names)

    return seeds


def tiles(doc_at: np.ndarray, item_at: np.ndarray, n: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from the places of equal `n`-word seeds: (place in doc, place in item, words).

    The longest match is marked first, the earliest of equal ones. A match that
    overlaps marked words is cut to its free parts, which stay candidates if
    they still have `n` words.
    """
    pairs = np.unique(np.stack([doc_at - item_at, doc_at], axis=1), axis=0)
    breaks = np.flatnonzero((np.diff(pairs[:, 0]) != 0) | (np.diff(pairs[:, 1]) != 1)) + 1
    heads, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(pairs)]])
    heap = [(-int(e - h + n - 1), int(pairs[h, 1]), int(pairs[h, 1] - pairs[h, 0])) for h, e in zip(heads, ends)]
    heapq.heapify(heap)
    in_doc, in_item = np.zeros(int(doc_at.max()) + n, bool), np.zeros(int(item_at.max()) + n, bool)
    marked = []
    while heap:
        size, d, i = heapq.heappop(heap)
        size = -size
        taken = in_doc[d : d + size] | in_item[i : i + size]
        if not taken.any():
            in_doc[d : d + size] = in_item[i : i + size] = True
            marked.append((d, i, size))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]])))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= n:
                heapq.heappush(heap, (a - b, d + a, i + a))
    return marked


def _tiler(n: int):
    def tile(group: pa.Table) -> pa.Table:
        marked = tiles(group["at"].to_numpy(), group["item_at"].to_numpy(), min(n, group["item_words"][0].as_py()))
        one = group.slice(0, 1).select(["doc", "text_key", "item", "item_words"])
        kind = pa.list_(pa.struct([("doc_word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())]))
        spans = [{"doc_word": d, "item_word": i, "words": size} for d, i, size in sorted(marked)]
        return one.append_column("tiles", pa.array([spans], kind))

    return tile


def contained_items(
    docs: DataFrame, items: DataFrame, doc: str = "doc_id", item: str = "item_id", text: str = "text", coverage: float = COVERAGE, seed_words: int = SEED_WORDS
) -> DataFrame:
    """One row per document text and benchmark item that it contains.

    Columns: the two ids, `text_key` (xxhash64 of the document's text, which
    tells rows with the same id apart), `coverage` (share of the item's words
    in matches) and `tiles` (place in the document, place in the item and
    length of each match, in words). Case and punctuation don't count.

    Null texts count as empty and match nothing. Items of fewer than
    `seed_words` words match where all their words stand together. Repeated document rows give one row, and so do repeated
    items with the same id and text. Rows with a null id are kept with that
    null. Other columns are ignored.
    """
    kinds = {"doc": docs.schema[doc].dataType.simpleString(), "item": items.schema[item].dataType.simpleString()}
    texts = items.select(F.col(item).alias("item"), F.coalesce(text, F.lit("")).alias("text")).distinct()
    wanted = texts.withColumn("item_key", F.xxhash64("text")).mapInArrow(
        _seeder(["item", "item_key"], list(range(1, seed_words + 1))), f"item {kinds['item']}, item_key long, at long, seed long, words long"
    )
    wanted = stored(wanted, "benchmark-seeds").withColumnsRenamed({"at": "item_at", "words": "item_words"})
    # One number for each seed length that occurs.
    lengths = [r[0] for r in wanted.select(F.least("item_words", F.lit(seed_words))).distinct().collect()] or [seed_words]
    found = docs.select(F.col(doc).alias("doc"), F.coalesce(text, F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    found = found.mapInArrow(
        _seeder(["doc", "text_key"], lengths, bit_table(wanted)), f"doc {kinds['doc']}, text_key long, at long, seed long, words long"
    )
    shared = found.drop("words").join(wanted, "seed")
    tiled = shared.groupBy("doc", "text_key", "item", "item_key").applyInArrow(
        _tiler(seed_words),
        f"doc {kinds['doc']}, text_key long, item {kinds['item']}, item_words long, tiles array<struct<doc_word: long, item_word: long, words: long>>",
    )
    covered = F.aggregate("tiles", F.lit(0).cast("long"), lambda total, tile: total + tile["words"]) / F.col("item_words")
    return (
        tiled.withColumn("coverage", covered)
        .where(F.col("coverage") >= coverage)
        .select(F.col("doc").alias(doc), F.col("item").alias(item), "text_key", "coverage", "tiles")
    )

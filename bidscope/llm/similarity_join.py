"""Join of documents whose word sequences overlap: MinHash banding, verified on full sets.

Every document is the set of its five-word sequences. Banding finds candidate
pairs, whose Jaccard similarity is then computed on the full sets.

1. One pass over the texts hashes each set and its MinHash bands. Documents
   with equal sets fall into one class at once.
2. The rows are shuffled on the band hashes. Each bucket links its members to
   its smallest one, so that a bucket of any size adds one row per member.
   Connected buckets form a candidate group.
3. Only texts of candidate groups are read again. Documents that share no more
   than a page template can form a large group without similar pairs, so groups
   above one block are split: similar sets share one of their rarest sequences,
   and only documents connected by such sequences stay together.
4. Groups that are still large are dealt into blocks, and each pair of blocks is
   compared in one task by a matrix product. A task returns the number of
   similar documents per document and links that connect them, never the pairs
   themselves.
5. The verified links are contracted to classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.hashing import lower_words, mix, sequences, text_slices
from bidscope.llm.tables import components, stored

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
#: A block of a candidate group holds about this many documents and characters.
BLOCK_ROWS = 800
BLOCK_CHARS = 4_000_000
#: How common sequences are is counted in this many slots, by hash; the driver holds one number for each.
SLOTS = 1 << 20


def choose_bands(threshold: float, recall: float, most: int = 128) -> tuple[int, int]:
    """Bands and rows per band that find a pair at `threshold` with probability `recall`.

    More rows per band give fewer false candidates but need more bands; the
    most rows win whose hashes stay within `most` (one row always does).
    """
    plans = [(math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows))), rows) for rows in range(1, 17)]
    return [plan for plan in plans if plan[0] * plan[1] <= most or plan[1] == 1][-1]


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct `n`-word sequences of each text, as hashes sorted by row, and their rows.

    A text of fewer words is one sequence of all its words; without words the set is empty.
    """
    words, rows = lower_words(texts)
    found, at = sequences(words, rows, n)
    count = np.bincount(rows, minlength=len(texts))
    short = np.flatnonzero((count > 0) & (count < n))
    ends = np.cumsum(count)
    whole = [mix(np.add.reduce(words[ends[r] - count[r] : ends[r]] * np.arange(3, 3 + 2 * count[r], 2, dtype=np.uint64), keepdims=True)) for r in short]
    found, of = np.concatenate([found, *whole]), np.concatenate([rows[at], short])
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[new], of[new]


def _signer(n: int, bands: int, rows: int):
    """A function for mapInArrow: adds `set_id` and `bands` to (doc, text_key, text), dropping the text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in text_slices(batches, "text"):
            found, of = shingle_sets(batch.column("text"), n)
            held = np.unique(of)
            heads = np.searchsorted(of, held)
            sets, keys = np.zeros(batch.num_rows, np.uint64), np.zeros((batch.num_rows, bands), np.uint64)
            if len(held):
                sets[held] = mix(np.add.reduceat(mix(found), heads))
                for band in range(bands):
                    key = np.full(len(held), band + 1, np.uint64)
                    for factor in factors[band * rows : (band + 1) * rows]:
                        key = mix(key + np.minimum.reduceat(found * factor, heads))
                    keys[held, band] = key
            empty = ~np.isin(np.arange(batch.num_rows), held)
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("text_key"), pa.array(sets.view(np.int64), mask=empty), lists],
                ["doc", "text_key", "set_id", "bands"],
            )

    return sign


def _slot_counter(n: int):
    """A function for mapInArrow: how often the sequences of each slot occur in the task's texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in text_slices(batches, "text"):
            found, _ = shingle_sets(batch.column("text"), n)
            total += np.bincount((found % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "uses"])

    return count


def rarest(found: np.ndarray, of: np.ndarray, uses: np.ndarray, threshold: float) -> np.ndarray:
    """Positions of each set's rarest elements, so many that sets with `threshold` similarity share one.

    Such sets share at least `threshold` of the elements of either. If a set's
    elements are in any order that is the same for all sets, its first shared
    element has all other shared ones behind it, so it can't come later than
    after the elements that need not be shared.
    """
    order = np.lexsort((found, uses[(found % np.uint64(len(uses))).astype(np.int64)], of))
    size = np.bincount(of)
    place = np.arange(len(of)) - (np.cumsum(size) - size)[of]
    return order[place <= (size - np.ceil(threshold * size - 1e-9))[of]]


def _rarest_finder(n: int, threshold: float, uses: np.ndarray):
    """A function for mapInArrow: the rarest sequences of each text of (root, set_id, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found, of = shingle_sets(batch.column("text"), n)
            at = rarest(found, of, uses, threshold)
            row = pa.array(of[at])
            yield pa.RecordBatch.from_arrays(
                [batch.column("root").take(row), batch.column("set_id").take(row), pa.array(found[at].view(np.int64))], ["root", "set_id", "sequence"]
            )

    return find


def connected(keyed: DataFrame, *key: str) -> DataFrame:
    """Groups of `set_id` that are connected by equal keys: one row (set_id, root) per set with a partner.

    Each key links its sets to the smallest one, so a key of any size adds one row per set.
    """
    shared = keyed.groupBy(*key).agg(F.min("set_id").alias("lead"), F.max("set_id").alias("last")).where("lead < last")
    groups = components(keyed.join(shared.drop("last"), [*key]), "set_id", "lead")
    return groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct()).withColumnRenamed("node", "set_id")


def block_counts(members: DataFrame) -> DataFrame:
    """The number of blocks of each candidate group."""
    size = members.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.sum("chars").alias("chars"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("chars") / BLOCK_CHARS, F.lit(1)))
    return size.select("root", blocks.cast("int").alias("blocks"))


def split_groups(members: DataFrame, words: int = WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """The candidates `members` (set_id, root, text, chars, ...) with groups above one block split.

    Sets that can't be similar to any other of their group are left out. No
    similar pair is separated. Common sequences are told from rare ones by
    counts over all texts of such groups.
    """
    large = block_counts(members).where("blocks > 1").select("root")
    texts = members.join(large, "root", "left_semi").select("root", "set_id", "text")
    counts = texts.select("text").mapInArrow(_slot_counter(words), "slot long, uses long").groupBy("slot").agg(F.sum("uses").alias("uses")).toArrow()
    uses = np.zeros(SLOTS, np.int64)
    uses[counts["slot"].to_numpy()] = counts["uses"].to_numpy()
    keyed = stored(texts.mapInArrow(_rarest_finder(words, threshold, uses), "root long, set_id long, sequence long"), "rarest")
    parts = connected(keyed, "root", "sequence")
    return members.join(large, "root", "left_anti").unionByName(members.drop("root").join(parts, "set_id"))


def similar(found: np.ndarray, of: np.ndarray, n: int, threshold: float) -> np.ndarray:
    """The n x n matrix of which sets have at least `threshold` Jaccard similarity.

    `found` holds the elements and `of` the set of each. Elements of one set
    only can't be shared; the others are columns of a 0/1 matrix, multiplied
    with itself a block of columns at a time.
    """
    size = np.bincount(of, minlength=n)
    _, column, uses = np.unique(found, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    renumbered = np.cumsum(uses > 1) - 1
    column, of = renumbered[column[shared]], of[shared]
    order = np.argsort(column, kind="stable")
    column, of = column[order], of[order]
    both = np.zeros((n, n), np.float32)
    width = 4096
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [a, a + width]))
        held = np.zeros((n, min(width, int(column[-1]) + 1 - a)), np.float32)
        held[of[part], column[part] - a] = 1
        both += held @ held.T
    union = np.maximum(size[:, None] + size[None, :] - both.astype(np.float64), 1)
    return both / union >= threshold


def _verifier(n: int, threshold: float):
    """A function for applyInArrow over a pair of blocks of one candidate group."""

    def verify(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        sets, first = np.unique(group["set_id"].to_numpy(), return_index=True)
        copies, block = (group[c].to_numpy()[first] for c in ("copies", "block"))
        found, of = shingle_sets(group["text"].combine_chunks().take(pa.array(first)), n)
        near = similar(found, of, len(sets), threshold)
        if group["low"][0].as_py() != group["high"][0].as_py():
            near &= block[:, None] != block[None, :]  # pairs inside a block have a task of their own
        np.fill_diagonal(near, False)
        label, before = np.arange(len(sets)), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(near, label[None, :], len(sets)).min(axis=1))
            label = label[label]
        return pa.table({"set_id": sets, "links": near.astype(np.int64) @ copies, "joined": sets[label]})

    return verify


def similar_documents(
    docs: DataFrame, doc: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, words: int = WORDS, recall: float = RECALL, keys: bool = False
) -> DataFrame:
    """One row per row of `docs`: its id, `class_id`, `copy_id` and `n_links`.

    `n_links` counts the other rows whose word-sequence sets have a Jaccard
    similarity of `threshold` or more, `class_id` is the smallest id among all
    rows connected by such links, and `copy_id` the smallest id among rows with
    an equal set. Case and punctuation don't count.

    A null text counts as empty. Texts without words are similar to nothing:
    both ids are their own. Repeated rows are copies of each other. Rows with a
    null id take part, and a class of such rows only has a null id. With `keys`,
    `text_key` (xxhash64 of the text) tells rows with the same id apart, and
    `class_key` classes without ids; it is null for texts without words. Other
    columns are ignored. A group of m different similar texts costs
    m * m / BLOCK_ROWS row copies and no row per pair.
    """
    bands, rows = choose_bands(threshold, recall)
    kind = docs.schema[doc].dataType.simpleString()
    texts = docs.select(F.col(doc).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    signed = stored(
        texts.mapInArrow(_signer(words, bands, rows), f"doc {kind}, text_key long, set_id long, bands array<long>"), "signatures"
    )
    held = signed.where("set_id IS NOT NULL")

    groups = connected(held.select("set_id", F.explode("bands").alias("band")), "band")

    sets = held.groupBy("set_id").agg(
        F.min(F.struct("doc", "text_key")).alias("one"), F.min("doc").alias("copy_id"), F.count(F.lit(1)).alias("copies")
    )
    sets = stored(sets, "sets")
    members = sets.join(groups, "set_id").select("set_id", "root", "copies", "one.*")
    members = members.withColumnsRenamed({"doc": "doc_", "text_key": "key_"})
    members = texts.join(members, F.col("doc").eqNullSafe(F.col("doc_")) & (F.col("text_key") == F.col("key_")))
    members = stored(members.select("set_id", "root", "copies", "text", F.length("text").alias("chars")), "candidates")
    members = split_groups(members, words, threshold)

    dealt = members.join(block_counts(members), "root").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(
        "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set_id", "copies", "text"
    )
    # The join has dealt the rows by group; this deals the pairs of blocks of one group apart.
    dealt = dealt.repartition("root", "low", "high")
    verified = dealt.groupBy("root", "low", "high").applyInArrow(
        _verifier(words, threshold), "set_id long, links long, joined long"
    )
    verified = stored(verified, "verified")

    links = verified.groupBy("set_id").agg(F.sum("links").alias("links"))
    classes = components(verified, "set_id", "joined").withColumnRenamed("node", "set_id")
    rooted = sets.join(links, "set_id", "left").join(classes, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    lowest = rooted.groupBy("root").agg(F.min("copy_id").alias("class_id"))
    known = rooted.join(lowest, "root").select(
        "set_id", "root", "class_id", "copy_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    alone = F.col("set_id").isNull()
    return (
        signed.select("doc", "text_key", "set_id")
        .join(known, "set_id", "left")
        .select(
            F.col("doc").alias(doc),
            F.when(alone, F.col("doc")).otherwise(F.col("class_id")).alias("class_id"),
            F.when(alone, F.col("doc")).otherwise(F.col("copy_id")).alias("copy_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            *([F.col("text_key"), F.col("root").alias("class_key")] if keys else []),
        )
    )

"""Aligns the tokens of two tokenizers over a corpus, and weighs each link by the documents that have it.

Two tokens are linked where their bytes overlap. How many documents link a pair
of ids tells true counterparts from chance, and needs counts over the whole
corpus for more pairs than a task can hold. They are counted outside memory:

1. Each task aligns some megabytes of text. Its records (pair, document, uses)
   are dealt by the digits of the first id into buckets, sorted, and written as
   compressed runs.
2. The runs of a bucket are merged in groups, then the merged ones, until one is
   left. A heap finds the run whose next frame is needed, so a merge holds one
   frame of each run. As all pairs of one first id lie together, the highest
   count of each is known at once.
3. The runs are read again beside their bucket's counts, and give back what each
   document gets from the bucket. These contributions are added up by document.

No step holds more than a fixed number of runs, however common a pair is.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.hashing import text_bytes, text_slices
from bidscope.llm.tables import stored
from bidscope.llm.tokens import ByteTokenizer, byte_vocabulary, chunked

#: Buckets of first ids; a task's records make a run for each.
BUCKETS = 64
#: Runs that one task merges or reads.
RUNS = 400
#: Pairs in a frame, the part of a run that is unpacked at a time.
FRAME = 65_536
#: Characters of text that make a set of runs.
SLICE = 4 << 20
#: White space in the second vocabulary's pieces.
SPACE = "▁"


class Spelling:
    """The bytes of every id of a vocabulary."""

    def __init__(self, tokens: dict[int, bytes]):
        self.sizes = np.zeros(max(tokens) + 1, np.int64)
        self.sizes[list(tokens)] = [len(t) for t in tokens.values()]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens[n] for n in sorted(tokens)), np.uint8)

    def ends(self, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each token ends in `data`, and which chunks (from bound to bound) their `counts` tokens spell exactly."""
        sizes = self.sizes[ids]
        total = np.concatenate([[0], np.cumsum(sizes)])
        edges = np.concatenate([[0], np.cumsum(counts)])
        spelled = self.data[_ranges(self.starts[ids], sizes)]
        right = np.diff(total[edges]) == np.diff(bounds)
        lengths = np.diff(bounds)[right]
        same = spelled[_ranges(total[edges[:-1]][right], lengths)] == data[_ranges(bounds[:-1][right], lengths)]
        wrong = np.concatenate([[0], np.cumsum(~same)])[np.concatenate([[0], np.cumsum(lengths)])]
        right[np.flatnonzero(right)[np.diff(wrong) > 0]] = False
        return total[1:] + np.repeat(bounds[:-1] - total[edges[:-1]], counts), right


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at `starts`, one range after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _totals(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[edges])


def _cuts(data: np.ndarray, offsets: np.ndarray, inner: bool) -> np.ndarray:
    """Starts of chunks whose tokens don't depend on their neighbours: rows, and single spaces before a word."""
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    if not inner or len(data) < 3:
        return heads
    # Some letters outside ASCII share a first byte with white space; before those no cut is made.
    found = (data[1:-1] == 32) & (data[:-2] != 32) & (data[2:] > 32) & ~np.isin(data[2:], [0xC2, 0xE1, 0xE2, 0xE3])
    return np.union1d(np.flatnonzero(found) + 1, heads)


class Aligner:
    """Aligns whole columns of text; every distinct chunk of a column is encoded once."""

    def __init__(self, first: str, second: bytes):
        self.first = ByteTokenizer(first, plain=True)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        pieces = [self.second.id_to_piece(n) for n in range(self.second.get_piece_size())]
        self.separable = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        as_bytes = lambda n, p: bytes([int(p[3:5], 16)]) if self.second.is_byte(n) else p.replace(SPACE, " ").encode()
        self.spellings = (
            Spelling({n: t for t, n in byte_vocabulary(first).items()}),
            Spelling({n: as_bytes(n, p) for n, p in enumerate(pieces)}),
        )

    def align(self, texts: pa.Array) -> tuple[dict[str, np.ndarray | list], np.ndarray, np.ndarray]:
        """Counts per row, and the links of all rows: the pair of ids, and the row."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        led = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
        data, offsets = text_bytes(led)
        starts = _cuts(data, offsets, self.separable)
        chunks = chunked(data, starts)
        words, used = chunks.dictionary.to_pylist(), chunks.indices.to_numpy()
        text, bounds = text_bytes(chunks.dictionary)
        # The second tokenizer puts a space before each text, and every chunk begins with one.
        found = [[self.first.encode(w) for w in words], self.second.encode([w[1:] for w in words], num_threads=1)]
        ids, counts, ends, right = [], [], [], np.ones(len(words), bool)
        for spelling, tokens in zip(self.spellings, found):
            n = np.fromiter(map(len, tokens), np.int64, len(words))
            flat = np.fromiter((t for w in tokens for t in w), np.int64, int(n.sum()))
            at, good = spelling.ends(flat, n, text, bounds)
            ids.append(flat), counts.append(n), ends.append(at)
            right &= good
        for k in (0, 1):
            kept = np.repeat(right, counts[k])
            ids[k], ends[k], counts[k] = ids[k][kept], ends[k][kept], np.where(right, counts[k], 0)

        # Overlapping tokens share exactly one stretch between neighbouring ends.
        stretches, common = np.union1d(*ends), np.intersect1d(*ends)
        pairs = (ids[0][np.searchsorted(ends[0], stretches)] << 32) | ids[1][np.searchsorted(ends[1], stretches)]
        links, groups = (_totals(np.ones(len(e)), np.searchsorted(e, bounds, "right")) for e in (stretches, common))
        listed = self._listed(ids, ends, common, bounds)

        edges = np.searchsorted(starts, offsets)
        bad = _totals(~right[used], edges) > 0
        rows = {name: np.where(bad, 0, _totals(n[used], edges)) for name, n in zip(("n_a", "n_b", "n_groups", "n_links"), (*counts, groups, links))}
        rows["groups_sha256"] = [
            "" if bad[r] or a == b else hashlib.sha256(memoryview(text_bytes(listed.take(pa.array(used[a:b])))[0])[:-1]).hexdigest()
            for r, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist()))
        ]
        row = np.repeat(np.arange(len(texts)), np.diff(edges))
        kept = ~bad[row]
        used, row = used[kept], row[kept]
        return rows, pairs[_ranges((np.cumsum(links) - links)[used], links[used])], np.repeat(row, links[used])

    @staticmethod
    def _listed(ids: list, ends: list, common: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Each chunk's groups as text, such as `1,2|3;4|5,6;`."""
        group = [np.searchsorted(common, e) for e in ends]
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        marks = []
        for side, last in ((0, "|"), (1, ";")):
            final = np.isin(ends[side], common, assume_unique=True)
            number = pa.array(ids[side]).cast(pa.large_string())
            mark = pc.if_else(pa.array(final), pa.scalar(last, pa.large_string()), pa.scalar(",", pa.large_string()))
            marks.append(pc.binary_join_element_wise(number, mark, pa.scalar("", pa.large_string())))
        data, offsets = text_bytes(pa.concat_arrays(marks).take(pa.array(order)))
        ended = np.concatenate(ends)[order]
        # The tokens of a chunk stay together, so its last one ends its text.
        chunk = np.searchsorted(bounds, ended, "left")
        edges = offsets[np.searchsorted(chunk, np.arange(1, len(bounds) + 1))]
        return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])


def shrunk(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on as compressed bytes, in the smallest width that holds them all."""
    width = np.min_scalar_type(values.max() if len(values) else 0).itemsize
    return zstandard.compress(bytes([width]) + values.astype(f"<u{width}").tobytes())


def grown(blob: bytes) -> np.ndarray:
    """What `shrunk` was given."""
    raw = zstandard.decompress(blob)
    return np.frombuffer(raw, f"<u{raw[0]}", offset=1).astype(np.int64)


def frames(pairs: np.ndarray, counts: np.ndarray) -> dict[str, list[bytes]]:
    """Sorted pairs and their counts as the frames of a run; pairs are stored as steps."""
    cuts = range(0, len(pairs), FRAME)
    return {
        "pairs": [shrunk(np.diff(pairs[c : c + FRAME], prepend=0)) for c in cuts],
        "counts": [shrunk(counts[c : c + FRAME]) for c in cuts],
    }


def merged(runs: list[tuple[list[bytes], list[bytes]]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merges sorted runs: every pair once, in order, with the sum of its counts.

    The heap holds the last pair of each run's open frame. Up to the smallest of
    them, no run can have anything left in a closed frame.
    """
    ahead = [iter(zip(*run)) for run in runs]
    heap: list[tuple[int, int]] = []
    opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def advance(k: int) -> None:
        for pairs, counts in ahead[k]:
            opened[k] = np.cumsum(grown(pairs)), grown(counts)
            heapq.heappush(heap, (int(opened[k][0][-1]), k))
            return

    for k in range(len(runs)):
        advance(k)
    while heap:
        last, k = heapq.heappop(heap)
        done = []
        for j, (pairs, counts) in opened.items():
            cut = np.searchsorted(pairs, last, "right")
            done.append((pairs[:cut], counts[:cut]))
            opened[j] = pairs[cut:], counts[cut:]
        del opened[k]
        pairs, counts = map(np.concatenate, zip(*done))
        if len(pairs):
            order = np.argsort(pairs, kind="stable")
            heads = np.flatnonzero(np.diff(pairs[order], prepend=-1))
            yield pairs[order][heads], np.add.reduceat(counts[order], heads)
        advance(k)


RUN = "pairs array<binary>, counts array<binary>"


def _aligner(first: str, second: bytes, buckets: int):
    """A function for mapInArrow: (part, doc, text) to one row per document and one per run."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(first, second), 0
        for batch in text_slices(batches, "text", SLICE):
            part = (batch.column("part")[0].as_py() << 32) + number
            number += 1
            rows, pairs, row = aligner.align(batch.column("text"))
            known, pairs = np.unique(pairs, return_inverse=True)
            # The pairs in the order of the runs: by bucket, then by value.
            order = np.lexsort((known, (known >> 32) % buckets))
            rank = np.empty(len(known), np.int64)
            rank[order] = np.arange(len(known))
            record, uses = np.unique(rank[pairs] * batch.num_rows + row, return_counts=True)
            known, of, docs = known[order], record // batch.num_rows, record % batch.num_rows
            counts = np.bincount(of, minlength=len(known))
            bucket = (known >> 32) % buckets
            heads = np.searchsorted(bucket, np.arange(buckets + 1))
            edges = np.searchsorted(of, heads)
            runs = [
                {"bucket": b, **frames(known[a:z], counts[a:z]), "docs": shrunk(docs[c:d]), "uses": shrunk(uses[c:d])}
                for b, (a, z, c, d) in enumerate(zip(heads, heads[1:], edges, edges[1:]))
                if a < z
            ]
            total = batch.num_rows + len(runs)
            pad = lambda values, kind: pa.concat_arrays([pa.array(values, kind), pa.nulls(len(runs), kind)])
            own = lambda name, kind: pa.concat_arrays([pa.nulls(batch.num_rows, kind), pa.array([r[name] for r in runs], kind)])
            columns = {
                "part": pa.array(np.full(total, part)),
                "place": pad(np.arange(batch.num_rows), pa.int32()),
                "doc": pad(batch.column("doc"), batch.column("doc").type),
                **{name: pad(values, pa.string() if name == "groups_sha256" else pa.int64()) for name, values in rows.items()},
                "bucket": own("bucket", pa.int32()),
                **{name: own(name, pa.list_(pa.binary())) for name in ("pairs", "counts")},
                **{name: own(name, pa.binary()) for name in ("docs", "uses")},
            }
            yield pa.RecordBatch.from_pydict(columns)

    return align


def _merge(group: pa.Table) -> pa.Table:
    """For applyInArrow over some runs of a bucket: one run with their sums."""
    runs = list(zip(group["pairs"].to_pylist(), group["counts"].to_pylist()))
    pairs, counts = map(np.concatenate, zip(*merged(runs)))
    kind = pa.list_(pa.binary())
    one = frames(pairs, counts)
    return group.slice(0, 1).select(["bucket", "part"]).append_column("pairs", pa.array([one["pairs"]], kind)).append_column("counts", pa.array([one["counts"]], kind))


def corpus_counts(runs: DataFrame, fan: int = RUNS) -> DataFrame:
    """One run per bucket with the documents of every pair, merged from at most `fan` runs at a time."""
    now = runs.select("bucket", "part", "pairs", "counts")
    most = runs.groupBy("bucket").count().agg(F.max("count")).first()[0] or 0
    while True:
        groups = -(-most // fan)
        dealt = now.withColumn("group", F.pmod(F.xxhash64("part"), F.lit(max(groups, 1))))
        now = stored(dealt.groupBy("bucket", "group").applyInArrow(_merge, f"bucket int, part long, {RUN}"), "pair-counts", "none")
        if groups <= 1:
            return now.drop("part")
        most = groups


def _contribute(runs: pa.Table, counted: pa.Table) -> pa.Table:
    """For a cogroup of some runs of a bucket and its counts: what each run's documents get from it."""
    out = {"part": [], "docs": [], "best": [], "total": []}
    if runs.num_rows:
        pairs, counts = map(np.concatenate, zip(*merged([(counted["pairs"][0].as_py(), counted["counts"][0].as_py())])))
        heads = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
        best = counts == np.repeat(np.maximum.reduceat(counts, heads), np.diff(np.append(heads, len(pairs))))
    for r in range(runs.num_rows):
        row = {name: runs[name][r].as_py() for name in ("part", "pairs", "counts", "docs", "uses")}
        own, n = (np.concatenate([f(grown(b)) for b in row[name]]) for name, f in (("pairs", np.cumsum), ("counts", np.asarray)))
        at = np.repeat(np.searchsorted(pairs, own), n)
        docs, place = np.unique(grown(row["docs"]), return_inverse=True)
        uses, sums = grown(row["uses"]), np.zeros((2, len(docs)), np.int64)
        np.add.at(sums[0], place, uses * best[at])
        np.add.at(sums[1], place, uses * counts[at])
        for name, value in zip(out, (row["part"], shrunk(docs), shrunk(sums[0]), shrunk(sums[1]))):
            out[name].append(value)
    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(out.items(), kinds)})


def _collect(docs: pa.Table, given: pa.Table) -> pa.Table:
    """For a cogroup of the documents of one slice of text and their contributions: adds these up."""
    size = docs.num_rows
    sums = np.zeros((2, size), np.int64)
    for places, *values in zip(*(given[name].to_pylist() for name in ("docs", "best", "total"))):
        at = grown(places)
        for k in (0, 1):
            sums[k][at] += grown(values[k])
    place = docs["place"].to_numpy()
    return docs.drop_columns(["part", "place"]).append_column("n_best", pa.array(sums[0][place])).append_column("count_sum", pa.array(sums[1][place]))


def aligned_tokens(docs: DataFrame, first: str, second: str, doc: str = "doc_id", text: str = "text", buckets: int = BUCKETS, fan: int = RUNS) -> DataFrame:
    """One row per row of `docs`: how its tokens under two tokenizers (A and B) align.

    `first` is the path of a byte-level BPE file in the JSON format of the
    tokenizers library, `second` that of a sentencepiece model that puts a space
    before each text; A gets the same space. Columns: the id; `n_a` and `n_b`,
    the tokens; `n_groups`, the stretches between places where tokens of both
    end; `n_links`, the overlapping pairs; `n_best`, the links whose pair is in
    as many documents as any with the same A id; `count_sum`, the documents that
    have the pair, summed over the links; and `groups_sha256`, the digest of all
    groups in the form `a1,a2|b1;a3|b2,b3`.

    Null and empty texts, and texts that a tokenizer can't reproduce, have no
    tokens: all numbers are 0 and the digest is empty. Strings of special tokens
    are ordinary text. Repeated rows are documents of their own, null ids are
    kept, other columns are ignored, and an empty table gives an empty table.
    """
    with open(first, encoding="utf-8") as a, open(second, "rb") as b:
        models = a.read(), b.read()
    kind = docs.schema[doc].dataType.simpleString()
    given = docs.select(F.spark_partition_id().alias("part"), F.col(doc).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    numbers = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    rows = given.mapInArrow(_aligner(*models, buckets), f"part long, place int, doc {kind}, {numbers}, bucket int, {RUN}, docs binary, uses binary")
    rows = stored(rows, "alignment", "none")
    runs = rows.where("bucket IS NOT NULL").select("part", "bucket", "pairs", "counts", "docs", "uses")

    counts = corpus_counts(runs, fan)
    most = runs.groupBy("bucket").count().agg(F.max("count")).first()[0] or 0
    groups = max(-(-most // fan), 1)
    dealt = runs.withColumn("group", F.pmod(F.xxhash64("part"), F.lit(groups)).cast("int"))
    counts = counts.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    given = dealt.groupBy("bucket", "group").cogroup(counts.groupBy("bucket", "group"))
    given = given.applyInArrow(_contribute, "part long, docs binary, best binary, total binary")

    found = rows.where("bucket IS NULL").select("part", "place", "doc", *(c.split()[0] for c in numbers.split(", ")))
    summed = found.groupBy("part").cogroup(given.groupBy("part")).applyInArrow(_collect, f"doc {kind}, {numbers}, n_best long, count_sum long")
    return summed.withColumnRenamed("doc", doc)

"""Token alignment, balanced packing and vector codes, each against a plain version over small rows."""

import hashlib
import itertools
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from bidscope.llm import balanced_packing, queries, token_alignment, vector_codes
from bidscope.llm.packing import tokenized
from bidscope.llm.tokens import ByteTokenizer

# Made up for the test: odd white space, special tokens, scripts without spaces, and the second vocabulary's own space mark.
TEXTS = [
    "Hello  world\n\n  it's 12 o'clock now   é ñ\t x",
    "",
    None,
    " ",
    "  two",
    "a \u0085b \x1c c　d  e",
    "<|endoftext|> is text  <|endoftext|>\n<s> and </s>",
    "日本語 テキスト 🙂 ok ок",
    "has ▁ a mark",
    "the end of the text\n \n the end",
    "\x00 nul",
    "the end of the text",
    " ".join(f"word{i % 97} and{i % 13}" for i in range(5_000)),
]


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, queries.VOCABULARY), os.path.join(folder, queries.PIECES)


def frame(spark, texts):
    """Documents with ids from 0, and columns named like the operators' own."""
    rows = [(i, t, 1, 2, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, part int, place int, ids string, bucket int")


# --- tokens


@pytest.mark.parametrize("text", [" " * 2_000_000 + "x", "\n" * 2_000_000, "word" + "\n" * 300_000 + "a b", "-" * 300_000], ids=["spaces", "lines", "both", "dashes"])
def test_long_runs_are_tokenised(models, text):
    model = open(models[0], encoding="utf-8").read()
    ids, edge = ByteTokenizer(model).column(pa.array(["a b", text, None]))
    whole = Tokenizer.from_str(model).encode(text, add_special_tokens=False).ids
    assert edge.tolist() == [0, 2, 2 + len(whole), 2 + len(whole)] and ids[2:].tolist() == whole


# --- token alignment


def plain_alignment(texts, models):
    """Alignment by comparing all tokens of a text with each other."""
    first, second = Tokenizer.from_file(models[0]), sentencepiece.SentencePieceProcessor(model_file=models[1])
    first.encode_special_tokens = True
    byte = {n: t for t, n in ByteTokenizer(open(models[0], encoding="utf-8").read()).fast._mergeable_ranks.items()}
    found, docs = [], Counter()
    for text in texts:
        sides = [], []
        if text:
            whole = (" " + text).encode()
            a = [(n, byte[n]) for n in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(n, bytes([int(p[3:5], 16)]) if second.is_byte(n) else p.replace("▁", " ").encode()) for n in second.encode(text) for p in [second.id_to_piece(n)]]
            if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b):
                for side, tokens in zip(sides, (a, b)):
                    ends = list(itertools.accumulate(len(t) for _, t in tokens))
                    side += [(n, end - len(t), end) for (n, t), end in zip(tokens, ends)]
        a, b = sides
        links, at = [], 0
        for x in a:
            while at < len(b) and b[at][2] <= x[1]:
                at += 1
            links += [(x[0], y[0]) for y in itertools.takewhile(lambda y: y[1] < x[2], b[at:])]
        common = np.array(sorted({x[2] for x in a} & {y[2] for y in b}))
        groups = [([], []) for _ in common]
        for k, side in enumerate(sides):
            for token in side:
                groups[np.searchsorted(common, token[2])][k].append(str(token[0]))
        text = ";".join(f"{','.join(g)}|{','.join(h)}" for g, h in groups)
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(text.encode()).hexdigest() if text else ""))
        docs.update(set(links))
    best = {}
    for (a, _), n in docs.items():
        best[a] = max(best.get(a, 0), n)
    return [(*f[:3], len(f[3]), sum(docs[p] == best[p[0]] for p in f[3]), sum(docs[p] for p in f[3]), f[4]) for f in found]


@pytest.mark.parametrize("fan", [2, 400])
def test_alignment_equals_a_plain_version(spark, models, fan):
    texts = [*TEXTS, *TEXTS[9:12]]
    docs = frame(spark, texts).repartition(5)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in token_alignment.aligned_tokens(docs, *models, buckets=3, fan=fan).collect()}
    want = plain_alignment(texts, models)
    assert got == dict(enumerate(want))
    assert [w[0] > 0 for w in want[:10]] == [True, False, False, True, True, True, True, True, False, True]


def test_alignment_of_an_empty_table(spark, models):
    assert token_alignment.aligned_tokens(frame(spark, TEXTS).limit(0), *models).count() == 0


def test_merge_over_many_frames(monkeypatch):
    monkeypatch.setattr(token_alignment, "FRAME", 7)
    rng = np.random.default_rng(1)
    runs, want = [], Counter()
    for size in (0, 1, 30, 100, 100):
        pairs = np.unique(rng.integers(0, 200, size))
        counts = rng.integers(1, 300, len(pairs))
        want.update(dict(zip(pairs.tolist(), counts.tolist())))
        one = token_alignment.frames(pairs, counts)
        runs.append((one["pairs"], one["counts"]))
    pairs, counts = map(np.concatenate, zip(*token_alignment.merged(runs)))
    assert list(zip(pairs.tolist(), counts.tolist())) == sorted(want.items())


# --- balanced packing


def test_balanced_sequences_hold_every_token_once(spark, models):
    texts = [*TEXTS, None, *(" w" * n for n in range(1, 150))]
    rows = balanced_packing.balanced_sequences(frame(spark, texts).coalesce(1), models[0], size=64, part_tokens=3_000).toPandas()
    whole = {r.doc_id: r for r in tokenized(frame(spark, texts), models[0], size=1 << 30).collect()}
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        assert b"".join(map(bytes, pieces.ids)) == bytes(whole[doc].ids)
        assert pieces.start.tolist() == [0, *np.cumsum(pieces.length)[:-1]] and (pieces.doc_tokens == whole[doc].length).all()
    assert rows.doc_id.nunique() == len(texts)
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *np.cumsum(s.length)[:-1]]
        assert s.length.sum() in {2**k for k in range(7)}
    assert balanced_packing.balanced_sequences(frame(spark, texts).limit(0), models[0]).count() == 0


def test_costs_are_balanced_and_few_documents_cut():
    lengths = np.random.default_rng(4).integers(1, 700, 3_000)
    rows = balanced_packing.deal(lengths, 1024, hidden=128)
    full = rows[np.isin(rows[:, 3], np.flatnonzero(np.bincount(rows[:, 3], rows[:, 2]) == 1024))]
    attention = lambda sequence, length: np.bincount(sequence, length.astype(float) ** 2)[np.unique(sequence)]
    dealt = attention(full[:, 3], full[:, 2])
    in_order = np.cumsum(lengths) // 1024
    assert dealt.std() < 0.5 * attention(in_order, lengths).std()
    # Cutting the documents in their order at every 1,024 tokens would cut one per sequence.
    assert len(rows) - len(lengths) < 0.75 * len(dealt)


# --- vector codes


def plain_codes(rows):
    """Codes by comparing every part with every entry, in whole numbers of any size."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    width = len(kept[0][1]) // 16
    parts = [[tuple(math.floor(256 * x) for x in r[1][p * width : (p + 1) * width]) for r in kept] for p in range(16)]
    first = sorted(range(len(kept)), key=lambda i: kept[i][0])[:64]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))
    codes, errors, books = [""] * len(kept), [0] * len(kept), []
    for p in range(16):
        book = [parts[p][i] for i in first]
        for _ in range(2):
            of = [nearest(part, book)[1] for part in parts[p]]
            for k in set(of):
                own = [part for part, o in zip(parts[p], of) if o == k]
                book[k] = tuple(sum(c) // len(own) for c in zip(*own))
        for i, part in enumerate(parts[p]):
            error, k = nearest(part, book)
            codes[i] += f"{k:02x}"
            errors[i] += error
        books += [str(x) for entry in book for x in entry]
    by_label = Counter()
    for r, e in zip(kept, errors):
        by_label[r[2]] += e
    digest = hashlib.sha256(",".join(books).encode()).hexdigest()
    return [(r[0], c, e, by_label[r[2]], digest) for r, c, e in zip(kept, codes, errors)]


@pytest.mark.parametrize("size", [5, 400])
def test_codes_equal_a_plain_version(spark, size):
    rng = np.random.default_rng(5)
    rows = [(int(i), rng.normal(0, 0.2, 48).astype("float32").tolist(), int(i) % 4 or None) for i in rng.permutation(size)]
    rows += [(1000 + i, rows[0][1], 1) for i in range(9)]
    rows += [(-1, None, 1), (-2, [None] + [0.0] * 47, 1), (-3, [math.nan] + [0.0] * 47, 2), (-4, [0.0] * 47 + [-math.inf], 2)]
    table = spark.createDataFrame([(*r, "x", 3) for r in rows], "vec_id long, embedding array<float>, label int, code string, id int").repartition(4)
    assert sorted(map(tuple, vector_codes.vector_codes(table).collect())) == sorted(plain_codes(rows))
    assert vector_codes.vector_codes(table.limit(0)).count() == 0


def test_candidates_hold_the_nearest_entry():
    rng = np.random.default_rng(6)
    for width in (1, 2, 5):
        points, entries = rng.integers(-9, 9, (500, width)), rng.integers(-9, 9, (40, width))
        distance = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        code, error = vector_codes.nearest(points, entries)
        assert (code == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()

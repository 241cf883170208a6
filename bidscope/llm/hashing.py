"""Hashes of words, lines and word sequences over whole Arrow columns of text.

A polynomial hash is evaluated for all segments of a column at once, so the
cost is a few passes of numpy over the bytes and no Python call per word.
Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD1342543DE82EF95)
#: Bytes hashed at once; bounds the working memory.
CHUNK = 1 << 20


def _set(chars: str) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(chars.encode("ascii"))] = True
    return found


#: Bytes that separate words where words are runs of anything but white space.
SPACE = _set(" \t\n\v\f\r")
#: Code points of scripts that write words without spaces between them: Thai and Lao, Tibetan, Myanmar,
#: Khmer, kana, and Chinese characters. Each of their characters counts as a word.
UNSPACED = ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9D), (0x20000, 0x3FFFF))
#: Bytes of words where punctuation separates too; `word_bytes` looks closer at characters outside ASCII.
LETTER = _set("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") | (np.arange(256) >= 128)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in slices of about `limit` bytes of text (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return data, at - at[0]


@cache
def _kinds() -> np.ndarray:
    """For each code point: 0 for letters, digits and marks, 1 for separators, 2 for characters that are words themselves."""
    kinds = np.array([unicodedata.category(chr(c))[0] not in "LMN" for c in range(0x40000)], np.uint8)
    for first, last in UNSPACED:
        kinds[first : last + 1][kinds[first : last + 1] == 0] = 2
    return kinds


def word_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of UTF-8 text belong to words, and where a word starts although the byte before belongs to one."""
    inside, cut = LETTER[data], np.zeros(len(data) + 4, bool)
    at = np.flatnonzero(data >= 0xC2)
    if len(at):
        rest = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
        size = 2 + (data[at] >= 0xE0) + (data[at] >= 0xF0)
        code = rest[at] & np.array([0, 0, 0x1F, 0x0F, 0x07])[size]
        for k in (1, 2, 3):
            code = np.where(size > k, code << 6 | rest[at + k] & 0x3F, code)
        kind = _kinds()[np.minimum(code, 0x3FFFF)]
        for k in range(4):
            inside[(at + k)[(kind == 1) & (size > k)]] = False
        own = kind == 2
        cut[at[own]] = cut[(at + size)[own]] = True
    return inside, cut[: len(data)]


def segments(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each longest run of bytes in `member`; runs end with their row."""
    return runs(member[data], np.zeros(len(data), bool), offsets)


def runs(inside: np.ndarray, cut: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each longest run of bytes that are `inside`; runs end before a `cut` and with their row."""
    first = inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:]
    heads = offsets[:-1][offsets[:-1] < len(inside)]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | cut[1:]
    tails = offsets[1:][offsets[1:] > 0] - 1
    last[tails] = inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the finisher of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base)]), dtype=np.uint64)


def hash_segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each segment's bytes; segments must not be empty."""
    sizes = ends - starts
    out = np.empty(len(starts), np.uint64)
    if not len(starts):
        return out
    powers, total = _powers(BASE, int(sizes.max())), np.cumsum(sizes)
    cuts = np.unique([0, *np.searchsorted(total, np.arange(CHUNK, total[-1], CHUNK)).tolist(), len(starts)])
    for a, b in zip(cuts, cuts[1:]):
        n = sizes[a:b]
        heads = np.cumsum(n) - n
        place = np.arange(int(n.sum())) - np.repeat(heads, n)
        values = (data[place + np.repeat(starts[a:b], n)].astype(np.uint64) + np.uint64(1)) * powers[place]
        out[a:b] = np.add.reduceat(values, heads)
    return mix(out)


def sequences(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every `n` neighbouring words of one row, and the index of its first word."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(words) - n + 1
    total = np.zeros(size, np.uint64)
    for k, power in enumerate(_powers(STEP, n)[1:]):
        total += words[k : k + size] * power
    at = np.flatnonzero(rows[:size] == rows[n - 1 :])
    return mix(total[at]), at


def lower_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of all words in lower case, without punctuation.

    Where a script has no spaces between words, each character is a word.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    starts, ends, rows = runs(*word_bytes(data), offsets)
    return hash_segments(data, starts, ends), rows

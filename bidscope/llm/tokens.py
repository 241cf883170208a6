"""Token ids of whole Arrow columns of text, by a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from bidscope.llm.hashing import text_bytes

#: The vocabulary's rule for splitting text before pairs of bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer chunks (in characters) can overflow tiktoken's splitter.
LONG = 50_000


def byte_vocabulary(model: str) -> dict[bytes, int]:
    """The byte strings of a byte-level BPE vocabulary and their ids, without special tokens.

    `model` is the text of its JSON file. Such files write each byte as a visible
    character: itself, or the next one from U+0100 for bytes that are white space
    or have no glyph.
    """
    found = json.loads(model)
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {t["content"] for t in found.get("added_tokens", [])}
    return {bytes(byte[c] for c in token): n for token, n in found["model"]["vocab"].items() if token not in special}


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where texts can be cut without changing their tokens.

    The vocabulary's rule always starts a new piece at a space before a
    character that is no white space. Some letters outside ASCII share a first
    byte with white space; before those no cut is made.
    """
    inner = np.flatnonzero((data[:-1] == 32) & (data[1:] > 32) & ~np.isin(data[1:], [0xC2, 0xE1, 0xE2, 0xE3]))
    return np.union1d(inner, offsets[:-1][offsets[:-1] < offsets[1:]])


def chunked(data: np.ndarray, starts: np.ndarray) -> pa.DictionaryArray:
    """The pieces of `data` from each start to the next, each distinct one held once."""
    bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()


class ByteTokenizer:
    """Encodes texts as the tokenizers library does, with `add_special_tokens=False`.

    Most text goes through tiktoken, which is faster. Long chunks, on which its
    splitter can overflow, and chunks with special tokens go through the
    tokenizers library. With `plain`, strings of special tokens are ordinary text.
    """

    def __init__(self, model: str, plain: bool = False):
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=byte_vocabulary(model), special_tokens={})
        self.model, self.plain = model, plain
        self.marks = [] if plain else [t["content"] for t in json.loads(model).get("added_tokens", [])]

    @cached_property
    def exact(self) -> Tokenizer:
        found = Tokenizer.from_str(self.model)
        found.encode_special_tokens = self.plain
        return found

    def encode(self, chunk: str) -> list[int]:
        if len(chunk) > LONG or any(m in chunk for m in self.marks):
            return self.exact.encode(chunk, add_special_tokens=False).ids
        return self.fast.encode_ordinary(chunk)

    def column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in one array, and where each row starts and ends in it; null counts as empty."""
        data, offsets = text_bytes(texts)
        starts = chunk_starts(data, offsets)
        for mark in self.marks:
            # White space before a special token is split as at the end of a text.
            found = [m.start() for m in re.finditer(re.escape(mark.encode()), data)]
            if found:
                inside = np.add.outer(found, np.arange(-1, len(mark.encode()))).ravel()
                starts = np.union1d(np.setdiff1d(starts, inside), offsets[:-1][offsets[:-1] < offsets[1:]])
        chunks = chunked(data, starts)
        known = [self.encode(c) for c in chunks.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, known), np.int64, len(known))
        flat = np.fromiter((t for c in known for t in c), np.uint32, int(sizes.sum()))
        used = chunks.indices.to_numpy()
        n = sizes[used]
        ends = np.cumsum(n)
        ids = flat[np.arange(int(n.sum())) + np.repeat((np.cumsum(sizes) - sizes)[used] - (ends - n), n)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]

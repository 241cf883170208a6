"""Quality rules: text counts, and divergence from what is usual in a document's language.

Each document has two histograms: kinds of characters, and common words. Both
are compared with what is usual among all documents of the same language by
Jensen-Shannon distance (base 2, so from 0 to 1). Short texts have noisy
histograms: the limit for characters falls with the length, and texts below a
minimum length are not judged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidscope.llm.hashing import SPACE, _set, hash_segments, lower_words, mix, segments, sequences, text_bytes, text_slices

#: Common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it with as was "
    "der die und den von zu das mit sich auf ist ein "
    "le la les des et est que une dans qui pour du "
    "el los las y en por con para una su al lo"
).split()

#: Fewest words of a text whose text counts are acceptable.
MIN_WORDS = 50
#: Highest percentage of words in repeated three-word windows.
MAX_REPEATED = 50
#: Highest distance to the language's characters for a text of n characters:
#: the first figure, plus the second divided by the square root of n.
MAX_CHARACTER_DISTANCE, CHARACTER_NOISE, MIN_CHARACTERS = 0.15, 1.6, 200
#: Highest distance to the language's common words, for texts with this many of them.
MAX_WORD_DISTANCE, MIN_COMMON = 0.85, 50

SYMBOLS = _set("#*$%&|<>")
_UPPER, _LOWER, _DIGIT = _set("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _set("abcdefghijklmnopqrstuvwxyz"), _set("0123456789")
_HEAD = (np.arange(256) & 0xC0) != 0x80
_OTHER = (np.arange(256) >= 128) & _HEAD
#: Kinds of characters, as bytes; each character counts by its first byte.
CHARACTER_CLASSES = (
    _LOWER,
    _UPPER,
    _DIGIT,
    SPACE,
    SYMBOLS,
    _OTHER,
    (np.arange(256) < 128) & ~(_LOWER | _UPPER | _DIGIT | SPACE | SYMBOLS),
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of COUNTS for each text; words are runs of anything but ASCII white space.

    `n_dup_lines` counts lines with a word that equal an earlier one of the
    text, `n_repeat_words` the words inside three-word windows that the text
    has more than once.
    """
    n = len(texts)
    data, offsets = text_bytes(texts)
    starts, ends, rows = segments(data, offsets, ~SPACE)
    words = hash_segments(data, starts, ends)

    windows, at = sequences(words, rows, 3)
    _, group, uses = np.unique(mix(windows + rows[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words), bool)
    again = at[uses[group] > 1]
    for k in range(3):
        repeated[again + k] = True

    starts, ends, of = segments(data, offsets, np.arange(256) != 10)
    solid = np.concatenate([[0], np.cumsum(~SPACE[data])])
    worded = solid[ends] > solid[starts]
    of = of[worded]
    lines = mix(hash_segments(data, starts[worded], ends[worded]) + of.astype(np.uint64))
    _, first = np.unique(lines, return_index=True)

    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": _per_row((~SPACE & _HEAD)[data], offsets),
        "n_symbols": _per_row(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(of, minlength=n) - np.bincount(of[first], minlength=n),
        "n_repeat_words": np.bincount(rows[repeated], minlength=n),
    }


def histograms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts of each text's characters by kind, and of its common words."""
    data, offsets = text_bytes(texts)
    characters = np.stack([_per_row(kind[data], offsets) for kind in CHARACTER_CLASSES], axis=1)
    words, rows = lower_words(texts)
    known, _ = lower_words(pa.array(COMMON_WORDS))
    order = np.argsort(known)
    place = np.minimum(np.searchsorted(known[order], words), len(known) - 1)
    hit = known[order][place] == words
    cells = rows[hit] * len(known) + order[place[hit]]
    return characters, np.bincount(cells, minlength=len(texts) * len(known)).reshape(len(texts), len(known))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        texts = batch.column("text")
        counts = text_counts(texts)
        lists = [
            pa.ListArray.from_arrays(np.arange(0, h.size + 1, h.shape[1], dtype=np.int32), h.ravel().astype(np.int64))
            for h in histograms(texts)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("lang"), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS), *lists],
            ["row", "lang", *COUNTS, "characters", "common"],
        )


def measured(docs: DataFrame, row: Column, text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts and histograms of every text: columns row, lang, COUNTS, characters, common.

    `row` is any column to carry along. A null text counts as empty, and a null
    language is a language of its own.
    """
    given = docs.select(row.alias("row"), F.coalesce(lang, F.lit("")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    out = "lang string, " + ", ".join(f"{c} long" for c in COUNTS) + ", characters array<long>, common array<long>"
    return given.mapInArrow(_measure, StructType([given.schema["row"], *StructType.fromDDL(out)]))


def _share(counts: str) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))


def _failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def _scaled(sums: Column) -> Column:
    total = F.aggregate(sums, F.lit(0.0), lambda a, b: a + b)
    return F.transform(sums, lambda x: F.when(total > 0, x / total).otherwise(0.0))


def language_references(measures: DataFrame) -> DataFrame:
    """Usual histograms of each language: lang, usual_characters, usual_common.

    The median share of each kind of character, which junk in the corpus hardly
    moves, and the mean share of each common word (most texts lack most words).
    Each document has the same weight, whatever its length. Documents that fail
    the text counts are left out, and so are empty histograms. A language
    without any other document has empty references, to which every distance is
    the same and below all limits.
    """
    usable = F.when(~_failed(), F.lit(1.0))
    shares = measures.select("lang", _share("characters").alias("characters"), _share("common").alias("common"), usable.alias("usable"))
    parts = {"characters": len(CHARACTER_CLASSES), "common": len(COMMON_WORDS)}
    middle = {"characters": lambda x: F.percentile_approx(x, 0.5), "common": F.sum}
    sums = [F.coalesce(middle[c](F.col(c)[k] * F.col("usable")), F.lit(0.0)).alias(f"{c}{k}") for c, n in parts.items() for k in range(n)]
    sums = shares.groupBy("lang").agg(*sums)
    usual = {c: F.array(*(f"{c}{k}" for k in range(n))) for c, n in parts.items()}
    return sums.select("lang", *(_scaled(u).alias(f"usual_{c}") for c, u in usual.items()))


def distance(counts: str, usual: str) -> Column:
    """Jensen-Shannon distance between a histogram of counts and a reference distribution."""
    gain = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    parts = F.zip_with(_share(counts), usual, lambda p, q: gain(p, (p + q) / 2) + gain(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def judged(measures: DataFrame, references: DataFrame) -> DataFrame:
    """Adds the verdicts to `measures`: row, COUNTS, base_failed, both distances and `kept`.

    `base_failed`: fewer than MIN_WORDS words, or more than MAX_REPEATED percent
    of them in repeated windows. `kept`: not failed, and within both distances
    where the text is long enough for them. An empty text fails.
    """
    total = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda a, b: a + b)
    failed = _failed()
    length = total("characters")
    limit = MAX_CHARACTER_DISTANCE + CHARACTER_NOISE / F.sqrt(length)
    odd = (length >= MIN_CHARACTERS) & (F.col("character_distance") > limit)
    foreign = (F.col("word_distance") > MAX_WORD_DISTANCE) & (total("common") >= MIN_COMMON)
    return (
        measures.join(references, "lang")
        .withColumn("character_distance", distance("characters", "usual_characters"))
        .withColumn("word_distance", distance("common", "usual_common"))
        .select("row", *COUNTS, failed.alias("base_failed"), "character_distance", "word_distance", (~failed & ~odd & ~foreign).alias("kept"))
    )

"""Secret scan with a ledger of scanned contents.

Every distinct text is a blob, named by its SHA-256. The ledger records which
blobs were scanned under which version of the rules. A run scans only blobs
that the ledger lacks for the current rules, each once however many documents
hold it, and joins the findings back to all documents.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bidscope.llm.tables import stored
from bidscope.session import run_folder
from bidscope.sources.attempts import exists

#: Kind, pattern, the group that holds the secret, and its fewest characters.
#: Shorter matches are dropped, but still use up their text.
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    # Header lines may come first, and line breaks may be escaped, as in JSON. No part
    # gives back what it took, so that a key without an end costs one pass.
    (
        "private_key",
        r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:(?:[\r\n]|\\++[rn])++[ \t]*+[A-Za-z][A-Za-z0-9-]*+:(?:(?!-----)[^\r\n\\])*+)*+"
        r"(?:[A-Za-z0-9+/=\s]|\\++[rnt/])++-----END [A-Z ]{0,40}PRIVATE KEY-----",
        0,
        0,
    ),
    # Each run of token characters is looked at once: whether two more parts follow it, and then for its first `eyJ`.
    (
        "web_token",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]*+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10})[A-Za-z0-9_-]*?"
        r"(?P<span>eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+)",
        0,
        0,
    ),
    ("platform_token", r"(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|glpat-[A-Za-z0-9_-]{20,})", 0, 0),
)
SPANS = "array<struct<kind: string, start: int, end: int>>"


def rules_version(rules=RULES) -> str:
    """A name for the rules that changes with any of them."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str, rules=RULES) -> list[dict]:
    """Spans of all secrets in `text`, by start, then in the order of the rules.

    Places are in characters, `end` is exclusive. Spans of one rule never overlap.
    A span is a whole match, or its group `span` if the pattern has one.
    """
    found = []
    for order, (kind, pattern, group, least) in enumerate(rules):
        compiled = re.compile(pattern, re.ASCII)
        whole = "span" if "span" in compiled.groupindex else 0
        for m in compiled.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(whole), order, {"kind": kind, "start": m.start(whole), "end": m.end(whole)}))
    return [span for _, _, span in sorted(found, key=lambda f: f[:2])]


def _scanner(rules):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = pa.array([find_secrets(t.as_py(), rules) for t in batch.column("text")], kind)
            yield pa.RecordBatch.from_arrays([batch.column("blob"), spans], ["blob", "spans"])

    return scan


def scan_documents(docs: DataFrame, doc: str = "doc_id", text: str = "text", ledger: str | None = None, rules=RULES) -> DataFrame:
    """One row per row of `docs`: its id, `blob` (SHA-256 of the text) and `spans` of secrets.

    `ledger` is a folder that keeps the scanned blobs from run to run; without
    one, a new ledger is made for this run. Every run adds a part of its own,
    and a part counts once it is complete, so a stopped run is repeated safely.

    A null text counts as empty, and a text without secrets has no spans.
    Repeated rows and null ids are kept; other columns are ignored.
    """
    spark = docs.sparkSession
    version = rules_version(rules)
    ledger = os.path.join(ledger or run_folder(spark, "secret-ledger"), f"rules={version}")
    texts = docs.select(F.col(doc).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.sha2("text", 256))
    versions = stored(texts.select("doc", "blob"), "versions")

    # One document stands for each blob, so that only its text is moved.
    one = versions.groupBy("blob").agg(F.min(F.struct("doc")).alias("one"))
    schema = f"blob string, spans {SPANS}"
    if exists(spark, ledger):
        seen = spark.read.schema(schema).parquet(f"{ledger}/part=*")
        one = one.join(seen, "blob", "left_anti")
    one = one.select(F.col("blob").alias("blob_"), F.col("one.doc").alias("doc_"))
    unseen = texts.join(one, (F.col("blob") == F.col("blob_")) & F.col("doc").eqNullSafe(F.col("doc_")), "left_semi")
    scanned = unseen.select("blob", "text").mapInArrow(_scanner(rules), schema)
    scanned.write.parquet(os.path.join(ledger, f"part={uuid.uuid4().hex}"))

    # Repeated rows may have scanned a blob twice, with equal results.
    found = spark.read.schema(schema).parquet(f"{ledger}/part=*").where(F.size("spans") > 0).dropDuplicates(["blob"])
    empty = F.array().cast(SPANS)
    return versions.join(found, "blob", "left").select(F.col("doc").alias(doc), "blob", F.coalesce("spans", empty).alias("spans"))


def without_secrets(text: str, spans: list[tuple[str, int, int]]) -> str:
    """`text` with each span (kind, start, end), sorted by start, replaced by its kind in brackets."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


@F.pandas_udf(StringType())
def _redact(texts: pd.Series, spans: pd.Series) -> pd.Series:
    split = lambda s: [(kind, int(start), int(end)) for kind, start, end in (span.split(":") for span in s.split(","))]
    return pd.Series([None if s is None else without_secrets(t, split(s)) for t, s in zip(texts, spans)], dtype=object)


def redacted(docs: DataFrame, spans: DataFrame, text: str = "text", blob: str = "blob") -> DataFrame:
    """`docs` with every secret in column `text` replaced by its kind in brackets.

    `spans` has one row (blob, spans) for each text with secrets, `blob` being
    the SHA-256 of the text. Overlapping secrets are replaced as one, under the
    kind of the first. All columns and rows stay, and other texts don't change.
    """
    given = docs.select(F.struct("*").alias("row"), F.sha2(F.coalesce(text, F.lit("")), 256).alias("blob_"))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    marks = spans.where(F.size("spans") > 0).select(F.col(blob).alias("blob_"), listed.alias("spans_")).dropDuplicates(["blob_"])
    joined = given.join(marks, "blob_", "left")
    whole = F.col("row").getField(text)
    # Texts without secrets don't leave the JVM.
    clean = F.coalesce(_redact(F.when(F.col("spans_").isNotNull(), whole), "spans_"), whole)
    return joined.select(*(clean.alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns))

"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept. The first four return documents
with their columns unchanged; the last returns the packed pieces. `run` applies
them to the table `documents` and stores each result on shared storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm import decontamination, packing, quality, secret_scan, similarity_join
from bidscope.llm.queries import VOCABULARY
from bidscope.llm.tables import stored, table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the rows whose id and text are in `dropped` (doc_id, text_key)."""
    rows = docs.select(F.struct("*").alias("row"))
    gone = dropped.select(F.col("doc_id").alias("id_"), F.col("text_key").alias("key_"))
    key = F.xxhash64(F.coalesce("row.text", F.lit("")))
    return rows.join(gone, F.col("row.doc_id").eqNullSafe(F.col("id_")) & (key == F.col("key_")), "left_anti").select("row.*")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject.

    Null texts count as empty and are rejected. Repeated rows are judged alike.
    """
    # Texts are measured once; the references then read the stored measures only, without the texts.
    measures = stored(quality.measured(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns))), "measures")
    references = stored(quality.language_references(measures), "references")
    return quality.judged(measures, references).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of copies and near copies: that with the smallest id.

    Of rows with the same id and text one stays. Documents without words have no
    copies; they stay. A document with a null id stays only if no copy has an id
    and no other copy without one was chosen.
    """
    rows = similarity_join.similar_documents(docs.select("doc_id", "text"), keys=True)
    rows = stored(rows.select("doc_id", "text_key", "class_key"), "classes")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.col("text_key").alias("text_key"))
    first = rows.where("class_key IS NOT NULL").groupBy("class_key").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_key")
    kept = first.unionByName(rows.where("class_key IS NULL").select("doc_id", "text_key").distinct())
    kept = kept.select(F.col("doc_id").alias("id_"), F.col("text_key").alias("key_"))
    key = F.xxhash64(F.coalesce("row.text", F.lit("")))
    found = docs.select(F.struct("*").alias("row")).join(kept, F.col("row.doc_id").eqNullSafe(F.col("id_")) & (key == F.col("key_")), "left_semi")
    return found.withColumn("id_", F.col("row.doc_id")).withColumn("text_", F.xxhash64("row.text")).dropDuplicates(["id_", "text_"]).select("row.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain an item of the table `benchmark`."""
    found = decontamination.contained_items(docs.select("doc_id", "text"), table(spark, sf_dir, "benchmark"))
    return _without(docs, stored(found.select("doc_id", "text_key").distinct(), "contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by their kind in brackets; every document stays."""
    found = secret_scan.scan_documents(docs.select("doc_id", "text"))
    clean = secret_scan.redacted(docs, found.select("blob", "spans"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as tokens, packed into sequences: doc_id, piece, start, length, ids, sequence_id, offset.

    The `ids` of a sequence's pieces, by `offset`, are its tokens. Only keys and
    lengths are packed, and the places are joined to the stored tokens.
    """
    pieces = packing.tokenized(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    pieces = stored(pieces.withColumn("key", F.monotonically_increasing_id()), "tokens")
    places = packing.packed(pieces.select("key", "length")).select("key", "sequence_id", "offset")
    return pieces.join(places, "key").drop("key")


STAGES = [
    ("quality rules", keep_good_text),
    ("similarity join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table `documents` in the folder `sf_dir`."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Named jobs over a folder of corpus tables; each takes (spark, folder).

They run the operators of this package over whole tables, with production
parameters, and return one flat table each.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm import balanced_packing, decontamination, licences, main_text, packing, quality, secret_scan, similarity_join
from bidscope.llm import token_alignment, url_filter, vector_codes, warc
from bidscope.llm.tables import stored, table
from bidscope.session import checkpoint_root

#: Hosts and path prefixes that are judged by hand.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Vocabulary files in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: Kinds of secrets whose spans are counted and hashed.
BASE_KINDS = ("assign", "access", "hex")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages may enter the corpus, judged by their URL."""
    return url_filter.judged_urls(table(spark, folder, "pages"), URL_RULES, F.col("page_id")).withColumnRenamed("row", "page_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages as WARC, read every record back, and list what each holds."""
    out = warc.archive_folder(checkpoint_root(spark))
    index = warc.write_archives(table(spark, folder, "pages"), out)
    return warc.read_records(index, out).select(
        F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, and how many of its lines a neighbouring page has too."""
    texts = main_text.main_texts(table(spark, folder, "pages"), F.struct("page_id", "url"))
    return texts.select("row.*", "text", F.length("text").cast("long").alias("n_chars"), "n_repeated")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that are copies or near copies of each other."""
    return similarity_join.similar_documents(table(spark, folder, "documents"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document: counts and places."""
    found = secret_scan.scan_documents(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item that they cover."""
    found = decontamination.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "coverage", F.size("tiles").alias("n_tiles"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 2,048."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = packing.tokenized(table(spark, folder, "documents"), path)
    return packing.packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and a verdict on the quality of every document."""
    measures = stored(quality.measured(table(spark, folder, "documents"), F.col("doc_id")), "measures")
    references = stored(quality.language_references(measures), "references")
    return quality.judged(measures, references).withColumnRenamed("row", "doc_id")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a licence notice, and the licences that they name."""
    return licences.licence_notices(table(spark, folder, "documents"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how common their links are in the corpus."""
    models = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (VOCABULARY, PIECES))
    return token_alignment.aligned_tokens(table(spark, folder, "documents"), *models)


def balanced_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens, dealt to sequences of 1,024 that cost about the same to train on."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = balanced_packing.balanced_sequences(table(spark, folder, "documents"), path)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings compressed to sixteen bytes, with the error that this makes."""
    return vector_codes.vector_codes(table(spark, folder, "embeddings"))

"""Streaming ingest of export lines whose header may arrive after their data.

Lines of one file, header included, can land in different micro-batches and
in any order. Each micro-batch (through `foreachBatch`, keyed by its batch id):

1. adds the headers it brings to those known before, and stores them all
   under `headers/batch_id=<id>`, one row per file;
2. joins its data lines, plus the lines still waiting from the previous
   batch, to these headers;
3. writes typed rows to `rows/batch_id=<id>` and malformed lines to
   `quarantine/batch_id=<id>`, and the lines whose header has not arrived yet
   to `pending/batch_id=<id>`.

Every write goes to a fresh attempt folder inside the folder of its batch id,
and readers take one complete attempt per batch id, so a batch that is
replayed after a failure yields the same output once: nothing is lost,
written twice or deleted. A batch reads nothing but what the batch before it
left: the headers and the lines that still wait for theirs. So its work does not
grow with the number of earlier batches or the lines that they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bidscope.sources import exports
from bidscope.sources.attempts import latest_attempt, new_attempt, subfolders
from bidscope.sources.snapshots import SNAPSHOT_FIELDS

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


def _batches(spark: SparkSession, root: str) -> list[str]:
    """One complete attempt per batch folder under `root`."""
    found = (latest_attempt(spark, os.path.join(root, name)) for name in subfolders(spark, root))
    return [path for path in found if path]


def _read(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _write(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.parquet(new_attempt(os.path.join(root, f"batch_id={batch_id}")))


def _left_by(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The lines that batch `batch_id` stored under `root`; none before the first batch."""
    path = latest_attempt(spark, os.path.join(root, f"batch_id={batch_id}"))
    return _read(spark, [path] if path else [], "file_name string, line_no bigint, line string")


def ingest_batch(out: str):
    """A function that ingests one micro-batch of lines, given with its id, into the folder `out`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select("file_name", "line_no", "line")
        headers, pending = os.path.join(out, "headers"), os.path.join(out, "pending")
        known = _left_by(spark, headers, batch_id - 1).unionByName(lines.where(F.col("line_no") == 1))
        _write(known.dropDuplicates(["file_name"]), headers, batch_id)
        waiting = _left_by(spark, pending, batch_id - 1).unionByName(lines.where(F.col("line_no") > 1)).persist()

        positions = exports.header_positions(_left_by(spark, headers, batch_id))
        joined = exports.with_header(waiting, positions, how="left")
        resolved = joined.where(F.col("expected").isNotNull())
        _write(exports.typed_rows(resolved), os.path.join(out, "rows"), batch_id)
        _write(exports.rejected_rows(resolved), os.path.join(out, "quarantine"), batch_id)
        still = waiting.join(positions.select("file_name"), "file_name", "left_anti")
        _write(still, pending, batch_id)
        waiting.unpersist()

    return handle


def export_ingest(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start ingesting export lines landing in `source` (Parquet files of file_name, line_no, line)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(ingest_batch(out))
        .trigger(availableNow=True)
        .start()
    )


def ingested_rows(spark: SparkSession, out: str) -> DataFrame:
    """Typed rows written so far, one complete attempt per batch."""
    schema = ", ".join(
        ["file_name string", "line_no bigint"] + [f"{n} {t.simpleString()}" for n, t in SNAPSHOT_FIELDS]
    )
    return _read(spark, _batches(spark, os.path.join(out, "rows")), schema)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """Malformed lines written so far, one complete attempt per batch."""
    schema = "file_name string, line_no bigint, line string, fields int, expected int"
    return _read(spark, _batches(spark, os.path.join(out, "quarantine")), schema)

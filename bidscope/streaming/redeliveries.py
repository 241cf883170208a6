"""Drops re-delivered snapshots from a stream, remembering only recent deliveries.

Snapshots are told apart by a digest of all their columns. Digests are dealt
into a fixed number of groups, each with one piece of streaming state: the
recent digests and the delivery that each came with last. A group forgets
digests once they are too old to matter, so the state holds at most the
deliveries of one window and of the latest batch, however long the job runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bidscope.sources.snapshots import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from bidscope.streaming.snapshots import appended, read_deliveries

#: A row counts as re-delivered if an equal one came at most this many row_ids before it.
WINDOW = 100_000
#: Pieces of state; more of them spread the work further.
GROUPS = 64
DIGEST = np.dtype("S16")


def first_deliveries(digests: np.ndarray, ids: np.ndarray, known: np.ndarray, last: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the new rows no equal row precedes within `window`, and the digests and last ids to remember.

    `known` and `last` are what was remembered before. Rows are compared in the order of their ids.
    """
    every, at = np.concatenate([known, digests]), np.concatenate([last, ids])
    order = np.lexsort((at, every))
    repeated = np.zeros(len(every), bool)
    repeated[order[1:]] = (every[order[1:]] == every[order[:-1]]) & (at[order[1:]] - at[order[:-1]] <= window)
    latest = np.append(every[order[1:]] != every[order[:-1]], True)
    kept = order[latest & (at[order] >= at.max() - window)]
    return ~repeated[len(known) :], every[kept], at[kept]


def _remover(window: int):
    def remove(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches))
        digests = np.array([bytes(d) for d in rows["digest"]], DIGEST)
        known, last = (np.frombuffer(b, t) for b, t in zip(state.get, (DIGEST, np.int64))) if state.exists else (np.zeros(0, DIGEST), np.zeros(0, np.int64))
        first, known, last = first_deliveries(digests, rows["row_id"].to_numpy(np.int64), known, last, window)
        state.update((known.tobytes(), last.tobytes()))
        yield rows.loc[first, ["row_id", "snapshot"]]

    return remove


def once_delivered(rows: DataFrame, window: int = WINDOW, groups: int = GROUPS) -> DataFrame:
    """The rows of a stream that no equal row precedes by at most `window` row_ids.

    Rows are equal if they agree in all snapshot columns; null equals null. The
    stream must deliver row_ids in order from batch to batch. A row with an old
    date, or none, is treated like any other.
    """
    # Numbers survive as text exactly, which pandas columns with missing whole numbers would not ensure.
    snapshot = F.to_json(F.struct(*SNAPSHOT_COLUMNS))
    given = rows.select("row_id", snapshot.alias("snapshot")).withColumn("digest", F.unhex(F.md5("snapshot")))
    dealt = given.withColumn("group", F.pmod(F.xxhash64("digest"), F.lit(groups)))
    kept = dealt.groupBy("group").applyInPandasWithState(
        _remover(window), "row_id long, snapshot string", "digests binary, last binary", "append", GroupStateTimeout.NoTimeout
    )
    schema = T.StructType(SNAPSHOT_SCHEMA.fields[1:])
    return kept.select("row_id", F.from_json("snapshot", schema).alias("s")).select("row_id", *(F.col("s").getField(c).alias(c) for c in SNAPSHOT_COLUMNS))


def remove_redeliveries(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None, window: int = WINDOW
) -> StreamingQuery:
    """Start appending the snapshots of newly delivered files to `out`, each once."""
    return appended(once_delivered(read_deliveries(spark, source, files_per_batch), window), out, checkpoint)

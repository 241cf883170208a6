"""Chronological train / valid / test split by row position in date order.

Rows are ordered by (date, NULL dates last; row_id). Position p is train if
p < floor(0.70 n), valid if p < floor(0.85 n), else test. Instead of numbering
every row (an unpartitioned window sends all rows to one task), the two cut
rows are located by rank selection: first the date holding each cut, then the
row_id at the cut's rank within that date. The split itself is then a narrow
expression with literal thresholds; a date may straddle two splits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.config import LABELS, REQUIRED_FOR_SPLIT, SPLIT_CUTS, SPLITS
from bidscope.operators.quantiles import select_ranks
from bidscope.sources.snapshots import require_columns


@dataclass(frozen=True)
class Cut:
    """The first row at or after a cut position: (days since epoch or None for NULL date, row_id).

    `position == n` means the cut lies after every row.
    """

    position: int
    n: int
    date_days: int | None = None
    row_id: int | None = None

    def before(self, date_days: Column, row_id: Column) -> Column:
        """True for rows that sort before the cut row."""
        if self.position >= self.n:
            return F.lit(True)
        if self.position == 0:
            return F.lit(False)
        if self.date_days is None:
            return date_days.isNotNull() | (row_id < F.lit(self.row_id))
        d = F.lit(self.date_days)
        return date_days.isNotNull() & ((date_days < d) | ((date_days == d) & (row_id < F.lit(self.row_id))))


@dataclass(frozen=True)
class SplitPlan:
    n: int
    cuts: tuple[Cut, Cut]

    @property
    def sizes(self) -> dict[str, int]:
        c1, c2 = (c.position for c in self.cuts)
        return {"train": c1, "valid": c2 - c1, "test": self.n - c2}

    def split_column(self, date_col: str = "date", key: str = "row_id") -> Column:
        days = F.unix_date(F.col(date_col))
        rid = F.col(key)
        train, valid = self.cuts
        return (
            F.when(train.before(days, rid), F.lit(SPLITS[0]))
            .when(valid.before(days, rid), F.lit(SPLITS[1]))
            .otherwise(F.lit(SPLITS[2]))
        )


def cut_positions(n: int, cuts: Sequence[float] = SPLIT_CUTS) -> list[int]:
    """Cut positions floor(q * n), computed in double precision."""
    return [int(math.floor(float(q) * n)) for q in cuts]


def plan_split(df: DataFrame, cuts: Sequence[float] = SPLIT_CUTS, date_col: str = "date", key: str = "row_id") -> SplitPlan:
    """Locate the cut rows of `df`.

    Rows are counted per date, which gives the total and the date of each cut;
    then only the rows of those dates are read to find the cut's key. The driver
    sees one count per calendar day.
    """
    days = F.unix_date(F.col(date_col))
    per_day = {r["d"]: r["n"] for r in df.groupBy(days.alias("d")).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(per_day.values())
    positions = cut_positions(n, cuts)
    inner = sorted({p for p in positions if 0 < p < n})

    # The day of every cut (None: rows without a date, which sort last) and the cut's rank within it.
    place: dict[int, tuple[int | None, int]] = {}
    before = 0
    for d in sorted(per_day, key=lambda d: (d is None, d or 0)):
        place |= {p: (d, p - before) for p in inner if before <= p < before + per_day[d]}
        before += per_day[d]

    found: dict[int, int] = {}
    if inner:
        on = lambda d: days.isNull() if d is None else days == F.lit(d)
        wanted = F.lit(False)
        for d, _ in place.values():
            wanted = wanted | on(d)
        exprs = [F.when(on(d), F.col(key)) for d, _ in place.values()]
        picked = select_ranks(df.where(wanted).select(date_col, key), exprs, [[k] for _, k in place.values()], [per_day[d] for d, _ in place.values()])
        found = {p: int(values[k][0]) for (p, (_, k)), values in zip(place.items(), picked)}
    out = [Cut(p, n, place[p][0], found[p]) if p in found else Cut(p, n) for p in positions]
    return SplitPlan(n, (out[0], out[1]))


def chronological_split(
    df: DataFrame, cuts: Sequence[float] = SPLIT_CUTS, date_col: str = "date", key: str = "row_id"
) -> tuple[DataFrame, SplitPlan]:
    """`df` with a `split` column, and the plan that assigned it."""
    plan = plan_split(df, cuts, date_col, key)
    return df.withColumn("split", plan.split_column(date_col, key)), plan


def split_sizes(split_df: DataFrame) -> DataFrame:
    """Rows per split, always all three splits (0 allowed), from one aggregation."""
    counts = split_df.agg(*[F.count_if(F.col("split") == s).alias(s) for s in SPLITS])
    pairs = F.array(*[F.struct(F.lit(s).alias("split"), F.col(s).alias("rows")) for s in SPLITS])
    return counts.select(F.inline(pairs))


def features_and_labels(split_df: DataFrame, key: str = "row_id") -> tuple[DataFrame, DataFrame]:
    """(X, y): X drops `date` and the labels; y keeps the key, `split` and the labels."""
    x = split_df.drop("date", *LABELS)
    y = split_df.select(key, "split", *LABELS)
    return x, y


def prepare_splits(cleaned: DataFrame, key: str = "row_id") -> tuple[DataFrame, SplitPlan]:
    """Check required columns, assign splits, and lay out key, split, features, labels."""
    require_columns(cleaned, REQUIRED_FOR_SPLIT)
    split_df, plan = chronological_split(cleaned, key=key)
    return feature_table(split_df, key), plan


def feature_table(split_df: DataFrame, key: str = "row_id") -> DataFrame:
    """Key, split, features and labels of rows that have their split."""
    features = [c for c in split_df.columns if c not in (key, "split", "date", *LABELS)]
    return split_df.select(key, "split", *features, *LABELS)

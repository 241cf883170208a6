"""Calendar and retail-season columns derived from a snapshot's date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.config import SEASON_MONTHS


def add_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add `dow` (Monday 0 .. Sunday 6), `is_weekend` (0/1) and `month` (1-12).

    A NULL date gives NULL `dow` and `month`, and 0 for `is_weekend`.
    """
    d = F.col(date_col)
    dow = F.weekday(d)
    return df.withColumns(
        {
            "dow": dow.cast("int"),
            "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
            "month": F.month(d).cast("int"),
        }
    )


def season_flag(month: Column, months: Sequence[int]) -> Column:
    """1 when `month` is one of `months`, else 0 (NULL month included)."""
    return F.when(month.isin(*months), 1).otherwise(0).cast("int")


def add_season_flags(
    df: DataFrame,
    seasons: Mapping[str, Sequence[int]] = SEASON_MONTHS,
    month_col: str = "month",
) -> DataFrame:
    """Add one `sf_<season>` 0/1 column per season, by whole calendar month."""
    m = F.col(month_col)
    return df.withColumns({f"sf_{name}": season_flag(m, months) for name, months in seasons.items()})


def label_seasons(df: DataFrame, season_windows: DataFrame, date_col: str = "date") -> DataFrame:
    """Add `month` and `season`, the label of the month in `season_windows` (NULL if none).

    The season table has at most one row per calendar month, so it holds at
    most twelve rows; it is turned into a literal map instead of being joined.
    """
    rows = season_windows.select("month", "season").limit(13).collect()
    if len(rows) > 12:
        raise ValueError("season table has more than one row per calendar month")
    months = [r["month"] for r in rows]
    if len(set(months)) != len(months):
        raise ValueError("season table lists a month twice")
    month = F.month(F.col(date_col)).cast("int")
    if rows:
        pairs = []
        for r in rows:
            pairs += [F.lit(int(r["month"])), F.lit(r["season"])]
        season = F.try_element_at(F.create_map(*pairs), month)
    else:
        season = F.lit(None).cast("string")
    return df.withColumns({"month": month, "season": season})

"""Column expressions shared by every stage.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation. Two division rules exist on purpose: cleaning
maps an undefined ratio to 0 (`safe_div`), later stages floor the
denominator at a small epsilon (`floored_div`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidscope.config import BUCKET_EDGES, BUCKET_LABELS, EPS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(c: Column | str | float | int | None) -> Column:
    return c if isinstance(c, Column) else F.lit(c)


def finite_or_null(x: Column | str) -> Column:
    """NaN and infinities become NULL; everything else is unchanged."""
    x = _col(x)
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None)).otherwise(x)


def nan_to_null(x: Column | str) -> Column:
    """NaN becomes NULL, infinities are kept."""
    x = _col(x)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def safe_div(n: Column | str, d: Column | str) -> Column:
    """`n / d`, with 0.0 where the quotient is missing, NaN or infinite."""
    q = F.try_divide(_col(n).cast("double"), _col(d).cast("double"))
    return F.coalesce(finite_or_null(q), F.lit(0.0))


def floored_div(n: Column | str, d: Column | str, eps: float = EPS) -> Column:
    """`n / max(d, eps)`; a missing operand gives NULL."""
    d = _col(d).cast("double")
    return _col(n).cast("double") / F.when(d < eps, F.lit(eps)).otherwise(d)


def clamp(x: Column | str, lo, hi) -> Column:
    """`min(max(x, lo), hi)`: `hi` wins when `lo > hi`; any NULL operand gives NULL."""
    x, lo, hi = _col(x), _lit(lo), _lit(hi)
    raised = F.when(x < lo, lo).otherwise(x)
    return (
        F.when(x.isNull() | lo.isNull() | hi.isNull(), F.lit(None))
        .when(raised > hi, hi)
        .otherwise(raised)
        .cast("double")
    )


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round the binary double `x * 10**digits` to the nearest integer, ties to even."""
    scale = float(10**digits)
    return F.rint(_col(x).cast("double") * scale) / scale


def coerce_numeric(x: Column | str) -> Column:
    """Parse as a double; unparseable, missing or NaN gives 0.0, infinity is kept."""
    x = _col(x)
    v = F.trim(x.cast("string")).try_cast("double")
    return F.coalesce(nan_to_null(v), F.lit(0.0))


def zero_if_missing(x: Column | str) -> Column:
    """A numeric column as double, with NULL and NaN as 0.0; infinity is kept."""
    return F.coalesce(nan_to_null(_col(x).cast("double")), F.lit(0.0))


def bucketize(
    x: Column | str,
    edges: Sequence[float] = BUCKET_EDGES,
    labels: Sequence[str] = BUCKET_LABELS,
) -> tuple[Column, Column]:
    """Right-closed bins `(edges[i], edges[i+1]]`: returns (label, 1-based order).

    Values outside every bin get NULL for both.
    """
    x = _col(x)
    label = None
    order = None
    for i, name in enumerate(labels):
        cond = (x > edges[i]) & (x <= edges[i + 1])
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(i + 1)) if order is None else order.when(cond, F.lit(i + 1))
    return label, order.cast("int")

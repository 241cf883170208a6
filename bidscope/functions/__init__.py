"""Column expressions: division rules, clamps, rounding, parsing, calendar."""

from bidscope.functions.calendar import add_calendar, add_season_flags, label_seasons
from bidscope.functions.expressions import (
    bucketize,
    clamp,
    coerce_numeric,
    finite_or_null,
    floored_div,
    nan_to_null,
    round_half_even,
    safe_div,
)

__all__ = [
    "add_calendar",
    "add_season_flags",
    "bucketize",
    "clamp",
    "coerce_numeric",
    "finite_or_null",
    "floored_div",
    "label_seasons",
    "nan_to_null",
    "round_half_even",
    "safe_div",
]

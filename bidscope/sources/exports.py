"""Raw CSV export lines from the ad platforms: parse, type, check and quarantine.

An export file arrives as one row per line (file_name, line_no, line). Line 1
of each file is its header; column order and extra columns differ between
files, so fields are matched by header name. Parsing stays in Spark SQL: a
regular expression splits each line into CSV fields (commas inside double
quotes do not split, doubled quotes inside are unescaped), and each file's
header positions are resolved once per file and joined to its data lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.sources.snapshots import SNAPSHOT_FIELDS

EXPORT_KEY = ("file_name", "line_no")
REQUIRED_EXPORT_COLUMNS = tuple(name for name, _ in SNAPSHOT_FIELDS)
MEASURES = ("impressions", "clicks", "cost", "conversions", "revenue")

# One CSV field after its leading comma: a quoted field or unquoted text. Lines
# get a comma put in front, so that every match is non-empty. The quoted text is
# matched without backtracking, whose depth would grow with its length.
_FIELD = r',("(?:[^"]|"")*+"|[^,]*)'
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_WHOLE = r"^[+-]?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_INFINITY = r"^[+-]?(inf|infinity)$"


def strip_line(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, r"\r$", "")


def csv_fields(text: Column) -> Column:
    """The CSV fields of one line, unquoted, as an array of strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: `header`, its field names (byte-order mark and CR removed)."""
    first = lines.where(F.col("line_no") == 1)
    text = F.regexp_replace(strip_line(F.col("line")), "^\ufeff", "")
    return first.select("file_name", csv_fields(text).alias("header"))


def _data_lines(lines: DataFrame) -> DataFrame:
    text = strip_line(F.col("line"))
    return lines.where((F.col("line_no") > 1) & (text != "")).withColumn("__text", text)


def header_positions(header_lines: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Per file: the header's field count and the position of every required column and those in `extra`."""
    return headers(header_lines).select(
        "file_name",
        F.size("header").alias("expected"),
        *[F.array_position("header", c).cast("int").alias(f"__pos_{c}") for c in (*REQUIRED_EXPORT_COLUMNS, *extra)],
    )


def with_header(lines: DataFrame, positions: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """Data lines joined to their file's header and field positions.

    One header row per file; joined on file_name, with adaptive skew
    handling splitting a file that holds many lines.
    """
    hdr = header_positions(lines) if positions is None else positions
    data = _data_lines(lines).withColumn("__fields", csv_fields(F.col("__text")))
    return data.join(hdr, "file_name", how).withColumn("fields", F.size("__fields"))


def typed_rows(joined: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Typed snapshot columns, and `extra` ones as text, of data lines already joined to their header positions."""
    ok = joined.where(F.col("fields") == F.col("expected"))
    return ok.select(*EXPORT_KEY, *[_typed(n, t).alias(n) for n, t in SNAPSHOT_FIELDS], *[_field(c).alias(c) for c in extra])


def rejected_rows(joined: DataFrame) -> DataFrame:
    """Data lines (joined to their header) whose field count differs from the header's, or that have no header."""
    bad = joined.where(~F.col("fields").eqNullSafe(F.col("expected")))
    return bad.select(*EXPORT_KEY, "line", F.col("fields").cast("int"), F.col("expected").cast("int"))


def _field(name: str) -> Column:
    pos = F.col(f"__pos_{name}")
    value = F.when(pos > 0, F.element_at(F.col("__fields"), pos))
    return F.when(value != "", value)


def _typed(name: str, dtype: T.DataType) -> Column:
    text = _field(name)
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    t = F.trim(text)
    if isinstance(dtype, T.LongType):
        return F.when(t.rlike(_WHOLE), t.try_cast("bigint"))
    v = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    return F.when(F.abs(v) != float("inf"), v)


def ingest_exports(lines: DataFrame) -> DataFrame:
    """Typed snapshot rows of every well-formed data line, keyed by (file_name, line_no).

    Empty lines are skipped; lines whose field count differs from the header's
    are left out (see `quarantine_lines`). A column the header lacks is NULL;
    extra columns are dropped; an empty field is NULL; numbers must be finite
    decimals (whole numbers for count columns), dates yyyy-mm-dd.
    """
    return typed_rows(with_header(lines))


def rows_by_account(lines: DataFrame) -> DataFrame:
    """Typed rows with their currency as text, and `account`, the folder that holds their file."""
    rows = typed_rows(with_header(lines, header_positions(lines, ("currency",))), ("currency",))
    folder = F.regexp_extract("file_name", "([^/]+)/[^/]*$", 1)
    return rows.withColumn("account", F.when(folder != "", folder))


def account_spend(lines: DataFrame) -> DataFrame:
    """Spend, conversions and revenue per ad account and currency, which is never converted.

    The account is the folder that holds the export file. Exports overlap, so
    rows of one account that agree in every column count once, from whatever file
    they come. An account or currency that is not given is a group of its own.
    """
    rows = rows_by_account(lines).drop(*EXPORT_KEY).distinct()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return rows.groupBy("account", "currency").agg(
        F.count(F.lit(1)).alias("rows"),
        *map(total, ("cost", "conversions", "revenue")),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def latest_figures(lines: DataFrame) -> DataFrame:
    """The latest reported row of every ad and day, with `reports`, how often it was reported.

    Exports overlap and correct past days. The row from the file with the latest
    export day counts, which starts the file's name; files without one are
    the earliest. Of equal days the last file by name counts, and of one file the
    last line. The order in which files arrive doesn't matter.
    """
    rows = rows_by_account(lines)
    item = ["account", *(n for n, t in SNAPSHOT_FIELDS if isinstance(t, (T.DateType, T.StringType)))]
    rest = [c for c in rows.columns if c not in item]
    day = F.regexp_extract("file_name", "(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$", 1)
    latest = F.max_by(F.struct(*rest), F.struct(F.coalesce(F.try_to_date(day, "yyyy-MM-dd"), F.lit("0001-01-01").cast("date")), *EXPORT_KEY))
    found = rows.groupBy(*item).agg(latest.alias("latest"), F.count(F.lit(1)).alias("reports")).select(*item, "latest.*", "reports")
    return found.select(*EXPORT_KEY, "account", "currency", *(n for n, _ in SNAPSHOT_FIELDS), "reports")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file header's, verbatim.

    Lines of a file without a header are rejected too, with no expected count.
    """
    return rejected_rows(with_header(lines, how="left"))


def missing_columns(lines: DataFrame) -> DataFrame:
    """(file_name, column) for each required snapshot column a file's header lacks."""
    required = F.array(*[F.lit(c) for c in REQUIRED_EXPORT_COLUMNS])
    hdr = headers(lines)
    missing = F.filter(required, lambda c: ~F.array_contains(F.col("header"), c))
    return hdr.select("file_name", F.explode(missing).alias("column"))


def coerce_export_measures(lines: DataFrame) -> DataFrame:
    """The five measures of well-formed data lines as doubles; anything unparseable is 0.0.

    Surrounding spaces are trimmed; decimals with exponents parse; NaN, empty
    or missing fields give 0.0; infinity is kept.
    """
    joined = with_header(lines).where(F.col("fields") == F.col("expected"))

    def measure(name: str) -> Column:
        t = F.trim(_field(name))
        finite = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
        infinite = F.when(F.lower(t).rlike(_INFINITY), F.when(t.startswith("-"), float("-inf")).otherwise(float("inf")))
        return F.coalesce(finite, infinite, F.lit(0.0)).alias(name)

    return joined.select(*EXPORT_KEY, *[measure(m) for m in MEASURES])

"""Reading, checking and writing the daily ad-performance snapshot table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.functions.expressions import nan_to_null

# The snapshot columns after the delivery key, with their types.
SNAPSHOT_FIELDS = (
    ("date", T.DateType()),
    ("market", T.StringType()),
    ("channel", T.StringType()),
    ("device", T.StringType()),
    ("campaign", T.StringType()),
    ("ad_group", T.StringType()),
    ("match_type", T.StringType()),
    ("query_theme", T.StringType()),
    ("product_category", T.StringType()),
    ("season_flag", T.StringType()),
    ("experiment_group", T.StringType()),
    ("impressions", T.LongType()),
    ("clicks", T.LongType()),
    ("cost", T.DoubleType()),
    ("conversions", T.LongType()),
    ("revenue", T.DoubleType()),
    ("quality_score", T.LongType()),
    ("bid_old", T.DoubleType()),
    ("bid_cap_min", T.DoubleType()),
    ("bid_cap_max", T.DoubleType()),
    ("target_cpa", T.DoubleType()),
    ("target_roas", T.DoubleType()),
)
SNAPSHOT_COLUMNS = tuple(name for name, _ in SNAPSHOT_FIELDS)
SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), False)] + [T.StructField(n, t, True) for n, t in SNAPSHOT_FIELDS]
)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Raise `ValueError` naming every column of `columns` that `df` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def conform(df: DataFrame, schema: T.StructType = SNAPSHOT_SCHEMA) -> DataFrame:
    """Cast the declared columns by name to their declared types; pass extras through.

    Double NaN becomes NULL, so that every later step sees one kind of missing.
    """
    require_columns(df, schema.fieldNames())
    declared = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = nan_to_null(c)
        declared.append(c.alias(f.name))
    extras = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*declared, *extras)


def read_snapshots(spark: SparkSession, path: str, schema: T.StructType = SNAPSHOT_SCHEMA) -> DataFrame:
    """Read a Parquet snapshot table and conform it to the declared schema.

    A missing path is an error (Spark raises when the path does not exist).
    """
    return conform(spark.read.parquet(path), schema)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table exactly as stored."""
    return spark.read.parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = SNAPSHOT_SCHEMA,
    null_tokens: Sequence[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read headered UTF-8 CSV, matching columns by header name, with declared types.

    Only empty fields are missing by default (so a market called `NA` survives);
    `null_tokens` adds more. Columns in the file but not in `schema` are kept as
    text; declared columns the file lacks are an error. Quotes inside a quoted
    field are doubled. A field ends with its line, so that large files can be
    read in parts; with `multi_line` quoted fields may hold line breaks, and each
    file is read by one task.
    """
    raw = spark.read.option("header", True).option("encoding", "UTF-8").option("escape", '"').option("multiLine", multi_line).csv(path)
    for token in null_tokens:
        raw = raw.replace(token, None)
    require_columns(raw, schema.fieldNames())
    typed = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.try_to_date(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.StringType):
            pass
        else:
            c = F.trim(c).try_cast(f.dataType)
            if isinstance(f.dataType, T.DoubleType):
                c = nan_to_null(c)
        typed.append(c.alias(f.name))
    extras = [F.col(c) for c in raw.columns if c not in schema.fieldNames()]
    return raw.select(*typed, *extras)


#: Rows of one CSV file, which a reader of fields with line breaks takes whole.
CSV_FILE_ROWS = 2_000_000
#: Texts are written with their outer spaces, and inner quotes are doubled.
CSV_OPTIONS = {
    "header": True,
    "emptyValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": CSV_FILE_ROWS,
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headered CSV to a new folder `path` (pass `mode="overwrite"` to replace it).

    Nulls and empty strings both become empty fields, which `read_csv` reads as null.
    """
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet", mode: str = "errorifexists"
) -> None:
    """Write `df` to a new folder `path` (Parquet by default); an existing folder is an error."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(path)


def profile(df: DataFrame) -> DataFrame:
    """One row: `rows` (every row), `columns` and `column_names` in table order."""
    names = F.array(*[F.lit(c) for c in df.columns]) if df.columns else F.array().cast("array<string>")
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(len(df.columns)).cast("int").alias("columns"),
        names.cast("array<string>").alias("column_names"),
    )


def preview(df: DataFrame, n: int = 5, key: str = "row_id") -> DataFrame:
    """The `n` rows with the smallest `key`, numbered from 1 as `position`.

    A top-k (`TakeOrderedAndProject`): each task keeps its own `n` smallest rows.
    """
    top = df.orderBy(F.col(key).asc()).limit(n)
    # At most n rows remain, so this window is over a bounded input.
    pos = F.row_number().over(Window.orderBy(F.col(key).asc())).cast("int")
    return top.select(pos.alias("position"), *df.columns)


def audit(df: DataFrame) -> DataFrame:
    """One row per column: type, missing and present counts, and for numbers
    min, max, mean and sample standard deviation of the non-NULL values.

    All statistics come from one aggregation over the table (partial
    aggregates per task, one row in the end), reshaped to a row per column
    with `inline`.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    numeric = {}
    for f in df.schema.fields:
        is_num = isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType))
        numeric[f.name] = is_num
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"{f.name}__present"))
        if is_num:
            v = c.cast("double")
            aggs += [
                F.min(v).alias(f"{f.name}__min"),
                F.max(v).alias(f"{f.name}__max"),
                F.avg(v).alias(f"{f.name}__mean"),
                F.stddev_samp(v).alias(f"{f.name}__stddev"),
            ]
    wide = df.agg(*aggs)
    structs = []
    for f in df.schema.fields:
        def stat(s: str):
            return F.col(f"`{f.name}__{s}`") if numeric[f.name] else F.lit(None).cast("double")

        present = F.col(f"`{f.name}__present`")
        structs.append(
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("type"),
                (F.col("__rows") - present).alias("missing"),
                present.alias("present"),
                stat("min").alias("min"),
                stat("max").alias("max"),
                stat("mean").alias("mean"),
                stat("stddev").alias("stddev"),
            )
        )
    return wide.select(F.inline(F.array(*structs)))

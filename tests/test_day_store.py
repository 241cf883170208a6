"""The stored table by date: only changed days are written, and repeats change nothing."""

import glob
import os

from bidscope.sources import day_store
from bidscope.sources.snapshots import write_csv, write_table

SCHEMA = "row_id long, date date, clicks long, cost double, revenue double"


def _rows(spark, rows):
    return spark.createDataFrame(rows, "row_id long, date string, clicks long").selectExpr("row_id", "CAST(date AS DATE) AS date", "clicks", "1.5D AS cost", "CAST(NULL AS DOUBLE) AS revenue")


def _report(spark, store):
    return sorted((str(r.date), r.rows, r.clicks, r.added, r.rewritten) for r in day_store.day_report(spark, store).collect())


def test_only_changed_days_are_written(spark, scratch):
    first = _rows(spark, [(1, "2025-01-01", 1), (2, "2025-01-01", 2), (3, "2025-01-02", None), (4, None, 4), (5, "2025-01-03", 5)])
    second = _rows(spark, [(6, "2025-01-01", 6), (7, None, 7), (8, "2025-01-04", 8), (3, "2025-01-02", None)])
    day_store.refresh(scratch, first)
    files = set(glob.glob(os.path.join(scratch, "rows", "*", "*", "*.parquet")))
    day_store.refresh(scratch, second)
    want = [("2025-01-01", 3, 9, 1, True), ("2025-01-02", 1, 0, 0, False), ("2025-01-03", 1, 5, 0, False), ("2025-01-04", 1, 8, 1, True), ("None", 2, 11, 1, True)]
    assert _report(spark, scratch) == want
    now = set(glob.glob(os.path.join(scratch, "rows", "*", "*", "*.parquet")))
    assert files < now and {f.split("day=")[1].split("/")[0] for f in now - files} == {"2025-01-01", "2025-01-04", "none"}
    day_store.refresh(scratch, second)
    assert _report(spark, scratch) == want and set(glob.glob(os.path.join(scratch, "rows", "*", "*", "*.parquet"))) == now
    assert sorted(r.row_id for r in day_store.read_rows(spark, scratch).collect()) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_a_stopped_refresh_changes_nothing(spark, scratch):
    day_store.refresh(scratch, _rows(spark, [(1, "2025-01-01", 1)]))
    # Files of a refresh that never wrote its list of days.
    _rows(spark, [(1, "2025-01-01", 1), (2, "2025-01-01", 2)]).write.parquet(os.path.join(scratch, "rows", "version=stopped", "day=2025-01-01"))
    assert _report(spark, scratch) == [("2025-01-01", 1, 1, 1, True)]


def test_written_text_keeps_its_outer_spaces(spark, scratch):
    table = spark.createDataFrame([("phrase ", ' Mobile "x"', "train")], "a string, b string, split string")
    table = table.coalesce(1)
    write_table(table, os.path.join(scratch, "t"), ("split",), fmt="csv")
    write_csv(table.drop("split"), os.path.join(scratch, "u"))
    for path in (os.path.join(scratch, "t", "split=train"), os.path.join(scratch, "u")):
        text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(os.path.join(path, "*.csv")))
        assert text == 'a,b\nphrase ," Mobile ""x"""\n'

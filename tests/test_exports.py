"""Export line parsing against Python's csv module on made-up lines."""

import csv

from bidscope.sources import exports

HEADER = ",".join(["date", "market", "channel", "device", "campaign", "ad_group", "match_type", "query_theme",
                   "product_category", "season_flag", "experiment_group", "impressions", "clicks", "cost",
                   "conversions", "revenue", "quality_score", "bid_old", "bid_cap_min", "bid_cap_max"])

# Made-up export lines for the test: quoting, a byte-order mark, carriage
# returns, wrong field counts, unparseable numbers and an extra column.
LINES = [
    ("a.csv", 1, "﻿" + HEADER + ",currency\r"),
    ("a.csv", 2, '2024-01-02,NA,search,Mobile,"Shoes, ""Hero"" line",ag_1,phrase ,Running Shoes,x,peak,control, 100 ,5,2.50,1,9.99,7,0.5,0.1,2.0,EUR\r'),
    ("a.csv", 3, ",US,search,mobile,c,ag,exact,q,p,regular,,n/a,abc,NaN,,1e2,3,1,0.1,2,USD\r"),
    ("a.csv", 4, "2024-01-02,US,search\r"),
    ("a.csv", 5, "\r"),
    ("a.csv", 6, "2024-13-40,US,search,mobile,c,ag,exact,q,p,regular,control,1.5,2,inf,1,2,3,1,0.1,2,USD,extra\r"),
    ("b.csv", 2, "2024-02-01,SG,social,desktop,c,ag,,q,p,regular,treatment,10,1,1,0,0,5,1,0.1,2"),
    ("b.csv", 1, HEADER),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def _python_fields(text):
    return next(csv.reader([text]))


def test_field_counts_follow_csv_rules(spark):
    df = _lines(spark).select("line", exports.csv_fields(exports.strip_line("line")).alias("f"))
    for r in df.collect():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text:
            assert r.f == _python_fields(text), text


def test_ingest_types_by_header_name(spark):
    rows = {(r.file_name, r.line_no): r for r in exports.ingest_exports(_lines(spark)).collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 3), ("b.csv", 2)}
    first = rows[("a.csv", 2)]
    assert first.market == "NA" and first.device == "Mobile" and first.campaign == 'Shoes, "Hero" line'
    assert first.match_type == "phrase " and first.impressions == 100 and first.cost == 2.5
    second = rows[("a.csv", 3)]
    assert second.date is None and second.experiment_group is None
    assert second.impressions is None and second.clicks is None and second.cost is None and second.revenue == 100.0
    assert second.target_cpa is None


def test_quarantine_lists_wrong_field_counts(spark):
    got = {(r.file_name, r.line_no): (r.fields, r.expected) for r in exports.quarantine_lines(_lines(spark)).collect()}
    assert got == {("a.csv", 4): (3, 21), ("a.csv", 6): (22, 21)}


def test_missing_columns(spark):
    got = sorted((r.file_name, r.column) for r in exports.missing_columns(_lines(spark)).collect())
    assert got == [("a.csv", "target_cpa"), ("a.csv", "target_roas"), ("b.csv", "target_cpa"), ("b.csv", "target_roas")]


def test_coerced_measures(spark):
    rows = {(r.file_name, r.line_no): r for r in exports.coerce_export_measures(_lines(spark)).collect()}
    r = rows[("a.csv", 3)]
    assert (r.impressions, r.clicks, r.cost, r.conversions, r.revenue) == (0.0, 0.0, 0.0, 0.0, 100.0)

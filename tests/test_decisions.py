"""Experiment readout, bids within budget, the bid file and account spend, against plain Python."""

import datetime
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bidscope.operators import budget, experiment
from bidscope.operators.projection import Scenario, project_outcomes
from bidscope.operators.ranking import running_totals
from bidscope.plans import queries
from bidscope.plans.workspace import Workspace
from bidscope.sources import exports

MEASURES = ("impressions", "clicks", "cost", "conversions", "revenue")


def _ratio(rows, y, x):
    """Count, ratio of totals and its squared error."""
    pairs = [(r[y], r[x]) for r in rows if r[y] is not None and r[x] is not None]
    n, total = len(pairs), sum(x for _, x in pairs)
    if not total:
        return n, None, None
    ratio = sum(y for y, _ in pairs) / total
    return n, ratio, n / (n - 1) * sum((y - ratio * x) ** 2 for y, x in pairs) / total**2 if n > 1 else None


def test_readout_equals_plain_sums(spark):
    rows = [(g, *(None if (i + k) % 7 == 0 else float((i * (k + 3)) % 11) for k in range(5))) for i, g in enumerate(["control", "treatment", "other", None] * 12)]
    df = spark.createDataFrame(rows, "experiment_group string, " + ", ".join(f"{m} double" for m in MEASURES))
    got = {r.metric: r for r in experiment.experiment_readout(df).collect()}
    data = {g: [dict(zip(MEASURES, r[1:])) for r in rows if r[0] == g] for g in experiment.GROUPS}
    for metric, y, x in experiment.METRICS:
        (n, control, e), (m, treatment, f) = (_ratio(data[g], y, x) for g in experiment.GROUPS)
        want = (n, m, control, treatment, treatment - control, math.sqrt(e + f), (treatment - control) / math.sqrt(e + f))
        assert tuple(got[metric])[1:] == pytest.approx(want)


def test_readout_without_rows_of_a_group_lists_every_metric(spark):
    df = spark.createDataFrame([("control", 1.0, 1.0, 0.0, 0.0, 2.0)], "experiment_group string, " + ", ".join(f"{m} double" for m in MEASURES))
    got = {r.metric: tuple(r)[1:] for r in experiment.experiment_readout(df).collect()}
    assert len(got) == 6 and got["ctr"] == (1, 0, 1.0, None, None, None, None) and got["roas"] == (1, 0, None, None, None, None, None)


def test_running_totals_cross_partitions(spark):
    df = spark.range(100).select("id", F.lit(Decimal("0.10")).alias("cost"))
    got = {r.id: r.total for r in running_totals(df, [F.desc("id")], "cost", "total", partitions=7).collect()}
    assert got == {i: Decimal("0.10") * (100 - i) for i in range(100)}


def test_chosen_bids_follow_the_order_and_the_budget(spark, small_folder):
    ws = Workspace(spark, small_folder)
    got = {r.row_id: r for r in budget.bids_within_budget(ws.recs, ws.scenario).collect()}
    bids = {r.row_id: r for r in ws.recs.collect()}
    exact = lambda r: Decimal(repr(r.extra_cost)).quantize(Decimal("0.000001"))
    usable = [r for r in got.values() if (r.bid_old or 0) > 0 and r.bid_new is not None]
    want = {r.row_id for r in usable if r.extra_cost <= 0}
    total = sum(exact(got[i]) for i in want)
    for r in sorted((r for r in usable if r.extra_cost > 0 and r.gain > 0), key=lambda r: (-r.gain / r.extra_cost, r.row_id)):
        total += exact(r)
        if total > 0:
            break
        want.add(r.row_id)
    assert want == {i for i, r in got.items() if r.applied} and set(got) == set(bids)
    assert all((r.bid_old, r.bid_new) == (bids[i].bid_old, bids[i].bid_new) for i, r in got.items())
    assert all(r.bid_final == (r.bid_new if r.applied else r.bid_old) for r in got.values())


def test_budget_stops_at_the_first_row_that_does_not_fit(spark):
    # Cost follows the bid: row 1 saves 5; rows 2 to 4 cost 4, 3 and 1 more, in falling order of gain.
    rows = [(1, 1.0, 0.5, 10.0, 1.0), (2, 1.0, 1.4, 10.0, 9.0), (3, 1.0, 1.3, 10.0, 5.0), (4, 1.0, 1.1, 10.0, 1.3), (5, 0.0, 1.0, 10.0, 9.0), (6, 1.0, None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "row_id long, bid_old double, bid_new double, cost double, value_per_click_pred double")
    df = df.withColumns({"clicks": F.lit(10), "conversions": F.lit(1), "revenue": F.lit(10.0), "date": F.current_date()})
    df = df.withColumns({c: F.lit("x") for c in ("market", "channel", "device")})
    got = budget.bids_within_budget(df, Scenario("plain", 1.0, 1.0, 1.0)).collect()
    assert {r.row_id for r in got if r.applied} == {1, 2}
    assert {r.row_id: r.bid_final for r in got}[6] == 1.0


@pytest.mark.parametrize(("growth", "total"), [("1.02", "1.0"), ("1.0", "2.0"), ("0.1", "1.0"), (None, "1.01")])
def test_bids_within_market_budgets_equal_plain_search(spark, small_folder, growth, total):
    ws = Workspace(spark, small_folder)
    recs = ws.recs.withColumn("market", F.when(F.col("market") != "SG", F.col("market")))
    limit = F.lit(None) if growth is None else F.col("cost") * Decimal(growth)
    got = budget.bids_within_market_budgets(recs, ws.scenario, limit, F.col("cost") * Decimal(total)).collect()
    exact = lambda x: Decimal(repr(x)).quantize(Decimal("0.000001"))
    today = {r.row_id: exact(r.cost) for r in project_outcomes(recs, ws.scenario).select("row_id", "cost").collect()}
    assert len(got) == len(today)

    usable = [r for r in got if (r.bid_old or 0) > 0 and r.bid_new is not None]
    want = {r.row_id for r in usable if r.extra_cost <= 0}
    saved = {}
    for r in usable:
        saved[r.market] = saved.get(r.market, 0) + (exact(r.extra_cost) if r.row_id in want else 0)
    raises = {}
    for r in usable:
        if r.extra_cost > 0 and r.gain > 0:
            raises.setdefault(math.floor(math.log(r.gain / r.extra_cost) * budget.PRICE_STEPS), {}).setdefault(r.market, []).append(r)
    cost = {m: sum(today[r.row_id] for r in got if r.market == m) for m in {r.market for r in got}}
    spent, closed = {m: c + saved.get(m, 0) for m, c in cost.items()}, set()
    for step in sorted(raises, reverse=True):
        extra = {m: sum(exact(r.extra_cost) for r in rows) for m, rows in raises[step].items() if m not in closed}
        full = {m for m, x in extra.items() if growth is not None and spent[m] + x > cost[m] * Decimal(growth)}
        closed |= full
        extra = {m: x for m, x in extra.items() if m not in full}
        if sum(spent.values()) + sum(extra.values()) > sum(cost.values()) * Decimal(total):
            break
        for m, x in extra.items():
            spent[m] += x
            want |= {r.row_id for r in raises[step][m]}
    assert {r.row_id for r in got if r.applied} == want
    assert all(r.bid_final == (r.bid_new if r.applied else r.bid_old) for r in got)


def test_market_budgets_of_no_rows(spark, small_folder):
    ws = Workspace(spark, small_folder)
    assert budget.bids_within_market_budgets(ws.recs.limit(0), ws.scenario, F.col("cost"), F.col("cost")).count() == 0


def test_account_spend_counts_copies_once_and_keeps_currencies_apart(spark):
    # Made-up export lines.
    head = ",".join(exports.REQUIRED_EXPORT_COLUMNS)
    line = lambda cost: ",".join({"date": "2025-01-02", "market": "US", "cost": cost, "conversions": "2"}.get(c, "") for c in exports.REQUIRED_EXPORT_COLUMNS)
    files = {
        "x/one/a.csv": [head + ",currency", line("1.5") + ",EUR", line("1.5") + ",EUR", line("1.5") + ",USD", line("2") + ","],
        "x/one/b.csv": ["currency," + head, "EUR," + line("1.5"), "EUR," + line("4")],
        "c.csv": [head, line("1.5")],
    }
    lines = spark.createDataFrame([(f, i + 1, t) for f, ts in files.items() for i, t in enumerate(ts)], "file_name string, line_no long, line string")
    day = datetime.date(2025, 1, 2)
    got = {tuple(r) for r in exports.account_spend(lines).collect()}
    assert got == {("one", "EUR", 2, 5.5, 4, 0.0, day, day), ("one", "USD", 1, 1.5, 2, 0.0, day, day), ("one", None, 1, 2.0, 2, 0.0, day, day), (None, None, 1, 1.5, 2, 0.0, day, day)}


def test_cleaned_exports_keep_the_complete_lines(spark, small_folder):
    typed = queries.ingest_exports(spark, small_folder).where("market IS NOT NULL AND channel IS NOT NULL AND device IS NOT NULL")
    want = {tuple(r) for r in typed.where("impressions IS NOT NULL AND clicks IS NOT NULL").select("file_name", "line_no").collect()}
    got = queries.clean_exports(spark, small_folder).select("file_name", "line_no", "clicks", "impressions").collect()
    assert {(r.file_name, r.line_no) for r in got} == want and len(got) == len(want)

"""Reference SQL (DuckDB dialect) for the named analyses, used to test them.

Each constant states, in plain SQL over the raw tables (`ad_performance`,
`scenarios`, `season_windows`), what one analysis returns. The Spark jobs are
built differently (rank selection instead of global sorts, literal thresholds
instead of window numbering), so agreement between the two is a real check.
Shared steps are common table expressions composed below.
"""

from __future__ import annotations

EPS = "1e-6"


def _floor_eps(x: str) -> str:
    return f"(CASE WHEN {x} < {EPS} THEN {EPS} ELSE {x} END)"


def _fdiv(n: str, d: str) -> str:
    return f"(CAST({n} AS DOUBLE) / {_floor_eps(f'CAST({d} AS DOUBLE)')})"


def _safe(n: str, d: str) -> str:
    q = f"(CAST({n} AS DOUBLE) / NULLIF(CAST({d} AS DOUBLE), 0))"
    return f"coalesce(CASE WHEN isfinite({q}) THEN {q} END, 0)"


def _round(x: str, digits: int) -> str:
    scale = f"1e{digits}"
    return f"(round_even({x} * {scale}, 0) / {scale})"


def _clamp(x: str, lo: str, hi: str) -> str:
    raised = f"(CASE WHEN {x} < {lo} THEN {lo} ELSE {x} END)"
    return (
        f"(CASE WHEN {x} IS NULL OR {lo} IS NULL OR {hi} IS NULL THEN NULL "
        f"WHEN {raised} > {hi} THEN {hi} ELSE {raised} END)"
    )


def _clip(c: str) -> str:
    return (
        f"CAST(CASE WHEN k.{c} < b.{c}_lo THEN b.{c}_lo WHEN k.{c} > b.{c}_hi THEN b.{c}_hi ELSE k.{c} END AS DOUBLE) AS {c}"
    )


_SEASONS = {
    "BlackFridayWeek": "11",
    "XmasShippingWindow": "12",
    "ValentineWindow": "1, 2",
    "MothersDaySeason": "3",
    "GraduationSeason": "5, 6",
    "SummerLull": "7, 8",
}
_FLAGS = ", ".join(f"CASE WHEN month(date) IN ({m}) THEN 1 ELSE 0 END AS sf_{n}" for n, m in _SEASONS.items())

KEPT = """kept AS (
  SELECT * REPLACE (CASE WHEN clicks > impressions THEN impressions ELSE clicks END AS clicks)
  FROM ad_performance
  WHERE market IS NOT NULL AND channel IS NOT NULL AND device IS NOT NULL
    AND impressions IS NOT NULL AND clicks IS NOT NULL
)"""

ENRICHED = f"""enriched AS (
  SELECT *,
    {_round(_safe('clicks', 'impressions'), 4)} AS ctr_calc,
    {_round(_safe('cost', 'clicks'), 2)} AS cpc_calc,
    {_round(_safe('conversions', 'clicks'), 4)} AS cvr_calc,
    {_round(_safe('revenue', 'cost'), 2)} AS roas_calc,
    {_round(_safe('cost', 'conversions'), 2)} AS cpa_calc,
    {_round('((revenue + 1) / NULLIF(CAST(clicks AS DOUBLE) + 1, 0))', 4)} AS value_per_click,
    CAST(isodow(date) - 1 AS INTEGER) AS dow,
    CASE WHEN isodow(date) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
    CAST(month(date) AS INTEGER) AS month,
    {_FLAGS}
  FROM kept
)"""

BOUNDS = """bounds AS (
  SELECT
    quantile_cont(impressions, 0.01) AS impressions_lo, quantile_cont(impressions, 0.99) AS impressions_hi,
    quantile_cont(clicks, 0.01) AS clicks_lo, quantile_cont(clicks, 0.99) AS clicks_hi,
    quantile_cont(cost, 0.01) AS cost_lo, quantile_cont(cost, 0.99) AS cost_hi,
    quantile_cont(revenue, 0.01) AS revenue_lo, quantile_cont(revenue, 0.99) AS revenue_hi
  FROM kept
)"""

_SNAPSHOT_COLS = (
    "row_id, date, market, channel, device, campaign, ad_group, match_type, query_theme, product_category, "
    "season_flag, experiment_group"
)
_TAIL_COLS = (
    "bid_old, bid_cap_min, bid_cap_max, target_cpa, target_roas, ctr_calc, cpc_calc, cvr_calc, roas_calc, "
    "cpa_calc, value_per_click, dow, is_weekend, month, sf_BlackFridayWeek, sf_XmasShippingWindow, "
    "sf_ValentineWindow, sf_MothersDaySeason, sf_GraduationSeason, sf_SummerLull"
)

CLEANED = f"""cleaned AS (
  SELECT {', '.join('k.' + c.strip() for c in _SNAPSHOT_COLS.split(','))},
    {_clip('impressions')}, {_clip('clicks')}, {_clip('cost')}, k.conversions, {_clip('revenue')}, k.quality_score,
    {', '.join('k.' + c.strip() for c in _TAIL_COLS.split(','))}
  FROM enriched k CROSS JOIN bounds b
)"""

SPLIT = """ordered AS (
  SELECT *, row_number() OVER (ORDER BY date NULLS LAST, row_id) - 1 AS pos, count(*) OVER () AS n FROM cleaned
), split AS (
  SELECT * EXCLUDE (pos, n),
    CASE WHEN pos < floor(7e-1 * n) THEN 'train' WHEN pos < floor(85e-2 * n) THEN 'valid' ELSE 'test' END AS split
  FROM ordered
)"""

SEGMENTS = """seg AS (
  SELECT market, channel, device, count(*) AS rows,
    sum(CAST(round_even(value_per_click * 1e4, 0) AS BIGINT)) AS units
  FROM split WHERE split = 'train' AND value_per_click IS NOT NULL GROUP BY market, channel, device
), overall AS (
  SELECT count(*) AS rows, sum(CAST(round_even(value_per_click * 1e4, 0) AS BIGINT)) AS units
  FROM split WHERE split = 'train' AND value_per_click IS NOT NULL
), segments AS (
  SELECT market, channel, device, rows, units / rows / 1e4 AS vpc_mean FROM seg
  UNION ALL
  SELECT NULL, NULL, NULL, rows, CASE WHEN rows > 0 THEN units / rows / 1e4 END FROM overall
)"""

STANDIN = f"""{SEGMENTS}, standin AS (
  SELECT s.*, coalesce(g.vpc_mean, (SELECT vpc_mean FROM segments WHERE market IS NULL)) AS value_per_click_pred
  FROM split s LEFT JOIN segments g
    ON g.market = s.market AND g.channel = s.channel AND g.device = s.device
  WHERE s.split IN ('valid', 'test')
)"""

_RATIO = _clamp(_fdiv("value_per_click_pred", "value_per_click"), "0.8", "1.2")
RECS = f"""recs0 AS (
  SELECT *, value_per_click AS value_per_click_current, {_RATIO} AS ratio_capped FROM standin WHERE split = 'test'
), recs1 AS (
  SELECT *, {_clamp('(bid_old * ratio_capped)', 'bid_cap_min', 'bid_cap_max')} AS bid_new FROM recs0
), recs AS (
  SELECT row_id, date, market, channel, device, campaign, ad_group, match_type, query_theme, product_category,
    impressions, clicks, cost, conversions, revenue, value_per_click_current, value_per_click_pred,
    bid_old, bid_cap_min, bid_cap_max, ratio_capped, bid_new, {_fdiv('(bid_new - bid_old)', 'bid_old')} AS change_pct
  FROM recs1
)"""


def _projection(source: str, where: str) -> str:
    return f"""co AS (
  SELECT row_id, date, market, channel, device,
    CAST(coalesce(clicks, 0) AS DOUBLE) AS clicks, CAST(coalesce(cost, 0) AS DOUBLE) AS cost,
    CAST(coalesce(conversions, 0) AS DOUBLE) AS conversions, CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue,
    CAST(coalesce(bid_old, 0) AS DOUBLE) AS bid_old, CAST(coalesce(bid_new, 0) AS DOUBLE) AS bid_new,
    CAST(coalesce(value_per_click_pred, 0) AS DOUBLE) AS value_per_click_pred
  FROM recs
), pj0 AS (
  SELECT sc.scenario, co.*, co.clicks * pow({_fdiv('co.bid_new', 'co.bid_old')}, sc.elasticity) AS clicks_pred,
    co.cost * {_fdiv('co.bid_new', 'co.bid_old')} AS cost_pred, sc.vpc_bonus, sc.cvr_bonus
  FROM co CROSS JOIN {source} sc {where}
), proj_all AS (
  SELECT scenario, row_id, date, market, channel, device, clicks, cost, conversions, revenue, bid_old, bid_new,
    value_per_click_pred, clicks_pred, cost_pred,
    clicks_pred * value_per_click_pred * vpc_bonus AS rev_pred,
    clicks_pred * {_fdiv('conversions', 'clicks')} * cvr_bonus AS conv_pred,
    {_fdiv('(clicks_pred * value_per_click_pred * vpc_bonus)', 'cost_pred')} AS roas_pred
  FROM pj0
), proj AS (SELECT * EXCLUDE (scenario) FROM proj_all WHERE scenario = 'optimistic')"""


PROJ = _projection("scenarios", "")

DELTAS = f"""deltas AS (
  SELECT row_id, market, channel, device,
    {_fdiv('bid_new', 'bid_old')} - 1 AS bid_change_pct,
    rev_pred - revenue AS rev_change_abs,
    {_fdiv('(rev_pred - revenue)', 'revenue')} AS rev_change_pct
  FROM proj
), inc AS (SELECT * FROM deltas WHERE bid_change_pct > 0)"""

_BUCKETS = [("0–5%", "-0.01", "0.05"), ("5–10%", "0.05", "0.10"), ("10–20%", "0.10", "0.20"),
            ("20–35%", "0.20", "0.35"), ("35–50%", "0.35", "0.50"), ("50%+", "0.50", "1.00")]
_LABEL = " ".join(f"WHEN bid_change_pct > {lo} AND bid_change_pct <= {hi} THEN '{lab}'" for lab, lo, hi in _BUCKETS)
_ORDER = " ".join(
    f"WHEN bid_change_pct > {lo} AND bid_change_pct <= {hi} THEN {i + 1}" for i, (lab, lo, hi) in enumerate(_BUCKETS)
)
BUCKETED = f"""bucketed AS (
  SELECT row_id, bid_change_pct, rev_change_abs, CASE {_LABEL} END AS bid_bucket, CAST(CASE {_ORDER} END AS INTEGER) AS bucket_order
  FROM inc
)"""

ALIGNED = """aligned AS (
  SELECT row_id, split, date, market, channel, device,
    CAST(coalesce(cost, 0) AS DOUBLE) AS cost, CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue,
    CAST(coalesce(conversions, 0) AS DOUBLE) AS conversions
  FROM split
  WHERE date BETWEEN (SELECT min(date) FROM recs) AND (SELECT max(date) FROM recs)
)"""

DAILY = f"""db AS (
  SELECT date, sum(cost) AS cost, sum(revenue) AS rev, sum(conversions) AS conv FROM aligned GROUP BY date
), dp AS (
  SELECT date, sum(cost_pred) AS cost_pred, sum(rev_pred) AS rev_pred, sum(conv_pred) AS conv_pred
  FROM proj WHERE date IS NOT NULL GROUP BY date
), daily AS (
  SELECT db.date, cost, rev, conv, cost_pred, rev_pred, conv_pred,
    {_fdiv('rev', 'cost')} AS roas, {_fdiv('rev_pred', 'cost_pred')} AS roas_pred
  FROM db JOIN dp ON db.date = dp.date
)"""

_KPI = f"""SELECT coalesce(sum(cost), 0) AS cost_base, coalesce(sum(cost_pred), 0) AS cost_rec,
  coalesce(sum(rev), 0) AS rev_base, coalesce(sum(rev_pred), 0) AS rev_rec,
  coalesce(sum(conv), 0) AS conv_base, coalesce(sum(conv_pred), 0) AS conv_rec,
  {_fdiv('coalesce(sum(rev), 0)', 'coalesce(sum(cost), 0)')} AS roas_base,
  {_fdiv('coalesce(sum(rev_pred), 0)', 'coalesce(sum(cost_pred), 0)')} AS roas_rec,
  coalesce(sum(rev_pred), 0) - coalesce(sum(rev), 0) AS rev_lift_abs,
  1e2 * {_fdiv('(coalesce(sum(rev_pred), 0) - coalesce(sum(rev), 0))', 'coalesce(sum(rev), 0)')} AS rev_lift_pct"""

_ROLL = ", ".join(
    f"avg({c}) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS {c}_roll"
    for c in ("cost", "rev", "conv", "roas", "cost_pred", "rev_pred", "conv_pred", "roas_pred")
)

_BASE = [KEPT, ENRICHED, BOUNDS, CLEANED]
_TO_SPLIT = _BASE + [SPLIT]
_TO_RECS = _TO_SPLIT + [STANDIN, RECS]
_TO_PROJ = _TO_RECS + [PROJ]
_TO_DAILY = _TO_PROJ + [ALIGNED, DAILY]


def _with(ctes: list[str], body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


def _segment_lift(by: str) -> str:
    return _with(
        _TO_PROJ + [ALIGNED],
        f"""SELECT b.{by}, b.rev, p.rev_pred, p.rev_pred - b.rev AS lift_abs,
  1e2 * {_fdiv('(p.rev_pred - b.rev)', 'b.rev')} AS lift_pct
FROM (SELECT {by}, sum(revenue) AS rev FROM aligned WHERE {by} IS NOT NULL GROUP BY {by}) b
JOIN (SELECT {by}, sum(rev_pred) AS rev_pred FROM proj WHERE {by} IS NOT NULL GROUP BY {by}) p ON b.{by} = p.{by}
ORDER BY lift_pct DESC, b.{by}""",
    )


QUALITY_COUNTS_SQL = """SELECT count(*) AS rows_loaded,
  count(*) FILTER (WHERE clicks > impressions) AS clicks_gt_impressions,
  count(*) FILTER (WHERE market IS NOT NULL AND channel IS NOT NULL AND device IS NOT NULL
                   AND impressions IS NOT NULL AND clicks IS NOT NULL) AS rows_kept
FROM ad_performance"""

REPAIR_CLICKS_SQL = """SELECT row_id, CASE WHEN clicks > impressions THEN impressions ELSE clicks END AS clicks,
  coalesce(clicks > impressions, false) AS repaired
FROM ad_performance"""

DROP_INCOMPLETE_SQL = _with([KEPT], "SELECT row_id FROM kept")

CLIP_BOUNDS_SQL = _with(
    [KEPT, BOUNDS],
    """SELECT * FROM (
  SELECT 'impressions' AS "column", impressions_lo AS lo, impressions_hi AS hi FROM bounds
  UNION ALL SELECT 'clicks', clicks_lo, clicks_hi FROM bounds
  UNION ALL SELECT 'cost', cost_lo, cost_hi FROM bounds
  UNION ALL SELECT 'revenue', revenue_lo, revenue_hi FROM bounds)""",
)

WINSORIZE_MEASURES_SQL = _with(_BASE, "SELECT row_id, impressions, clicks, cost, revenue FROM cleaned")

ADD_METRICS_SQL = _with(
    [KEPT, ENRICHED], "SELECT row_id, ctr_calc, cpc_calc, cvr_calc, roas_calc, cpa_calc, value_per_click FROM enriched"
)

CALENDAR_FEATURES_SQL = f"""SELECT row_id, CAST(isodow(date) - 1 AS INTEGER) AS dow,
  CASE WHEN isodow(date) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend, CAST(month(date) AS INTEGER) AS month, {_FLAGS}
FROM ad_performance"""

SEASON_LABELS_SQL = """SELECT a.row_id, CAST(month(a.date) AS INTEGER) AS month, s.season
FROM ad_performance a LEFT JOIN season_windows s ON s.month = month(a.date)"""

CLEAN_AND_ENGINEER_SQL = _with(_BASE, "SELECT * FROM cleaned")

CHRONOLOGICAL_SPLIT_SQL = _with(_TO_SPLIT, "SELECT row_id, date, split FROM split")

SPLIT_SIZES_SQL = _with(
    _TO_SPLIT,
    """SELECT s.split, CAST(count(x.row_id) AS BIGINT) AS rows
FROM (VALUES ('train'), ('valid'), ('test')) s(split) LEFT JOIN split x ON x.split = s.split GROUP BY s.split""",
)

SEGMENT_TRAIN_VPC_SQL = _with(_TO_SPLIT + [SEGMENTS], "SELECT * FROM segments")

STANDIN_PREDICTIONS_SQL = _with(_TO_SPLIT + [STANDIN], "SELECT row_id, split, value_per_click_pred FROM standin")

REGRESSION_METRICS_STANDIN_SQL = _with(
    _TO_SPLIT + [STANDIN],
    """, v AS (SELECT value_per_click AS y, value_per_click_pred AS p FROM standin
  WHERE split = 'valid' AND value_per_click IS NOT NULL AND value_per_click_pred IS NOT NULL)
SELECT count(*) AS rows, avg(abs(y - p)) AS mae,
  CASE WHEN count(*) > 0 AND var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM v""",
).replace("\n, v AS", ", v AS")

BID_RECOMMENDATIONS_SQL = _with(_TO_RECS, "SELECT * FROM recs")

RANK_RECOMMENDATIONS_SQL = _with(
    _TO_RECS,
    "SELECT row_id, row_number() OVER (ORDER BY change_pct DESC NULLS LAST, row_id) AS position, change_pct FROM recs",
)

TOP_BID_CHANGES_SQL = _with(
    _TO_RECS,
    """, r AS (SELECT row_id, market, channel, device, campaign, ad_group, bid_old, bid_new, change_pct,
    row_number() OVER (ORDER BY change_pct DESC, row_id) AS up,
    row_number() OVER (ORDER BY change_pct ASC, row_id) AS down
  FROM recs WHERE change_pct IS NOT NULL)
SELECT 'increase' AS direction, CAST(up AS INTEGER) AS rank, row_id, market, channel, device, campaign, ad_group,
  bid_old, bid_new, change_pct FROM r WHERE up <= 5
UNION ALL
SELECT 'decrease', CAST(down AS INTEGER), row_id, market, channel, device, campaign, ad_group,
  bid_old, bid_new, change_pct FROM r WHERE down <= 5""",
).replace("\n, r AS", ", r AS")

BID_RANGE_SQL = _with(
    _TO_RECS,
    """SELECT count(*) AS rows, count(bid_new) AS rows_with_bid, min(bid_new) AS min_bid_new, max(bid_new) AS max_bid_new,
  min(change_pct) AS min_change_pct, max(change_pct) AS max_change_pct,
  count(*) FILTER (WHERE change_pct > 0) AS raised, count(*) FILTER (WHERE change_pct < 0) AS lowered,
  count(*) FILTER (WHERE change_pct = 0) AS unchanged
FROM recs""",
)

PROJECT_OUTCOMES_SQL = _with(_TO_PROJ, "SELECT * FROM proj")
PROJECT_ALL_SCENARIOS_SQL = _with(_TO_PROJ, "SELECT * FROM proj_all")
ROW_DELTAS_SQL = _with(_TO_PROJ + [DELTAS], "SELECT * FROM deltas")
BID_INCREASES_SQL = _with(_TO_PROJ + [DELTAS], "SELECT * FROM inc")
BID_BUCKETS_SQL = _with(
    _TO_PROJ + [DELTAS, BUCKETED], "SELECT row_id, bid_change_pct, bid_bucket, bucket_order FROM bucketed"
)
BID_REVENUE_POINTS_SQL = _with(
    _TO_PROJ + [DELTAS], "SELECT row_id, 1e2 * bid_change_pct AS bid_change_pct_x100, rev_change_abs FROM deltas"
)
ALIGN_BASELINE_SQL = _with(_TO_RECS + [ALIGNED], "SELECT * FROM aligned")
DAILY_BASELINE_SQL = _with(_TO_DAILY, "SELECT * FROM db")
DAILY_PROJECTED_SQL = _with(_TO_DAILY, "SELECT * FROM dp")
DAILY_COMPARISON_SQL = _with(_TO_DAILY, "SELECT * FROM daily ORDER BY date")
ROLLING_MEANS_SQL = _with(_TO_DAILY, f"SELECT *, {_ROLL} FROM daily ORDER BY date")
CUMULATIVE_REVENUE_SQL = _with(
    _TO_DAILY,
    """SELECT date, rev, rev_pred, sum(rev) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rev_cum,
  sum(rev_pred) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rev_pred_cum
FROM daily ORDER BY date""",
)
COMPARE_SCENARIO_REPORTS_SQL = _with(
    _TO_DAILY,
    f"""SELECT *, {_ROLL},
  sum(rev) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rev_cum,
  sum(rev_pred) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rev_pred_cum
FROM daily ORDER BY date""",
)
KPI_SUMMARY_SQL = _with(_TO_DAILY, f"{_KPI} FROM daily")
KPI_TABLE_SQL = _with(
    _TO_DAILY,
    f""", k AS ({_KPI} FROM daily)
SELECT 'Cost' AS kpi, cost_base AS baseline, cost_rec AS recommended FROM k
UNION ALL SELECT 'Revenue', rev_base, rev_rec FROM k
UNION ALL SELECT 'Conversions', conv_base, conv_rec FROM k
UNION ALL SELECT 'ROAS', roas_base, roas_rec FROM k""",
).replace("\n, k AS", ", k AS")
KPI_SUMMARY_LIKE_FOR_LIKE_SQL = _with(
    _TO_DAILY,
    f""", db2 AS (SELECT date, sum(cost) AS cost, sum(revenue) AS rev, sum(conversions) AS conv
  FROM aligned WHERE row_id IN (SELECT row_id FROM proj) GROUP BY date),
d2 AS (SELECT db2.date, cost, rev, conv, cost_pred, rev_pred, conv_pred FROM db2 JOIN dp ON db2.date = dp.date)
{_KPI} FROM d2""",
).replace("\n, db2 AS", ", db2 AS")
SCENARIO_KPI_COMPARISON_SQL = _with(
    _TO_DAILY,
    f""", dps AS (SELECT scenario, date, sum(cost_pred) AS cost_pred, sum(rev_pred) AS rev_pred, sum(conv_pred) AS conv_pred
  FROM proj_all WHERE date IS NOT NULL GROUP BY scenario, date),
d3 AS (SELECT scenario, db.date, cost, rev, conv, cost_pred, rev_pred, conv_pred FROM db JOIN dps ON db.date = dps.date)
SELECT s.scenario, k.* FROM scenarios s, LATERAL ({_KPI} FROM d3 WHERE d3.scenario = s.scenario) k""",
).replace("\n, dps AS", ", dps AS")
LIFT_BY_BID_BUCKET_SQL = _with(
    _TO_PROJ + [DELTAS, BUCKETED],
    f"""SELECT t.bid_bucket, CAST(t.bucket_order AS INTEGER) AS bucket_order, CAST(count(b.row_id) AS BIGINT) AS rows,
  coalesce(sum(b.rev_change_abs), 0) AS rev_lift, avg(b.rev_change_abs) AS avg_lift
FROM (VALUES {', '.join(f"('{lab}', {i + 1})" for i, (lab, _, _) in enumerate(_BUCKETS))}) t(bid_bucket, bucket_order)
LEFT JOIN bucketed b ON b.bid_bucket = t.bid_bucket
GROUP BY t.bid_bucket, t.bucket_order ORDER BY t.bucket_order""",
)
_CHANNELS = ("search", "shopping", "social", "display", "video")
_CELLS = ", ".join(
    f"coalesce(avg(rev_change_abs) FILTER (WHERE channel = '{c}'), 0) AS {c}" for c in _CHANNELS
)
LIFT_PIVOT_SQL = _with(
    _TO_PROJ + [DELTAS],
    f"""SELECT market, {_CELLS} FROM inc WHERE market IS NOT NULL AND channel IS NOT NULL GROUP BY market
ORDER BY {' + '.join(_CHANNELS)} DESC, market""",
)
BID_RESPONSE_SQL = _with(
    _TO_PROJ + [DELTAS],
    """SELECT market, channel, 1e2 * avg(bid_change_pct) AS avg_bid_change_pct, avg(rev_change_abs) AS avg_rev_lift,
  count(*) AS rows, CAST(least(greatest(count(*) * 2, 30), 400) AS BIGINT) AS bubble_size
FROM inc WHERE market IS NOT NULL AND channel IS NOT NULL GROUP BY market, channel""",
)
TOP_SEGMENTS_SQL = _with(
    _TO_PROJ + [DELTAS],
    """, g AS (SELECT market, channel, device, count(*) AS rows, sum(rev_change_abs) AS rev_lift FROM inc
  WHERE market IS NOT NULL AND channel IS NOT NULL AND device IS NOT NULL GROUP BY market, channel, device)
SELECT CAST(row_number() OVER (ORDER BY rev_lift DESC, market, channel, device) AS INTEGER) AS rank,
  market, channel, device, rows, rev_lift
FROM g WHERE rev_lift > 0 ORDER BY rank LIMIT 15""",
).replace("\n, g AS", ", g AS")
SEGMENT_LIFT_MARKET_SQL = _segment_lift("market")
SEGMENT_LIFT_CHANNEL_SQL = _segment_lift("channel")
SEGMENT_LIFT_DEVICE_SQL = _segment_lift("device")
SEGMENT_LIFT_BY_PRODUCT_CATEGORY_SQL = _with(
    _TO_PROJ + [ALIGNED],
    f"""SELECT b.product_category, b.rev, p.rev_pred, p.rev_pred - b.rev AS lift_abs,
  1e2 * {_fdiv('(p.rev_pred - b.rev)', 'b.rev')} AS lift_pct
FROM (SELECT s.product_category, sum(a.revenue) AS rev FROM aligned a JOIN split s ON s.row_id = a.row_id GROUP BY s.product_category) b
JOIN (SELECT s.product_category, sum(j.rev_pred) AS rev_pred FROM proj j JOIN split s ON s.row_id = j.row_id GROUP BY s.product_category) p
  ON b.product_category = p.product_category
ORDER BY lift_pct DESC, b.product_category""",
)
KPI_SUMMARY_BY_EXPERIMENT_GROUP_SQL = _with(
    _TO_DAILY,
    f"""{_KPI.replace("SELECT", "SELECT experiment_group,", 1)}
FROM (
  SELECT row_id, date, cost, revenue AS rev, conversions AS conv, NULL AS cost_pred, NULL AS rev_pred, NULL AS conv_pred FROM aligned
  UNION ALL SELECT row_id, date, NULL, NULL, NULL, cost_pred, rev_pred, conv_pred FROM proj
) x JOIN (SELECT row_id, experiment_group FROM split WHERE experiment_group IS NOT NULL) g ON g.row_id = x.row_id
WHERE date IN (SELECT date FROM daily) GROUP BY experiment_group""",
)
REMOVE_REDELIVERIES_SQL = """SELECT min(row_id) AS row_id, COLUMNS(* EXCLUDE (row_id)), count(*) AS deliveries
FROM ad_performance GROUP BY ALL"""
SEGMENT_LIFT_BY_SCENARIO_SQL = _with(
    _TO_PROJ + [ALIGNED],
    f"""SELECT p.scenario, b.market, b.rev, p.rev_pred, p.rev_pred - b.rev AS lift_abs,
  1e2 * {_fdiv('(p.rev_pred - b.rev)', 'b.rev')} AS lift_pct
FROM (SELECT market, sum(revenue) AS rev FROM aligned WHERE market IS NOT NULL GROUP BY market) b
JOIN (SELECT scenario, market, sum(rev_pred) AS rev_pred FROM proj_all WHERE market IS NOT NULL GROUP BY scenario, market) p
  ON b.market = p.market
ORDER BY p.scenario, lift_pct DESC, b.market""",
)
PROFILE_TABLE_SQL = """SELECT count(*) AS rows, CAST(23 AS INTEGER) AS columns,
  ['row_id', 'date', 'market', 'channel', 'device', 'campaign', 'ad_group', 'match_type', 'query_theme',
   'product_category', 'season_flag', 'experiment_group', 'impressions', 'clicks', 'cost', 'conversions', 'revenue',
   'quality_score', 'bid_old', 'bid_cap_min', 'bid_cap_max', 'target_cpa', 'target_roas'] AS column_names
FROM ad_performance"""
PREVIEW_ROWS_SQL = """SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS position, *
FROM ad_performance ORDER BY row_id LIMIT 5"""

_AD = "market, channel, device, campaign, ad_group, match_type"
_ONCE = """once AS (SELECT min(row_id) AS row_id, COLUMNS(* EXCLUDE (row_id)) FROM ad_performance GROUP BY ALL)"""
_KEPT_ONCE = f"{_ONCE}, {KEPT.replace('ad_performance', 'once')}"

BID_HISTORY_SQL = f"""WITH {_ONCE}, runs AS (
  SELECT *, lag(bid_old) OVER ad AS before, row_number() OVER ad AS place
  FROM once WHERE date IS NOT NULL AND bid_old IS NOT NULL
  WINDOW ad AS (PARTITION BY {_AD} ORDER BY date, row_id)
), numbered AS (
  SELECT *, sum(CASE WHEN before = bid_old THEN 0 ELSE 1 END) OVER (PARTITION BY {_AD} ORDER BY place) AS period FROM runs
)
SELECT {_AD}, CAST(period AS BIGINT) AS period, first(bid_old) AS bid, arg_min(before, place) FILTER (before IS NOT NULL AND before <> bid_old) AS previous_bid,
  min(date), max(date), count(*), coalesce(sum(impressions), 0), coalesce(sum(CASE WHEN clicks > impressions THEN impressions ELSE clicks END), 0),
  coalesce(sum(cost), 0), coalesce(sum(conversions), 0), coalesce(sum(revenue), 0)
FROM numbered GROUP BY {_AD}, period"""

_SAME_AD = " AND ".join(f"nullif(f.{c}, '') IS NOT DISTINCT FROM nullif(r.{c}, '')" for c in _AD.split(", "))
BIDS_IN_FORCE_SQL = _with(
    _TO_RECS,
    f"""SELECT r.row_id, r.date, r.bid_old, max(f.date) AS file_date, arg_max(f.bid_new, (f.date, f.row_id)) AS file_bid
FROM recs r LEFT JOIN recs f ON f.date < r.date AND f.bid_old IS NOT NULL AND f.bid_new IS NOT NULL AND {_SAME_AD}
WHERE r.date IS NOT NULL GROUP BY r.row_id, r.date, r.bid_old""",
)

#: Without the column `elasticity`, which is an estimate.
ELASTICITY_SLOPES_SQL = f"""WITH {_KEPT_ONCE}, logs AS (
  SELECT *, ln(bid_old) AS x, ln(clicks) AS y FROM kept WHERE clicks > 0 AND bid_old > 0
), apart AS (
  SELECT market, channel, device, ({_AD}) AS ad, y - avg(y) OVER ad AS y,
    CASE WHEN min(x) OVER ad = max(x) OVER ad THEN 0 ELSE x - avg(x) OVER ad END AS x
  FROM logs WINDOW ad AS (PARTITION BY {_AD})
), sums AS (
  SELECT market, channel, device, count(*) AS n, count(DISTINCT ad) AS g, sum(x * x) AS xx, sum(x * y) AS xy
  FROM apart GROUP BY GROUPING SETS ((market, channel, device), ())
), slopes AS (SELECT *, CASE WHEN xx > 0 THEN xy / xx END AS slope FROM sums)
SELECT s.market, s.channel, s.device, s.n, s.g, any_value(s.slope),
  CASE WHEN s.n - s.g >= 2 THEN sqrt(sum((a.y - s.slope * a.x) ** 2) / nullif(s.n - s.g - 1, 0) / any_value(s.xx)) END
FROM slopes s JOIN apart a ON s.market IS NULL OR (a.market = s.market AND a.channel = s.channel AND a.device = s.device)
GROUP BY s.market, s.channel, s.device, s.n, s.g"""

UNUSUAL_DAYS_SQL = f"""WITH {_KEPT_ONCE}, dated AS (SELECT * FROM kept WHERE date IS NOT NULL),
spans AS (SELECT market, channel, device, min(date) AS first FROM dated GROUP BY ALL),
days AS (
  SELECT market, channel, device, first, CAST(unnest(generate_series(first, (SELECT max(date) FROM dated), INTERVAL 1 DAY)) AS DATE) AS date FROM spans
), totals AS (
  SELECT d.market, d.channel, d.device, d.first, d.date, m.measure,
    round_even(coalesce(sum(CASE m.measure WHEN 'cost' THEN r.cost WHEN 'revenue' THEN r.revenue ELSE r.conversions END), 0) * 1000000, 0) / 1000000 AS value
  FROM days d CROSS JOIN (VALUES ('cost'), ('revenue'), ('conversions')) m(measure)
  LEFT JOIN dated r USING (market, channel, device, date) GROUP BY ALL
), past AS (
  SELECT t.*, (SELECT list(p.value) FROM totals p WHERE p.market = t.market AND p.channel = t.channel AND p.device = t.device
    AND p.measure = t.measure AND p.date < t.date AND p.date >= t.date - 56 AND (t.date - p.date) % 7 = 0) AS before
  FROM totals t WHERE t.date - 56 >= t.first
), expected AS (SELECT *, list_aggregate(before, 'median') AS expected FROM past),
spread AS (SELECT *, list_aggregate(list_transform(before, lambda v: abs(v - expected)), 'median') AS spread FROM expected)
SELECT market, channel, device, date, measure, value, expected, (value - expected) / (1.4826 * spread) AS score
FROM spread WHERE spread > 0 AND abs((value - expected) / (1.4826 * spread)) > 3.5"""

ACTIVE_ADS_SQL = f"""WITH {KEPT}, ran AS (SELECT DISTINCT market, date, ({_AD}) AS ad FROM kept WHERE date IS NOT NULL AND impressions > 0)
SELECT d.market, d.date, count(DISTINCT r.ad) AS active_ads
FROM (SELECT DISTINCT market, date FROM ran) d JOIN ran r ON r.market = d.market AND r.date BETWEEN d.date - 27 AND d.date
GROUP BY d.market, d.date"""

ORACLE_SQL = {
    "profile_table": PROFILE_TABLE_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "quality_counts": QUALITY_COUNTS_SQL,
    "repair_clicks": REPAIR_CLICKS_SQL,
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "clip_bounds": CLIP_BOUNDS_SQL,
    "winsorize_measures": WINSORIZE_MEASURES_SQL,
    "add_metrics": ADD_METRICS_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "season_labels": SEASON_LABELS_SQL,
    "clean_and_engineer": CLEAN_AND_ENGINEER_SQL,
    "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
    "split_sizes": SPLIT_SIZES_SQL,
    "segment_train_vpc": SEGMENT_TRAIN_VPC_SQL,
    "standin_predictions": STANDIN_PREDICTIONS_SQL,
    "regression_metrics_standin": REGRESSION_METRICS_STANDIN_SQL,
    "bid_recommendations": BID_RECOMMENDATIONS_SQL,
    "rank_recommendations": RANK_RECOMMENDATIONS_SQL,
    "top_bid_changes": TOP_BID_CHANGES_SQL,
    "bid_range": BID_RANGE_SQL,
    "project_outcomes": PROJECT_OUTCOMES_SQL,
    "project_all_scenarios": PROJECT_ALL_SCENARIOS_SQL,
    "row_deltas": ROW_DELTAS_SQL,
    "bid_increases": BID_INCREASES_SQL,
    "bid_buckets": BID_BUCKETS_SQL,
    "bid_revenue_points": BID_REVENUE_POINTS_SQL,
    "align_baseline": ALIGN_BASELINE_SQL,
    "daily_baseline": DAILY_BASELINE_SQL,
    "daily_projected": DAILY_PROJECTED_SQL,
    "daily_comparison": DAILY_COMPARISON_SQL,
    "rolling_means": ROLLING_MEANS_SQL,
    "cumulative_revenue": CUMULATIVE_REVENUE_SQL,
    "compare_scenario_reports": COMPARE_SCENARIO_REPORTS_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "kpi_table": KPI_TABLE_SQL,
    "kpi_summary_like_for_like": KPI_SUMMARY_LIKE_FOR_LIKE_SQL,
    "scenario_kpi_comparison": SCENARIO_KPI_COMPARISON_SQL,
    "lift_by_bid_bucket": LIFT_BY_BID_BUCKET_SQL,
    "lift_pivot": LIFT_PIVOT_SQL,
    "bid_response": BID_RESPONSE_SQL,
    "top_segments": TOP_SEGMENTS_SQL,
    "segment_lift_market": SEGMENT_LIFT_MARKET_SQL,
    "segment_lift_channel": SEGMENT_LIFT_CHANNEL_SQL,
    "segment_lift_device": SEGMENT_LIFT_DEVICE_SQL,
    "segment_lift_by_scenario": SEGMENT_LIFT_BY_SCENARIO_SQL,
    "segment_lift_by_product_category": SEGMENT_LIFT_BY_PRODUCT_CATEGORY_SQL,
    "kpi_summary_by_experiment_group": KPI_SUMMARY_BY_EXPERIMENT_GROUP_SQL,
    "remove_redeliveries": REMOVE_REDELIVERIES_SQL,
    "unusual_days": UNUSUAL_DAYS_SQL,
}

"""Choice of recommended bids that keeps projected cost within budgets.

Bids that save money are always applied. The others are taken by projected
revenue gain per extra spend until the budget is used up. As they are taken in
a fixed order, those applied end at one place in it, and only that place has to
be found: every row then decides for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.expressions import round_half_even
from bidscope.operators.projection import Scenario, project_outcomes
from bidscope.operators.ranking import running_totals
from bidscope.session import checkpoint_root, run_folder

DIGITS = 6
#: Prices of extra spend are told apart to about 1 / PRICE_STEPS of their value.
PRICE_STEPS = 1000


def _saves() -> Column:
    """Whether a row can be applied at no extra cost."""
    return (F.col("bid_old") > 0) & F.col("bid_new").isNotNull() & (F.col("extra_cost") <= 0)


def _pays() -> Column:
    """Whether a row can be applied at an extra cost that gains revenue."""
    return (F.col("bid_old") > 0) & F.col("bid_new").isNotNull() & (F.col("extra_cost") > 0) & (F.col("gain") > 0)


def _exact(amount: str) -> Column:
    return F.col(amount).cast(f"decimal(28,{DIGITS})")


def _effects(recs: DataFrame, scenario: Scenario) -> DataFrame:
    """Both bids of every recommendation, today's cost, and what the new bid adds to cost and revenue."""
    given = recs.withColumns({"old": F.col("bid_old"), "new": F.col("bid_new")})
    return project_outcomes(given, scenario, extra=("old", "new")).select(
        "row_id",
        "market",
        "cost",
        F.col("old").alias("bid_old"),
        F.col("new").alias("bid_new"),
        round_half_even(F.col("cost_pred") - F.col("cost"), DIGITS).alias("extra_cost"),
        round_half_even(F.col("rev_pred") - F.col("revenue"), DIGITS).alias("gain"),
    )


def _final_bid() -> Column:
    return F.when(F.col("applied"), F.col("bid_new")).otherwise(F.col("bid_old"))


def bids_within_budget(recs: DataFrame, scenario: Scenario) -> DataFrame:
    """Every recommendation with its extra cost, its gain, and whether it is applied.

    Only rows with a positive old bid and a new bid can be applied. The first
    row that would take the total above today's cost ends the choice, also if a
    later one would still fit. Ties are taken by row_id.
    """
    checkpoint_root(recs.sparkSession)
    rows = _effects(recs, scenario).drop("market", "cost").checkpoint()
    saves, pays, worth = _saves(), _pays(), F.try_divide("gain", "extra_cost")
    saved = -(rows.where(saves).agg(F.sum(_exact("extra_cost"))).first()[0] or 0)
    taken = rows.where(pays).select("row_id", worth.alias("worth"), _exact("extra_cost").alias("cost"))
    taken = running_totals(taken, [F.desc("worth"), F.asc("row_id")], "cost", "spent").where(F.col("spent") <= F.lit(saved))
    last = taken.agg(F.min(F.struct("worth", (-F.col("row_id")).alias("id")))).first()[0]
    applied = saves
    if last is not None:
        applied = applied | (pays & ((worth > last["worth"]) | ((worth == last["worth"]) & (F.col("row_id") <= -last["id"]))))
    rows = rows.withColumn("applied", F.coalesce(applied, F.lit(False)))
    return rows.withColumn("bid_final", _final_bid())


def bids_within_market_budgets(recs: DataFrame, scenario: Scenario, market_budget: Column, total_budget: Column) -> DataFrame:
    """Every recommendation with its extra cost, its gain, the price of extra spend in its market, and whether it is applied.

    `market_budget` gives the allowed projected cost of a market, from its
    `market` and today's `cost`; null sets no limit. `total_budget` gives that
    of all markets together, from today's `cost`.

    Each budget has a price: the revenue that one more unit of spend has to
    gain. A raise is applied if it reaches the higher of its market's price and
    the common one. Prices are found from cost by market and price step, so only
    these totals are sorted. Raises of one step are applied together or not at
    all: a budget is never exceeded by them, and what stays unspent is less than
    the next step costs. Where a budget is below today's cost after all savings,
    only the savings are applied. `price` is null where no raise is.

    Only rows with a positive old bid and a new bid can be applied. Rows without
    a market form a market of their own.
    """
    spark = recs.sparkSession
    checkpoint_root(spark)
    step = F.when(_pays(), F.floor(F.log(F.try_divide("gain", "extra_cost")) * PRICE_STEPS))
    rows = _effects(recs, scenario).withColumn("step", step).checkpoint()

    # Rows without a step are no raises: what they save comes first in every running total.
    added = F.when(_saves() | _pays(), _exact("extra_cost")).otherwise(0)
    steps = rows.groupBy("market", "step").agg(F.sum(_exact("cost")).alias("today"), F.sum(added).alias("added"))
    falling = F.col("step").desc_nulls_first()
    market = Window.partitionBy("market")
    steps = steps.withColumns({"cost": F.sum("today").over(market), "spent": F.sum("added").over(market.orderBy(falling))})
    fits = F.coalesce(F.col("cost") + F.col("spent") <= market_budget, F.lit(True))
    path = run_folder(spark, "price-steps")
    steps.select("market", "step", "today", "added", fits.alias("fits")).write.parquet(path)
    steps = spark.read.parquet(path)

    open_steps = F.when(F.col("step").isNull() | F.col("fits"), F.col("added")).otherwise(0)
    total = steps.groupBy("step").agg(F.sum("today").alias("today"), F.sum(open_steps).alias("added"))
    # One row per price step, whatever the number of recommendations.
    total = total.withColumns({"cost": F.sum("today").over(Window.partitionBy()), "spent": F.sum("added").over(Window.orderBy(falling))})
    common = total.where(F.col("step").isNotNull() & (F.col("cost") + F.col("spent") <= total_budget)).agg(F.min("step")).first()[0]

    lowest = steps.where(F.col("fits") & (F.col("step") >= F.lit(common))).groupBy("market").agg(F.min("step").alias("lowest"))
    lowest = lowest.withColumnRenamed("market", "priced")
    rows = rows.join(lowest, F.col("market").eqNullSafe(F.col("priced")), "left")
    rows = rows.withColumn("applied", F.coalesce(_saves() | (F.col("step") >= F.col("lowest")), F.lit(False)))
    price = F.exp(F.col("lowest") / PRICE_STEPS)
    return rows.select("row_id", "market", "bid_old", "bid_new", "extra_cost", "gain", price.alias("price"), "applied", _final_bid().alias("bid_final"))

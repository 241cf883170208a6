"""One analysis over a folder of tables: each stage is built once and reused.

A `Workspace` reads the snapshot, export and parameter tables of a folder
(`<folder>/<table>.parquet`) and exposes the stages of the method as lazily
built DataFrames. The few scalars a stage needs (clipping bounds, split cuts,
the recommendations' date window, scenario parameters) are computed once per
workspace, so a report built from several stages does not repeat them.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bidscope.config import DEFAULT_SCENARIO
from bidscope.operators import bidding, cleaning, projection, reports, splitting, standin
from bidscope.sources.snapshots import read_raw, read_snapshots


class Workspace:
    def __init__(self, spark: SparkSession, folder: str, scenario: str = DEFAULT_SCENARIO):
        self.spark = spark
        self.folder = folder
        self.scenario_name = scenario
        self._recs_override: DataFrame | None = None

    def path(self, table: str) -> str:
        return os.path.join(self.folder, f"{table}.parquet")

    # Inputs ---------------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        return read_snapshots(self.spark, self.path("ad_performance"))

    @cached_property
    def raw_as_stored(self) -> DataFrame:
        return read_raw(self.spark, self.path("ad_performance"))

    @cached_property
    def scenarios(self) -> DataFrame:
        return read_raw(self.spark, self.path("scenarios"))

    @cached_property
    def season_windows(self) -> DataFrame:
        return read_raw(self.spark, self.path("season_windows"))

    @cached_property
    def export_lines(self) -> DataFrame:
        return read_raw(self.spark, self.path("export_lines"))

    # Cleaning and split ----------------------------------------------------
    @cached_property
    def _cleaned(self):
        return cleaning.clean_and_engineer(self.raw)

    @property
    def cleaned(self) -> DataFrame:
        return self._cleaned[0]

    @property
    def bounds(self) -> cleaning.ClipBounds:
        return self._cleaned[1]

    @cached_property
    def enriched(self) -> DataFrame:
        """Cleaned rows before clipping, which changes neither their dates nor their number."""
        return cleaning.enrich(self.raw)

    @cached_property
    def split_plan(self) -> splitting.SplitPlan:
        return splitting.plan_split(self.enriched)

    @cached_property
    def split(self) -> DataFrame:
        """The cleaned table with its `split` column."""
        return self.cleaned.withColumn("split", self.split_plan.split_column())

    @property
    def enriched_split(self) -> DataFrame:
        """The rows before clipping, with their `split`: enough where no clipped measure is used."""
        return self.enriched.withColumn("split", self.split_plan.split_column())

    @property
    def features(self) -> DataFrame:
        """Key, split, features and labels of every cleaned row."""
        return splitting.feature_table(self.split)

    @cached_property
    def segments(self) -> DataFrame:
        return standin.segment_train_vpc(self.split)

    @cached_property
    def standin(self) -> DataFrame:
        """Valid and test rows with the stand-in prediction."""
        return standin.standin_predictions(self.split, self.segments)

    # Bids and projection ---------------------------------------------------
    def use_recommendations(self, recs: DataFrame) -> Workspace:
        """Base every later report on `recs` (for example the model's) instead of the stand-in's."""
        self._recs_override = recs
        for name in ("recs", "_window", "projection", "deltas", "increases", "aligned"):
            self.__dict__.pop(name, None)
        return self

    @cached_property
    def recs(self) -> DataFrame:
        if self._recs_override is not None:
            return self._recs_override
        return bidding.recommendations(self.standin)

    @cached_property
    def scenario(self) -> projection.Scenario:
        return projection.get_scenario(self.scenarios, self.scenario_name)

    @cached_property
    def all_scenarios(self) -> list[projection.Scenario]:
        return projection.load_scenarios(self.scenarios)

    @cached_property
    def projection(self) -> DataFrame:
        return projection.project_outcomes(self.recs, self.scenario)

    @cached_property
    def projection_all(self) -> DataFrame:
        return projection.project_all_scenarios(self.recs, self.all_scenarios)

    @cached_property
    def deltas(self) -> DataFrame:
        return projection.row_deltas(self.projection)

    @cached_property
    def increases(self) -> DataFrame:
        return projection.bid_increases(self.deltas)

    # Reports ----------------------------------------------------------------
    @cached_property
    def aligned(self) -> DataFrame:
        return reports.align_baseline(self.split, self.recs)

    @cached_property
    def daily(self) -> DataFrame:
        return reports.daily_comparison(reports.daily_baseline(self.aligned), reports.daily_projected(self.projection))

    def daily_all_scenarios(self) -> DataFrame:
        return reports.daily_comparison(
            reports.daily_baseline(self.aligned),
            reports.daily_projected(self.projection_all, by=("scenario",)),
            by=("scenario",),
        )

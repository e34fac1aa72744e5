"""Dependency graph of the locker models."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.lockers import (
    boundaries,
    decisions,
    districts,
    facilities,
    households,
    registry,
    sheets,
    trends,
)
from martwright.runtime import checkpoint, run_in_parallel
from martwright.sources.fetches import get_earliest_good_fetches
from martwright.sources.tables import read_table


class LockerModels:
    """Builds each model from the raw tables on first access and caches the result."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.source_dir = spark, source_dir
        self.source = partial(read_table, spark, source_dir)

    def keep(
        self, name: str, build: Callable[[], DataFrame], shared: bool = False
    ) -> DataFrame:
        """Build a model, checkpointing it if it is ``shared`` by several consumers and leaving it lazy otherwise."""
        return checkpoint(build()) if shared else build()

    def prepare(self, *names: str) -> list[DataFrame]:
        """Build the named models in parallel. They must not share any unbuilt dependency."""
        return run_in_parallel(
            self.spark, (partial(getattr, self, name) for name in names)
        )

    def before_refetches(self) -> "LockerModels":
        """Return models based on each request's earliest successful fetch, reusing ``histories`` and ``demand``."""
        baseline = LockerModels(self.spark, self.source_dir)
        baseline.histories, baseline.demand = self.prepare("histories", "demand")
        baseline.fetches = get_earliest_good_fetches(
            self.fetches, *registry.REGISTRY_FEEDS
        ).select(*self.fetches.columns)
        return baseline

    @cached_property
    def fetches(self) -> DataFrame:
        """Raw responses from the ``web_fetches`` table."""
        return self.source("web_fetches")

    @cached_property
    def locations(self) -> DataFrame:
        """One row per locker in the registry."""
        return self.keep(
            "locations",
            lambda: registry.locations(registry.parse_registry_entries(self.fetches)),
            shared=True,
        )

    @cached_property
    def clean_sheets(self) -> DataFrame:
        """One row per sheet and facility."""
        return sheets.clean_sheets(
            sheets.parse_sheet_rows(self.source("locker_sheets"))
        )

    @cached_property
    def histories(self) -> DataFrame:
        """One wide row per facility, with the values from both sheets."""
        return self.keep(
            "histories",
            lambda: sheets.build_facility_histories(self.clean_sheets),
            shared=True,
        )

    @cached_property
    def panel(self) -> DataFrame:
        """One row per facility and period."""
        return self.keep("panel", lambda: sheets.panel(self.histories))

    @cached_property
    def household_ages(self) -> DataFrame:
        """One row per district and age group."""
        raw_df = self.source("household_rows")
        return self.keep(
            "household_ages",
            lambda: households.get_district_age_counts(
                households.clean_household_rows(raw_df)
            ),
        )

    @cached_property
    def demand(self) -> DataFrame:
        """One row per district, with its households by age band."""
        return self.keep(
            "demand",
            lambda: households.aggregate_demand_bands(self.household_ages),
            shared=True,
        )

    @cached_property
    def boundaries(self) -> DataFrame:
        """One row per district shape."""
        return self.keep(
            "boundaries", lambda: boundaries.boundaries(self.source("district_shapes"))
        )

    @cached_property
    def master(self) -> DataFrame:
        """One row per facility in the registry or the sheets."""
        return self.keep(
            "master", lambda: facilities.master(*self.prepare("locations", "histories"))
        )

    @cached_property
    def period_metrics(self) -> DataFrame:
        """The panel with each facility's master status."""
        master = self.master
        return self.keep(
            "period_metrics", lambda: facilities.period_metrics(self.histories, master)
        )

    @cached_property
    def demand_supply(self) -> DataFrame:
        """One row per district, with its pressure, utilisation and coverage."""
        demand, master = self.prepare("demand", "master")
        return self.keep(
            "demand_supply",
            lambda: districts.demand_supply(demand, master, self.histories),
            shared=True,
        )

    @cached_property
    def diagnosis(self) -> DataFrame:
        """``demand_supply`` with each district's quadrant."""
        return self.keep(
            "diagnosis", lambda: districts.assign_diagnostic_groups(self.demand_supply)
        )

    @cached_property
    def overall_trend(self) -> DataFrame:
        """One row per period of the balanced panel."""
        return self.keep("overall_trend", lambda: trends.overall_trend(self.histories))

    @cached_property
    def district_trends(self) -> DataFrame:
        """One row per district of the balanced panel."""
        return self.keep(
            "district_trends", lambda: trends.district_trends(self.histories)
        )

    @cached_property
    def decisions(self) -> DataFrame:
        """One row per district, with its action, evidence and cautions."""
        return self.keep(
            "decisions", lambda: decisions.decide(self.diagnosis, self.district_trends)
        )

    @cached_property
    def dashboard(self) -> DataFrame:
        """One row per district, with its decision and boundary geometry."""
        return self.keep(
            "dashboard", lambda: boundaries.dashboard(self.decisions, self.boundaries)
        )

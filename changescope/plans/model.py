"""The lineage of the warehouse: which table is made from which."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import partial, wraps
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame

from changescope.operators.gaps import explode_missing_days
from changescope.operators.rules import Rule, compile_rules
from changescope.plans import coverage, daily, events, marts, releases, spells, staging
from changescope.session import run_concurrently
from changescope.settings import DEFAULTS, Settings
from changescope.sources.inputs import Sources, last_observed_day
from changescope.sources.schemas import (
    DIGEST,
    DIMENSION,
    FACT,
    MARTS,
    PULSE,
    TIMELINE,
    TableSchema,
)
from changescope.sources.scratch import materialize, store
from changescope.vocabulary import DATE_COL, LABEL_COLUMNS, REPO_ID_COL

# The staged columns that daily facts are made from: everything but the payloads and the release notes.
STAGED_COLUMNS = (
    "observation_id",
    REPO_ID_COL,
    DATE_COL,
    *LABEL_COLUMNS,
    "state",
    "stars",
    "forks",
    "open_issues",
    "repo_created_at",
    "repo_pushed_at",
    "latest_release_tag",
)

# What to store when all marts are built and checked: each of these tables then has several readers.
SHARED_TABLES = ("staged", "daily", "turning_points", "history", "releases", "outages")

_PUBLISHED_NAMES = {
    "dimension": DIMENSION.name,
    "events": FACT.name,
    "digest": DIGEST.name,
    "pulse": PULSE.name,
    "timeline": TIMELINE.name,
}
_PROPERTY_NAMES = {published: name for name, published in _PUBLISHED_NAMES.items()}
_MATERIALIZABLE_TABLES = {
    "staged",
    "daily",
    "turning_points",
    "history",
    "releases",
    "outages",
    "coverage",
    *_PUBLISHED_NAMES,
}


def once(make: Callable[[ChangeModel], Any]) -> property:
    """Like ``cached_property``, except that a thread waits for a value that another thread is already making."""

    @wraps(make)
    def get(model: ChangeModel) -> Any:
        with model._locks.setdefault(make.__name__, Lock()):
            if make.__name__ not in model._made:
                model._made[make.__name__] = make(model)
            return model._made[make.__name__]

    return property(get)


class ChangeModel:
    """Every table derived from one observation log. Each is a pure function of the sources.

    Tables are lazy DataFrames, except those named in ``stored``, which are written to scratch space on first use.
    Store the table at which your plan branches, and the log is parsed and sorted only once:

    * nothing, to read one of ``signals``, ``history``, ``metadata_changes``, ``releases`` or ``gaps``;
    * ``turning_points``, for ``events`` and the ``digest``;
    * ``daily``, for the marts that also need every day's signals;
    * :data:`SHARED_TABLES`, for all marts with their checks.

    With a ``marts_folder``, each of the five marts is written there on first use, under its published name.
    """

    def __init__(
        self,
        sources: Sources,
        settings: Settings = DEFAULTS,
        stored: Collection[str] = ("daily",),
        marts_folder: str | None = None,
    ):
        if unknown := set(stored) - _MATERIALIZABLE_TABLES:
            raise ValueError(
                f"cannot store {sorted(unknown)}; choose from {sorted(_MATERIALIZABLE_TABLES)}"
            )
        self.sources = sources
        self.settings = settings
        self._stored = frozenset(stored)
        self._marts_folder = marts_folder
        self._locks: dict[str, Lock] = {}
        self._made: dict[str, Any] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """A table by its property name or, for a mart, by its published name."""
        return getattr(self, _PROPERTY_NAMES.get(name, name))

    def marts(self, *only: TableSchema) -> dict[str, DataFrame]:
        """All five marts, or some, by published name. Those to be stored are written side by side, after the fact."""
        names = [mart.name for mart in only or MARTS]
        return dict(
            zip(
                names,
                run_concurrently(
                    self.sources.spark,
                    *(partial(self.__getitem__, name) for name in names),
                ),
            )
        )

    def _keep(self, name: str, rows: DataFrame) -> DataFrame:
        if self._marts_folder is not None and name in _PUBLISHED_NAMES:
            return store(
                rows,
                f"{self._marts_folder}/{_PUBLISHED_NAMES[name]}",
                compression="zstd",
            )
        return (
            materialize(rows, name, compression="zstd")
            if name in self._stored
            else rows
        )

    @once
    def last_day(self) -> date | None:
        return last_observed_day(self.sources.observations)

    @once
    def rule_table(self) -> DataFrame:
        return self.sources.rules

    @once
    def rules(self) -> list[Rule]:
        return compile_rules(self.rule_table)

    @once
    def runs(self) -> DataFrame:
        return staging.stage_runs(self.sources.runs)

    @once
    def staged(self) -> DataFrame:
        return self._keep(
            "staged",
            staging.stage_observations(self.sources.observations).selectExpr(
                *STAGED_COLUMNS
            ),
        )

    @once
    def sifted(self) -> staging.SiftedDays:
        return staging.split_dedup_candidates(self.staged)

    @once
    def days(self) -> DataFrame:
        return (
            self.sifted.days
            if "staged" in self._stored
            else staging.repo_days(self.staged)
        )

    @once
    def daily(self) -> DataFrame:
        return self._keep(
            "daily", daily.build_daily_facts(self.days, self.last_day, self.settings)
        )

    @once
    def turning_points(self) -> DataFrame:
        return self._keep("turning_points", daily.turning_points(self.daily))

    @once
    def _eventful_days(self) -> DataFrame:
        # Detectors filter for themselves; unless the turning points are stored, filtering first only costs.
        return self.turning_points if "turning_points" in self._stored else self.daily

    @once
    def signals(self) -> DataFrame:
        return daily.activity_signals(self.daily, self.settings)

    @once
    def spells(self) -> DataFrame:
        return spells.to_single_day_spells(self.signals)

    @once
    def history(self) -> DataFrame:
        return self._keep("history", daily.build_repo_history(self.daily))

    @once
    def metadata_changes(self) -> DataFrame:
        return events.metadata_changes(daily.get_period_start_days(self._eventful_days))

    @once
    def new_releases(self) -> DataFrame:
        days = self._eventful_days
        if self._stored.isdisjoint({"daily", "turning_points"}):
            days = materialize(
                days.filter("is_new_release").select(*releases.RELEASE_DAY_COLUMNS),
                "release_days",
            )
        return releases.new_releases(days, self.sources.observations)

    @once
    def releases(self) -> DataFrame:
        return self._keep(
            "releases", releases.classify_releases(self.new_releases, self.rules)
        )

    @once
    def outages(self) -> DataFrame:
        return self._keep("outages", coverage.outages(self._eventful_days))

    @once
    def gaps(self) -> DataFrame:
        return explode_missing_days(self.outages)

    @once
    def explained_gaps(self) -> DataFrame:
        return coverage.with_gap_reasons(self.gaps, self.runs)

    @once
    def events(self) -> DataFrame:
        return self._keep(
            "events",
            events.change_events(self._eventful_days, self.releases, self.settings),
        )

    @once
    def event_groups(self) -> DataFrame:
        return marts.aggregate_weekly_events(self.events, self.settings.min_score)

    @once
    def digest(self) -> DataFrame:
        return self._keep("digest", marts.weekly_digest(self.event_groups, self.gaps))

    @once
    def dimension(self) -> DataFrame:
        totals = marts.event_totals(self.events)
        return self._keep(
            "dimension",
            marts.build_repo_dimension(self.history, self.spells, totals, self.outages),
        )

    @once
    def pulse(self) -> DataFrame:
        grid = (
            marts.build_week_category_grid(
                self.history.filter("is_current_state"), self.spells
            )
            if "history" in self._stored
            else None
        )
        return self._keep(
            "pulse",
            marts.build_category_pulse(self.spells, self.events, self.gaps, grid),
        )

    @once
    def timeline(self) -> DataFrame:
        return self._keep(
            "timeline", marts.build_repo_timeline(self.spells, self.events, self.gaps)
        )

    @once
    def coverage(self) -> DataFrame:
        days = (
            self.staged.dropna(subset=REPO_ID_COL)
            if "staged" in self._stored
            else self.daily
        )
        return self._keep("coverage", coverage.week_coverage(days))

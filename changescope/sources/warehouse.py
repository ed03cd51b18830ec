"""Directory layout of a warehouse.

::

    raw/repo_observations/observed_date=.../   observation log, partitioned by date and sharded
    raw/repo_observations/_archive/month=.../  optional; imported historical observations
    raw/collection_runs/                       run log
    raw/quarantine/                            payloads that could not be loaded
    state_history/                             optional; updated by every load once it exists
    builds/00000001/                           marts and reports from one transform run
    digests/2026-W01.md                        weekly digests
    digest_pages/2026-W01-p0001.md             optional; the same digests split into size-limited pages
    digest_records/                            records of written and retired digests
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

from pyspark.sql import DataFrame, SparkSession

from changescope.settings import DEFAULTS
from changescope.sources.builds import (
    PUBLISHED_MARKER,
    RESUME_POINT,
    RETIRED_MARKER,
    Build,
)
from changescope.sources.files import HadoopFiles, OwnedFolder
from changescope.sources.inputs import Sources, read_table
from changescope.sources.log import ObservationLog
from changescope.sources.quarantine import Quarantine
from changescope.sources.schemas import HISTORY, OBSERVATIONS, QUARANTINE, RUNS
from changescope.sources.tables import KeyedTable
from changescope.vocabulary import REPO_ID_COL


class NothingPublishedError(LookupError):
    """The warehouse has no published marts yet."""


def history_table(
    spark: SparkSession, path: str, buckets: int = DEFAULTS.buckets
) -> KeyedTable:
    """Return the state history table stored at ``path``."""
    return KeyedTable(spark, path, HISTORY, [REPO_ID_COL, "valid_from"], buckets)


def _folders_in_use(builds: list[Build]) -> set[str]:
    return {folder for build in builds for folder in build.folders_in_use()}


def _min_required_journal_position(builds: list[Build]) -> float:
    """Return the earliest log journal position a refresh would read when resuming from any of ``builds``."""
    resume_points = (
        build.read_note(RESUME_POINT) for build in builds if build.has(RESUME_POINT)
    )
    return min((point["position"] + 1 for point in resume_points), default=inf)


class Warehouse:
    """A directory containing the raw logs, the builds derived from them and the digests.

    If ``keep_builds`` is set, every job that writes marts ends with :meth:`retire_builds`. Otherwise all builds are
    retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int = DEFAULTS.buckets,
        keep_builds: int | None = None,
    ):
        if keep_builds is not None and keep_builds < 1:
            raise ValueError("keep_builds must be at least 1")
        self.spark = spark
        self.keep_builds = keep_builds
        self.root = root.rstrip("/")
        self.log = ObservationLog(spark, f"{self.root}/raw/{OBSERVATIONS.name}")
        self.runs_path = f"{self.root}/raw/{RUNS.name}"
        self.quarantine_path = f"{self.root}/raw/quarantine"
        self.history = history_table(spark, f"{self.root}/{HISTORY.name}", buckets)
        self.digests_path = f"{self.root}/digests"
        self.pages_path = f"{self.root}/digest_pages"
        self.digest_records_path = f"{self.root}/digest_records"
        self._files = HadoopFiles(spark)
        self._own_builds: list[OwnedFolder] = []

    def runs(self) -> DataFrame:
        return read_table(self.spark, self.runs_path, RUNS)

    def quarantine(self) -> DataFrame:
        """Return the payloads that could not be loaded. The result is empty before the first load."""
        quarantine = Quarantine(self.spark, self.quarantine_path)
        return quarantine.read() if quarantine.exists() else QUARANTINE.rows(self.spark)

    def over(self, sources: Sources) -> Sources:
        """Return ``sources`` with its observation and run logs replaced by snapshots of this warehouse's logs."""
        return sources.replace(
            repo_observations=self.log.read(), collection_runs=self.runs()
        )

    def newest_builds(self) -> Iterator[Build]:
        """Iterate over all builds, including unpublished ones, newest first."""
        names = filter(
            str.isdigit, reversed(self._files.names_in(f"{self.root}/builds"))
        )
        return (Build(self.spark, f"{self.root}/builds/{name}") for name in names)

    def builds(self) -> list[Build]:
        """Return all builds, oldest first."""
        return list(self.newest_builds())[::-1]

    def new_build(self) -> Build:
        build_number = next(
            (int(build.number) + 1 for build in self.newest_builds()), 1
        )
        folder = self._files.new_folder(f"{self.root}/builds/{build_number:08d}")
        self._own_builds.append(folder)
        return Build(self.spark, folder.path)

    def published(self) -> Build | None:
        """Return the latest published build, which readers use. One marker publishes all its marts atomically."""
        return next(
            (build for build in self.newest_builds() if build.has(PUBLISHED_MARKER)),
            None,
        )

    def retire_builds(self) -> None:
        """Retire all builds, including rejected and incomplete ones, except the latest ``keep_builds`` published ones.

        Obsolete data written by this instance, such as a running stream's earlier micro-batches, is then deleted.
        The library never deletes data written by another run; use :meth:`surplus` to list it.
        """
        if self.keep_builds is None:
            return
        active_builds = self._standing_builds()
        retained_builds = [
            build for build in active_builds if build.has(PUBLISHED_MARKER)
        ][: self.keep_builds]
        for build in set(active_builds) - set(retained_builds):
            build.mark(RETIRED_MARKER)
        in_use = _folders_in_use(retained_builds)
        for folder in list(self._own_builds):
            if (build := Build(self.spark, folder.path)).has(RETIRED_MARKER):
                folder.discard_inside(build.surplus(in_use))
                if not build.holds_any(in_use):
                    self._own_builds.remove(folder)
        self.log.journal.discard_own(_min_required_journal_position(retained_builds))

    def surplus(self) -> list[str]:
        """List the unreferenced directories of retired builds and the log journal that are safe to delete.

        Never includes a retired build's reports or the weekly partitions reused by a later refresh.
        """
        active_builds = self._standing_builds()
        in_use = _folders_in_use(active_builds)
        retired = (build for build in self.builds() if build.has(RETIRED_MARKER))
        table_paths = [
            f"{build.path}/{name}"
            for build in retired
            for name in build.surplus(in_use)
        ]
        return table_paths + self.log.journal.surplus(
            _min_required_journal_position(active_builds)
        )

    def _standing_builds(self) -> list[Build]:
        return [
            build for build in self.newest_builds() if not build.has(RETIRED_MARKER)
        ]

    def require_published(self) -> Build:
        if (build := self.published()) is None:
            raise NothingPublishedError(f"no marts have been published in {self.root}")
        return build

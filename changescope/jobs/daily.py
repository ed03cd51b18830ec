"""Entry point for the daily pipeline: collect, transform, digest."""

from __future__ import annotations

from datetime import datetime, timezone

from changescope.jobs.collect import load_into, record_runs
from changescope.jobs.digest import digest_is_due, render_published
from changescope.jobs.transform import build_warehouse, publish_if_sound
from changescope.plans.watchlist import normalize_watchlist
from changescope.settings import DEFAULTS, Settings
from changescope.sources.files import HadoopFiles
from changescope.sources.inputs import Sources, last_observed_day
from changescope.sources.warehouse import Warehouse

STAGES = ("collect", "transform", "digest")


class PublishRefusedError(RuntimeError):
    """Raised when a gated transform finds stale sources or failing checks."""


def run_day(
    sources: Sources,
    warehouse: Warehouse,
    now: datetime,
    settings: Settings = DEFAULTS,
    gated: bool = False,
    through: str = STAGES[-1],
) -> list[str]:
    """Run the stages in order, up to and including ``through``, and return the names of those executed.

    ``now`` identifies the run. Each stage writes a completion marker under it, so rerunning with the same timestamp
    resumes after the last completed stage and repeats any interrupted one. Digests are rendered as
    of the latest observation date in the merged log.
    """

    def run_collect() -> None:
        load_into(warehouse, sources.landed, normalize_watchlist(sources.watchlist))
        record_runs(sources.outcomes, warehouse.runs_path)

    def run_transform() -> None:
        result = (publish_if_sound if gated else build_warehouse)(
            warehouse.over(sources), warehouse, now, settings
        )
        if result.outcome != "published":
            raise PublishRefusedError(f"{result.outcome}: see {result.build.path}")

    def run_digest() -> None:
        if digest_is_due(warehouse):
            render_published(warehouse, last_observed_day(warehouse.log.read()))

    now = now.astimezone(timezone.utc)
    fs = HadoopFiles(sources.spark)
    executed_stages = []
    for stage, run_stage in zip(
        STAGES[: STAGES.index(through) + 1], (run_collect, run_transform, run_digest)
    ):
        marker_path = f"{warehouse.root}/days/{now:%Y%m%dT%H%M%SZ}/{stage}.done"
        if not fs.exists(marker_path):
            run_stage()
            fs.mark(marker_path)
            executed_stages.append(stage)
    return executed_stages

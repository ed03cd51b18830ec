"""Build isolated trial marts with alternative thresholds and compare the resulting digests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changescope.jobs.transform import TransformResult, publish, store_checked_marts
from changescope.plans.model import SHARED_TABLES, ChangeModel
from changescope.settings import Settings
from changescope.sources.builds import Build
from changescope.sources.files import HadoopFiles
from changescope.sources.inputs import Sources
from changescope.sources.schemas import DIGEST
from changescope.sources.scratch import scratch_scope
from changescope.sources.warehouse import Warehouse
from changescope.vocabulary import REPO_ID_COL

VIEW_PREFIX = "trial_"

_DIGEST_LINE_KEY = ["detected_week", REPO_ID_COL, "change_type"]
_COMPARED_COLUMNS = ("materiality_score", "event_count", "detected_at")


def build_marts(
    sources: Sources, warehouse: Warehouse, settings: Settings, view_prefix: str = ""
) -> TransformResult:
    """Build the five marts from the full log, run the mart checks with the same settings, and publish the build."""
    build = warehouse.new_build()
    with scratch_scope():
        failed_checks = store_checked_marts(
            ChangeModel(sources, settings, SHARED_TABLES, marts_folder=build.path),
            build,
        )
    return publish(warehouse, build, failed_checks, view_prefix)


def build_trial(
    sources: Sources, production: Warehouse, trial_path: str, settings: Settings
) -> TransformResult:
    """Build marts with alternative thresholds at ``trial_path``, which must be outside the production warehouse.

    They are available to ``spark.sql`` as ``trial_dim_repos`` and so on, alongside the production views.
    """
    fs = HadoopFiles(sources.spark)
    if f"{fs.uri(trial_path)}/".startswith(f"{fs.uri(production.root)}/"):
        raise ValueError(f"a trial needs a location outside {production.root}")
    trial_warehouse = Warehouse(
        sources.spark, trial_path, keep_builds=production.keep_builds
    )
    return build_marts(sources, trial_warehouse, settings, VIEW_PREFIX)


def compare_digests(old_build: Build, new_build: Build) -> DataFrame:
    """Full outer join two builds' digests, returning each line's old and new values and its ``impact``.

    Impact is 'enters', 'leaves', 'revised' (score, count or date changed) or 'same' (including rank-only changes).
    """
    value_columns = ("digest_rank", *_COMPARED_COLUMNS)
    old_digest, new_digest = (
        build.table(DIGEST.name).selectExpr(
            *_DIGEST_LINE_KEY, f"struct({', '.join(value_columns)}) AS {side}"
        )
        for side, build in (("old", old_build), ("new", new_build))
    )
    is_unchanged = " AND ".join(
        f"old.{column} <=> new.{column}" for column in _COMPARED_COLUMNS
    )
    return old_digest.join(new_digest, _DIGEST_LINE_KEY, "full").selectExpr(
        *_DIGEST_LINE_KEY,
        f"""CASE WHEN old IS NULL THEN 'enters' WHEN new IS NULL THEN 'leaves'
                 WHEN {is_unchanged} THEN 'same' ELSE 'revised' END AS impact""",
        *(
            f"{side}.{column} AS {side}_{column}"
            for column in value_columns
            for side in ("old", "new")
        ),
    )

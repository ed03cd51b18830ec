"""The command line: ``python -m changescope <command>``, or the same through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timezone
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from changescope import queries
from changescope.jobs import collect, digest, history, refresh, transform, trial, upkeep
from changescope.jobs.daily import PublishRefusedError, run_day
from changescope.plans.ingest import verify_watchlist
from changescope.plans.watchlist import EmptyWatchlistError, normalize_watchlist
from changescope.session import build_session
from changescope.settings import Settings
from changescope.sources.inputs import Sources, read_stream, table_path
from changescope.sources.rule_files import write_rules
from changescope.sources.schemas import (
    FETCH_OUTCOMES,
    LANDED_PAYLOADS,
    OBSERVATIONS,
    WATCHLIST,
    TableSchema,
)
from changescope.sources.scratch import scratch_scope
from changescope.sources.warehouse import NothingPublishedError, Warehouse
from changescope.streaming import fetches, landing, observations

_STREAMS = (
    "load",
    "refresh",
    "breaking-notes",
    "current-state",
    "critical-alerts",
    "activity-alerts",
    "fetches",
    "audit",
)
_EXPECTED_ERRORS = (
    EmptyWatchlistError,
    collect.NothingCollectedError,
    NothingPublishedError,
    PublishRefusedError,
)


class Commands:
    """The subcommands. Each method's first docstring line is its help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.settings = Settings(
            **{field.name: getattr(options, field.name) for field in fields(Settings)}
        )

    @property
    def sources(self) -> Sources:
        return Sources(self.spark, self.options.data)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark,
            self.options.warehouse,
            self.settings.buckets,
            self.options.keep_builds,
        )

    def copy_logs(self) -> None:
        """Replace the warehouse's two raw logs by those in the data folder, and measure the copy."""
        upkeep.copy_raw_logs(self.sources, self.warehouse, self.options.archived)
        self._show(upkeep.summarize_raw_logs(self.warehouse))

    def verify(self) -> None:
        """Say which watched names resolve, redirect or are not found. Writes nothing."""
        sources = self.sources
        self._show(
            verify_watchlist(
                normalize_watchlist(sources.watchlist), sources.landed, sources.outcomes
            )
        )

    def collect(self) -> None:
        """Record the collector runs, and merge the landed payloads into the observation log."""
        warehouse = self.warehouse
        data = self.options.data
        collect.record_runs(self.sources.outcomes, warehouse.runs_path)
        paths = table_path(data, WATCHLIST), table_path(data, LANDED_PAYLOADS)
        collect.collect(
            self.spark,
            *paths,
            warehouse.log.path,
            warehouse.quarantine_path,
            warehouse.history,
        )

    def replay_quarantine(self) -> None:
        """Load the quarantined payloads that the watchlist, as it is now, makes usable."""
        warehouse = self.warehouse
        watchlist_path = table_path(self.options.data, WATCHLIST)
        paths = warehouse.quarantine_path, watchlist_path, warehouse.log.path
        outcomes = collect.replay_quarantine(self.spark, *paths, warehouse.history)
        self._show(
            outcomes.groupBy("outcome", "old_reason", "new_reason")
            .count()
            .orderBy("outcome", "old_reason")
        )

    def resume(self) -> None:
        """Write the watchlist of what a stopped collection still has to fetch."""
        self._show(
            collect.plan_restart(self.warehouse.over(self.sources), self.options.out)
        )

    def transform(self) -> None:
        """Rebuild, check and publish the marts."""
        sources = (
            self.warehouse.over(self.sources)
            if self.options.logs == "warehouse"
            else self.sources
        )
        job = (
            transform.publish_if_sound
            if self.options.gated
            else transform.build_warehouse
        )
        result = job(sources, self.warehouse, self.options.now, self.settings)
        self._show(
            result.build.table(transform.CHECK_REPORT).filter("status != 'pass'")
        )
        if result.outcome != "published":
            raise PublishRefusedError(f"{result.outcome}: see {result.build.path}")

    def refresh(self) -> None:
        """Merge the landed payloads into the log, and update the marts from what is new since the last refresh."""
        audit_at = self.options.now if self.options.audit else None
        result = refresh.refresh_with_batch(
            self.sources.landed, self.sources, self.warehouse, self.settings, audit_at
        )
        self._show(
            result.build.table(transform.CHECK_REPORT).filter("status != 'pass'")
        )

    def trial(self) -> None:
        """Build marts with the given thresholds beside the published ones, and show how the digest would change."""
        production = self.warehouse.require_published()
        sources = self.sources
        if self.options.logs == "warehouse":
            sources = sources.replace(repo_observations=self.warehouse.log.read())
        result = trial.build_trial(
            sources, self.warehouse, self.options.out, self.settings
        )
        changes = trial.compare_digests(production, result.build).filter(
            "impact != 'same'"
        )
        self._show(
            changes.orderBy("detected_week", "new_digest_rank", ascending=[False, True])
        )

    def digest(self) -> None:
        """Render the published marts as one Markdown file per week, or as pages of bounded size."""
        today = self.options.today
        week = self.options.week
        dry_run = self.options.dry_run
        if self.options.page_bytes is None:
            rendering = digest.render_published(self.warehouse, today, week, dry_run)
        else:
            rendering = digest.render_published_pages(
                self.warehouse, today, self.options.page_bytes, week, dry_run
            )
        if dry_run:
            for row in rendering.paragraphs.orderBy(
                "week_label", "paragraph_no"
            ).toLocalIterator():
                print(row.paragraph, end="\n\n")
        for document in rendering.documents.orderBy("name").toLocalIterator():
            print(document.status, document.path)

    def run_day(self) -> None:
        """Collect, transform and render. Repeat it with the same --now to resume after a stop."""
        run_day(
            self.sources,
            self.warehouse,
            self.options.now,
            self.settings,
            self.options.gated,
        )

    def stream(self) -> None:
        """Run a stream over the files that arrive in the data folder's tables."""
        sources = self.sources
        warehouse = self.warehouse
        settings = self.settings
        every = self.options.every
        folder = f"{warehouse.root}/streams/{self.options.name}"

        def arriving(schema: TableSchema) -> DataFrame:
            return read_stream(
                self.spark, table_path(self.options.data, schema), schema
            )

        match self.options.name:
            case "load":
                query = landing.load_on_arrival(
                    arriving(LANDED_PAYLOADS), sources, warehouse, every
                )
            case "refresh":
                query = landing.refresh_on_arrival(
                    arriving(LANDED_PAYLOADS), sources, warehouse, settings, every=every
                )
            case "breaking-notes":
                query = landing.watch_breaking_notes(
                    arriving(LANDED_PAYLOADS), sources, folder, settings, every
                )
            case "current-state":
                query = observations.track_current_state(
                    arriving(OBSERVATIONS), folder, settings, every
                )
            case "critical-alerts":
                query = observations.watch_critical_changes(
                    arriving(OBSERVATIONS), folder, settings, every
                )
            case "activity-alerts":
                query = observations.watch_activity(
                    arriving(OBSERVATIONS), folder, settings, every
                )
            case "fetches":
                query = fetches.monitor_fetches(
                    arriving(FETCH_OUTCOMES), folder, settings, every
                )
            case "audit":
                query = fetches.audit_deliveries(
                    arriving(FETCH_OUTCOMES), arriving(LANDED_PAYLOADS), folder, every
                )
        query.awaitTermination()

    def store_history(self) -> None:
        """Store the state history of the warehouse's log. From then on every load keeps it current."""
        history.rebuild_history(self.warehouse.history, self.warehouse.log.read())

    def surplus(self) -> None:
        """Print the folders of retired builds that nothing needs any more, one per line. Deletes nothing."""
        for folder in self.warehouse.surplus():
            print(folder)

    def backfill(self) -> None:
        """Write the warehouse's log widened by the fields that can be recovered from its payloads."""
        upkeep.backfill_fields(self.warehouse.log.read(), self.options.out)

    def propose(self) -> None:
        """Add unwatched repositories that are related to watched ones to the warehouse's review table."""
        review_path = f"{self.warehouse.root}/{upkeep.REVIEW_TABLE.name}"
        proposals = upkeep.propose_repositories(
            self.warehouse.over(self.sources), review_path
        )
        self._show(proposals.orderBy("score", ascending=False))

    def export_rules(self) -> None:
        """Write the data folder's breaking-change rules as CSV, to edit and then load."""
        write_rules(self.sources.rules, self.options.out)

    def load_rules(self) -> None:
        """Replace the data folder's rule table by the rules of a CSV file, and show their problems."""
        self._show(upkeep.load_rules(self.spark, self.options.csv, self.options.data))

    def sql(self) -> None:
        """Run a Spark SQL statement over the published marts."""
        self.warehouse.require_published().register_views()
        self._show(self.spark.sql(self.options.statement))

    def query(self) -> None:
        """Run a ready-made query over the data folder, and show it or write it to a new Parquet folder."""
        query = queries.catalog()[self.options.name]
        thresholds = (
            {"settings": self.settings}
            if "settings" in inspect.signature(query).parameters
            else {}
        )
        result = query(self.spark, self.options.data, **thresholds)
        if self.options.out is None:
            self._show(result)
        else:
            result.write.parquet(self.options.out)

    def _show(self, rows: DataFrame) -> None:
        rows.show(self.options.rows, truncate=False)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(timezone.utc)
    parser = argparse.ArgumentParser(
        prog="changescope", description="Find and rank changes in daily snapshots."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="start a local session instead of joining spark-submit's",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to show"
    )
    parser.add_argument(
        "--keep-builds",
        type=int,
        metavar="N",
        help="retire all but the newest N published builds",
    )
    thresholds = parser.add_argument_group("thresholds")
    for field in fields(Settings):
        flag = "--" + field.name.replace("_", "-")
        kind = get_type_hints(Settings)[field.name]
        thresholds.add_argument(
            flag,
            type=kind,
            default=field.default,
            metavar="N",
            help="default: %(default)s",
        )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    locations = {
        "data": "folder of input tables, each named <table>.parquet",
        "warehouse": "folder of the stored logs, builds and digests",
        "out": "new folder for the result",
        "csv": "CSV file or folder of rules",
    }

    def command(
        run: Callable[[Commands], None], *needs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for location in needs:
            subparser.add_argument(
                f"--{location}", required=True, help=locations[location]
            )
        return subparser

    copying = command(Commands.copy_logs, "data", "warehouse")
    copying.add_argument(
        "--archived",
        action="store_true",
        help="store the observations by month, in far less room",
    )
    command(Commands.verify, "data")
    command(Commands.collect, "data", "warehouse")
    command(Commands.replay_quarantine, "data", "warehouse")
    command(Commands.resume, "data", "warehouse", "out")
    building = command(Commands.transform, "data", "warehouse")
    for reader in (building, command(Commands.trial, "data", "warehouse", "out")):
        reader.add_argument(
            "--logs",
            choices=("warehouse", "data"),
            default="warehouse",
            help="whose logs to read",
        )
    for timed in (building, command(Commands.run_day, "data", "warehouse")):
        timed.add_argument(
            "--now",
            type=_instant,
            default=now,
            help="ISO time of the run; UTC without an offset",
        )
        timed.add_argument(
            "--gated",
            action="store_true",
            help="publish only if sources are fresh and checks pass",
        )
    refreshing = command(Commands.refresh, "data", "warehouse")
    refreshing.add_argument(
        "--audit", action="store_true", help="write every report of a transform too"
    )
    refreshing.add_argument(
        "--now",
        type=_instant,
        default=now,
        help="ISO time at which the audit grades freshness",
    )
    rendering = command(Commands.digest, "warehouse")
    rendering.add_argument(
        "--page-bytes",
        type=int,
        metavar="N",
        help="split each week into files of at most N bytes",
    )
    rendering.add_argument(
        "--today",
        type=date.fromisoformat,
        default=now.date(),
        help="decides the partial week",
    )
    rendering.add_argument("--week", help="render only this week, such as 2026-W01")
    rendering.add_argument(
        "--dry-run", action="store_true", help="print the documents and write nothing"
    )
    streaming = command(Commands.stream, "data", "warehouse")
    streaming.add_argument("name", choices=_STREAMS)
    streaming.add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )
    command(Commands.store_history, "warehouse")
    command(Commands.surplus, "warehouse")
    command(Commands.backfill, "warehouse", "out")
    command(Commands.propose, "data", "warehouse")
    command(Commands.export_rules, "data", "out")
    command(Commands.load_rules, "csv", "data")
    command(Commands.sql, "warehouse").add_argument("statement")
    querying = command(Commands.query, "data")
    querying.add_argument(
        "name",
        choices=sorted(queries.catalog()),
        metavar="name",
        help="one of: %(choices)s",
    )
    querying.add_argument("--out", help=locations["out"])
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 when a job refuses to go on."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("changescope").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        local_cores=options.local_cores
    )
    try:
        with scratch_scope():
            options.run(Commands(spark, options))
    except _EXPECTED_ERRORS as refusal:
        print(refusal, file=sys.stderr)
        return 1
    return 0

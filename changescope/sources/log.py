"""Storage for the observation log, partitioned by date and then by shard of the requested repository name.

Each name hashes to one of a fixed number of slots. A shard covers the slots from its own number up to that of the
date's next shard, and oversized shards are split on write. A correction therefore rewrites a bounded number of rows
regardless of how many repositories are watched, and reading one name's history skips all other shards.

A few corrections in each of many shards would still rewrite most of the log. They are instead appended to their shards
as *amendments* and merged on read: a row with a ``revision`` supersedes all rows with the same name and date and a
lower or null revision. A shard is compacted, dropping superseded rows, once it has enough amendments to justify it.

Imported history can be stored in an :mod:`archive <changescope.sources.archive>` instead. An archived date counts as
one shard: it is amended like any other, and moves from the archive to its own partitions when it is rewritten.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changescope.operators.packing import repartition_packed
from changescope.operators.payloads import with_json_object
from changescope.sources.archive import Archive
from changescope.sources.inputs import read_table
from changescope.sources.journal import Journal
from changescope.sources.schemas import (
    IDENTIFIED_LOG,
    IDENTITY,
    LOG_WRITES,
    OBSERVATIONS,
    STORED_LOG,
    TableSchema,
)
from changescope.sources.tables import PartitionedTable
from changescope.vocabulary import DATE_COL

ROWS_PER_SHARD = 200_000
# A shard may hold at most one amendment per this many rows.
ROWS_PER_AMENDMENT = 50
# Caps the number of keys broadcast on read. Corrections beyond this limit rewrite their shards.
MAX_AMENDMENTS = 1_000_000
# Number of full observation rows that a task can sort in memory.
ROWS_PER_TASK = 125_000

_DAYS_PER_TASK = 16
_SLOTS = 1024
_SLOT = f"int(pmod(xxhash64(repo_full_name), {_SLOTS}))"
_SHARDS = TableSchema("shards", f"{DATE_COL} date, shard int, end int")


class Shard(NamedTuple):
    """A range of hash slots within one date, from ``start`` (inclusive) to ``end`` (exclusive)."""

    day: date
    start: int
    end: int

    @property
    def name(self) -> str:
        return f"{self.day}/{self.start}"


class ObservationLog(PartitionedTable):
    """The stored observation log.

    Each row is written with ``api_identity``, the id and name extracted from its payload. Payloads make up most of the
    log, and builds need nothing else from them, so builds never have to read or parse them again.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_shard: int = ROWS_PER_SHARD
    ):
        super().__init__(
            spark,
            path,
            IDENTIFIED_LOG.plus("revision bigint, shard int"),
            DATE_COL,
            "shard",
        )
        self.journal = Journal(spark, f"{path}/_journal", LOG_WRITES)
        self.rows_per_shard = rows_per_shard
        self._amendments_note = f"{path}/_AMENDMENTS"
        self._archive = Archive(spark, f"{path}/_archive")

    def overwrite_archived(self, df: DataFrame) -> None:
        """Overwrite the entire log, writing all rows to the archive."""
        if self.exists():
            self.overwrite(self.schema.rows(self.spark))
        self._archive.write(_with_api_identity(self.schema.conform(df)))

    def read(self, partitions: Sequence[date] | None = None) -> DataFrame:
        return self._standing(
            self._with_archived(super().read(partitions), partitions), partitions
        )

    def _with_archived(self, df: DataFrame, days: Collection[date] | None) -> DataFrame:
        archived_df = self._archive.read(days)
        return (
            df
            if archived_df is None
            else df.union(
                self.schema.conform(archived_df.withColumn("shard", F.lit(0)))
            )
        )

    def _standing(self, df: DataFrame, days: Collection[date] | None) -> DataFrame:
        """Filter out rows superseded by amendments. ``df`` must hold complete shards for ``days`` (None for all)."""
        amended_days = {
            date.fromisoformat(name.partition("/")[0]) for name in self._amendments()[1]
        }
        if amended_days := sorted(
            amended_days if days is None else amended_days.intersection(days)
        ):
            keys_df = df.filter(
                self.is_in(amended_days) & F.col("revision").isNotNull()
            )
            keys_df = F.broadcast(
                keys_df.selectExpr(
                    "repo_full_name AS name", f"{DATE_COL} AS day", "revision AS number"
                )
            )
            name, day, revision = (
                F.col(f"stored.{column}").outer()
                for column in ("repo_full_name", DATE_COL, "revision")
            )
            supersedes = (
                (F.col("name") == name)
                & (F.col("day") == day)
                & (F.col("number") > F.coalesce(revision, F.lit(0)))
            )
            # Unlike a join, a subquery keeps ``input_file_name`` usable on the result.
            df = df.alias("stored").filter(~keys_df.filter(supersedes).exists())
        return df.drop("revision", "shard")

    def _amendments(self) -> tuple[int, dict[str, int]]:
        """Return the latest revision and an upper bound on each amended shard's amendment count, by shard name."""
        if not self._files.exists(self._amendments_note):
            return 0, {}
        return tuple(json.loads(self._files.read_text(self._amendments_note)))

    def prepare(self) -> None:
        super().prepare()
        for day in self.dates()[:1]:
            if any(
                name.endswith(".parquet")
                for name in self._files.names_in(self._folder_of(day))
            ):
                raise ValueError(
                    f"the dates in {self.path} are not in shards; import the log with copy-logs"
                )

    def dates(self) -> list[date]:
        """Return the dates in the log in ascending order."""
        values = (
            name.partition(f"{DATE_COL}=")[2]
            for name in self._files.names_in(self.path)
        )
        return sorted(
            self._archive.dates()
            | {date.fromisoformat(value) for value in values if value[:1].isdigit()}
        )

    def shards_of(self, keys_df: DataFrame) -> list[Shard]:
        """Return the shards that the given (name, date) keys map to, skipping dates not in the log."""
        return self._shards_with(
            dict(
                keys_df.groupBy(DATE_COL).agg(F.expr(f"collect_set({_SLOT})")).collect()
            )
        )

    def shards_before(self, names_df: DataFrame, end_date: date) -> list[Shard]:
        """Return the shards holding all observations of the given names before ``end_date``."""
        slots = names_df.agg(F.expr(f"collect_set({_SLOT})")).first()[0]
        return self._shards_with({day: slots for day in self.dates() if day < end_date})

    def _shards_with(self, slots_by_day: Mapping[date, Collection[int]]) -> list[Shard]:
        shards = []
        for day in sorted(slots_by_day.keys() & self.dates()):
            start_slots = (
                name.partition("shard=")[2]
                for name in self._files.names_in(self._folder_of(day))
            )
            bounds = sorted({0, _SLOTS, *map(int, filter(None, start_slots))})
            end_indices = sorted(
                {bisect_right(bounds, slot) for slot in slots_by_day[day]}
            )
            shards += [
                Shard(day, bounds[end_index - 1], bounds[end_index])
                for end_index in end_indices
            ]
        return shards

    def read_shards(self, shards: Sequence[Shard]) -> DataFrame:
        return self._standing(
            self._read_shard_files(shards), {shard.day for shard in shards}
        )

    def _read_shard_files(self, shards: Sequence[Shard]) -> DataFrame:
        shards_by_path = {
            f"{self._folder_of(shard.day)}/shard={shard.start}": shard
            for shard in shards
        }
        # Only a date's first shard can be missing: either it is archived or its initial write was interrupted.
        existing_paths = [
            path
            for path, shard in shards_by_path.items()
            if shard.start or self._files.exists(path)
        ]
        return self._with_archived(
            self._read_folders(existing_paths), {shard.day for shard in shards}
        )

    def _placed(self, shards: Collection[Shard], df: DataFrame) -> DataFrame:
        """Keep the rows that belong to the given shards and add their ``shard`` column."""
        # Small enough to broadcast: at most one row per date and slot.
        slots_df = _SHARDS.rows(self.spark, shards).selectExpr(
            DATE_COL, "shard", "explode(sequence(shard, end - 1)) AS slot"
        )
        return df.withColumn("slot", F.expr(_SLOT)).join(
            F.broadcast(slots_df), [DATE_COL, "slot"]
        )

    def amendable(
        self, shards: Sequence[Shard], keys_df: DataFrame
    ) -> dict[Shard, int]:
        """Return the shards with too few incoming (name, date) keys to justify a rewrite, with their key counts."""

        def count_by_shard(df: DataFrame) -> dict[Shard, int]:
            counts = {
                (day, start): count
                for day, start, count in df.groupBy(DATE_COL, "shard").count().collect()
            }
            return {shard: counts.get((shard.day, shard.start), 0) for shard in shards}

        sizes = count_by_shard(self._read_shard_files(shards))
        incoming = count_by_shard(self._placed(shards, keys_df))
        amendment_counts = self._amendments()[1]
        archived_days = self._archive.dates()
        amendable_shards = {}
        capacity = MAX_AMENDMENTS - sum(amendment_counts.values())
        totals = {
            shard: amendment_counts.get(shard.name, 0) + incoming[shard]
            for shard in shards
        }
        for shard in sorted(shards, key=totals.get):
            # An archived date can be any size, but its amendments must fit in a single shard.
            max_rows = self.rows_per_shard * (
                ROWS_PER_AMENDMENT if shard.day in archived_days else 1
            )
            if (
                totals[shard] * ROWS_PER_AMENDMENT <= min(sizes[shard], max_rows)
                and incoming[shard] <= capacity
            ):
                amendable_shards[shard] = incoming[shard]
                capacity -= incoming[shard]
        return amendable_shards

    def amend_shards(self, shards: Mapping[Shard, int], df: DataFrame) -> None:
        """Append ``df`` to :meth:`amendable` shards, superseding all stored rows with the same name and date.

        The metadata file is written first, so an interrupted write never exposes both an amendment and a row it
        supersedes.
        """
        revision, amendment_counts = self._amendments()
        amendment_counts |= {
            shard.name: amendment_counts.get(shard.name, 0) + count
            for shard, count in shards.items()
        }
        self._files.write_text(
            self._amendments_note, json.dumps([revision + 1, amendment_counts])
        )
        self.append(
            self._placed(shards, df).withColumn(
                "revision", F.lit(revision + 1).cast("long")
            )
        )

    def rewrite_shards(self, shards: Sequence[Shard], df: DataFrame) -> None:
        """Overwrite the given shards with ``df``, which may be derived from them."""
        self.rewrite_partitions(self.schema.conform(self._placed(shards, df)))
        revision, amendment_counts = self._amendments()
        if compacted_shards := amendment_counts.keys() & {
            shard.name for shard in shards
        }:
            amendment_counts = {
                name: count
                for name, count in amendment_counts.items()
                if name not in compacted_shards
            }
            self._files.write_text(
                self._amendments_note, json.dumps([revision, amendment_counts])
            )

    def _apply(self, staging_path: str) -> None:
        # The staged data contains its archived dates in full, and both steps are replayed after an interruption.
        if self._archive.dates():
            self._archive.release(
                self.partitions_of(
                    read_table(self.spark, f"{staging_path}/rows", self.schema)
                )
            )
        super()._apply(staging_path)

    def reserve_ids(self, count: int) -> int:
        """Reserve ``count`` unused row ids and return the id preceding them. Only the first call scans the log."""
        max_id_path = f"{self.path}/_HIGHEST_ID"
        if self._files.exists(max_id_path):
            max_id = int(self._files.read_text(max_id_path))
        else:
            max_id = self.read().agg(F.max("id")).first()[0] or 0
        self._files.write_text(max_id_path, str(max_id + count))
        return max_id

    def _for_storage(self, df: DataFrame, is_whole: bool) -> DataFrame:
        df = self.schema.conform(self._split(self.schema.conform(df)))
        df = (
            repartition_for_write(df, self._levels)
            if is_whole
            else super()._for_storage(df, is_whole)
        )
        return _with_api_identity(df)

    def _split(self, df: DataFrame) -> DataFrame:
        """Split each oversized shard into half-full shards. The first reuses the original's number and overwrites it."""
        df = df.withColumns({"slot": F.expr(_SLOT), "shard": F.expr("nvl(shard, 0)")})
        width_expr = f"(max(slot) - min(slot)) div ceil(2 * count(*) / {self.rows_per_shard}) + 1"
        oversized_df = (
            df.groupBy(DATE_COL, "shard")
            .agg(
                F.expr("count(*) AS size"),
                F.expr("min(slot) AS lowest"),
                F.expr(f"{width_expr} AS width"),
            )
            .filter(F.col("size") > self.rows_per_shard)
        )
        shard_col = F.expr(
            "if(slot >= lowest + width, int(slot - (slot - lowest) % width), shard)"
        )
        return df.join(
            F.broadcast(oversized_df), [DATE_COL, "shard"], "left"
        ).withColumn("shard", shard_col)


def _with_api_identity(df: DataFrame) -> DataFrame:
    """Populate ``api_identity`` from the payload where it is null."""
    df = df.withColumn("unread", F.expr("nvl2(api_identity, NULL, raw_repo_payload)"))
    identity_expr = (
        "coalesce(api_identity, struct(payload.id, payload.full_name)) AS api_identity"
    )
    df = with_json_object(df, "unread", IDENTITY, "payload")
    return df.selectExpr(*STORED_LOG.columns, identity_expr, "revision", "shard")


def repartition_for_write(
    observations_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Repartition a full log for a write partitioned by ``partition_cols``, the first of which is the date.

    An observation mostly repeats the previous day's, so a shuffle by date alone would compress poorly. Each task
    instead gets a range of slots over a range of dates, keeping a name's rows adjacent in the shuffle. Rows are spread
    evenly across tasks, even when skewed toward one name. The name and date columns are scanned three times.
    """
    row_count = observations_df.count()
    if row_count <= ROWS_PER_TASK:
        return observations_df.hint("rebalance", *partition_cols)
    num_tasks = max(
        ceil(row_count / ROWS_PER_TASK),
        observations_df.sparkSession.sparkContext.defaultParallelism,
    )
    date_range_expr = f"nvl(unix_date({DATE_COL}), 0) div {_DAYS_PER_TASK}"
    df = observations_df.withColumn(
        "_cell", F.expr(f"({date_range_expr}) * {_SLOTS} + {_SLOT}")
    )
    # Small enough to broadcast: at most one row per date range and slot.
    sizes_df = df.groupBy("_cell").agg(F.expr("count(*) AS _size"))
    offsets_df = sizes_df.selectExpr(
        "*", "sum(_size) OVER (ORDER BY _cell) - _size AS _start"
    )
    task_id = F.expr(
        f"int((_start + pmod(xxhash64(id), _size)) * {num_tasks} div {row_count})"
    )
    df = df.join(F.broadcast(offsets_df), "_cell").select(
        *observations_df.columns, task_id.alias("_task")
    )
    return repartition_packed(df, num_tasks, "_task", ["repo_full_name", DATE_COL])


def read_log(
    spark: SparkSession, path: str, since: date = date.min, until: date = date.max
) -> DataFrame:
    """Read the observations from ``since`` to ``until``, inclusive. Only folders holding those dates are listed."""
    log = ObservationLog(spark, path)
    if not log.exists():
        raise FileNotFoundError(path)
    return OBSERVATIONS.conform(
        log.read([day for day in log.dates() if since <= day <= until])
    )

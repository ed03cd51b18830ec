"""Access to the output directory of a single transform or refresh."""

from __future__ import annotations

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changescope.functions.dates import FIRST_MONDAY
from changescope.sources.files import HadoopFiles
from changescope.sources.inputs import read_table
from changescope.sources.schemas import MARTS, TableSchema
from changescope.sources.scratch import store
from changescope.vocabulary import REPO_ID_COL

PUBLISHED_MARKER = "_PUBLISHED"
DIGESTED_MARKER = "_DIGESTED"
RETIRED_MARKER = "_RETIRED"
# Records the inputs of a refresh. It is written last, so its presence marks the build as complete.
RESUME_POINT = "_RESUME_POINT"

# Report tables, which are small and are retained after the build is retired.
FRESHNESS = "source_freshness"
CHECK_REPORT = "check_report"
CHECKED_ROWS = "checked_rows"
SCHEMA_REPORT = "schema_report"
RUN_REPORT = "run_report"
# Auxiliary tables stored alongside the marts.
VIOLATIONS = "check_violations"
EXCLUDED_OBSERVATIONS = "set_aside_observations"
COVERAGE = "week_coverage"
SPELLS = "spells"
SUMMARIES = "summaries"

_PERIODS = "periods"
_PERIOD_START_COL = "period_start"
_WHOLE_TABLES = {
    *(mart.name for mart in MARTS),
    VIOLATIONS,
    EXCLUDED_OBSERVATIONS,
    COVERAGE,
    SUMMARIES,
}


class Build:
    """The immutable output tables of one transform, visible to readers only after they are published.

    A refresh partitions its large tables by period (week or month). It writes only the changed partitions
    and records in a manifest which earlier build wrote each of the others.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._builds, _, self.number = path.rpartition("/")
        self._files = HadoopFiles(spark)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        return store(df, f"{self.path}/{name}", compression="zstd")

    def table(self, name: str) -> DataFrame:
        """Read a full mart or report, omitting the ``_``-prefixed columns that only the next refresh needs."""
        if self.is_by_period(name):
            df = self.read_periods(name, self.periods(name))
            return df.select(
                *(column for column in df.columns if not column.startswith("_"))
            )
        for mart in MARTS:
            if mart.name == name:
                return read_table(self.spark, f"{self.path}/{name}", mart)
        return self.spark.read.parquet(f"{self.path}/{name}")

    def register_views(self, prefix: str = "") -> None:
        """Register the five marts as temporary views, each named ``prefix`` plus the mart name."""
        for mart in MARTS:
            self.table(mart.name).createOrReplaceTempView(prefix + mart.name)

    def is_by_period(self, name: str) -> bool:
        return self.has(f"{_PERIODS}/{name}.json")

    def periods(self, name: str) -> dict[date, str]:
        """Map the start date of each non-empty partition of a table to the number of the build that wrote it."""
        build_by_period = self.read_note(f"{_PERIODS}/{name}.json")["writers"]
        return {
            date.fromisoformat(start): build_number
            for start, build_number in build_by_period.items()
        }

    def read_periods(self, name: str, period_starts: Collection[date]) -> DataFrame:
        schema = TableSchema(name, self.read_note(f"{_PERIODS}/{name}.json")["columns"])
        folders = [
            folder
            for start, folder in self._period_folders(name).items()
            if start in period_starts
        ]
        return (
            self.spark.read.schema(schema.ddl).parquet(*folders)
            if folders
            else schema.rows(self.spark)
        )

    def write_periods(
        self,
        name: str,
        df: DataFrame,
        period_start: Column | date,
        previous_build: Build | None = None,
        replaced_periods: Collection[date] = (),
    ) -> None:
        """Write a table partitioned by ``period_start``, in full or replacing only some periods of a previous build.

        Each file is sorted by repository so that repository filters can skip most of it. If ``period_start``
        is a date, all rows belong to one partition and are written without a shuffle.
        """
        folder = f"{self.path}/{_PERIODS}/{name}"
        if replaced_periods or previous_build is None:
            output_df = df.withColumn(
                _PERIOD_START_COL, F.coalesce(F.lit(period_start), F.lit(FIRST_MONDAY))
            )
            output_df = (
                output_df
                if isinstance(period_start, date)
                else output_df.hint("rebalance", _PERIOD_START_COL)
            )
            output_df = output_df.sortWithinPartitions(
                _PERIOD_START_COL, *{REPO_ID_COL} & {*df.columns}
            )
            output_df.write.partitionBy(_PERIOD_START_COL).parquet(
                folder, compression="zstd"
            )
        previous_periods = previous_build.periods(name) if previous_build else {}
        build_by_period = {
            str(start): build_number
            for start, build_number in previous_periods.items()
            if start not in replaced_periods
        }
        written_periods = filter(
            None,
            (
                entry.partition(f"{_PERIOD_START_COL}=")[2]
                for entry in self._files.names_in(folder)
            ),
        )
        build_by_period |= dict.fromkeys(written_periods, self.number)
        schema_ddl = ", ".join(map(" ".join, df.dtypes))
        self.write_note(
            f"{_PERIODS}/{name}.json",
            {"columns": schema_ddl, "writers": build_by_period},
        )

    def _period_folders(self, name: str) -> dict[date, str]:
        return {
            start: f"{self._builds}/{build_number}/{_PERIODS}/{name}/{_PERIOD_START_COL}={start}"
            for start, build_number in self.periods(name).items()
        }

    def folders_in_use(self) -> set[str]:
        """Return all partition directories this build references, including those written by earlier builds."""
        manifests = (
            name
            for name in self._files.names_in(f"{self.path}/{_PERIODS}")
            if name.endswith(".json")
        )
        return {
            folder
            for manifest in manifests
            for folder in self._period_folders(manifest.removesuffix(".json")).values()
        }

    def holds_any(self, folders: Collection[str]) -> bool:
        return any(folder.startswith(f"{self.path}/") for folder in folders)

    def surplus(self, referenced_paths: Collection[str]) -> list[str]:
        """List relative paths to delete once this build is retired: all tables but reports and referenced partitions."""
        names = self._files.names_in(self.path)
        if not self.holds_any(referenced_paths):
            return [name for name in names if name in _WHOLE_TABLES or name == _PERIODS]
        tables = [
            f"{_PERIODS}/{name}"
            for name in self._files.names_in(f"{self.path}/{_PERIODS}")
            if "." not in name
        ]
        partition_paths = [
            f"{table}/{name}"
            for table in tables
            for name in self._files.names_in(f"{self.path}/{table}")
        ]
        unreferenced_paths = [
            path
            for path in partition_paths
            if _PERIOD_START_COL in path
            and f"{self.path}/{path}" not in referenced_paths
        ]
        return [name for name in names if name in _WHOLE_TABLES] + unreferenced_paths

    def mark(self, marker: str) -> None:
        self._files.mark(f"{self.path}/{marker}")

    def has(self, marker: str) -> bool:
        return self._files.exists(f"{self.path}/{marker}")

    def write_note(self, name: str, metadata: dict) -> None:
        self._files.write_text(f"{self.path}/{name}", json.dumps(metadata))

    def read_note(self, name: str) -> dict:
        return json.loads(self._files.read_text(f"{self.path}/{name}"))

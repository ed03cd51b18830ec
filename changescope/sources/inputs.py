"""Readers for a run's input tables, each using its declared schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changescope.functions.dates import utc_date
from changescope.sources import schemas
from changescope.sources.schemas import TableSchema
from changescope.vocabulary import DATE_COL


def table_path(folder: str, schema: TableSchema) -> str:
    """Return the path of an input table under ``folder``."""
    return f"{folder}/{schema.name}.parquet"


def read_table(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read a Parquet file or folder without schema inference."""
    return spark.read.schema(schema.ddl).parquet(path)


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders."""
    reader = spark.readStream.schema(schema.ddl).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def last_observed_day(log_df: DataFrame) -> date | None:
    """Return the latest date in an observation log, or None if it is empty."""
    return log_df.agg(F.max(DATE_COL)).first()[0]


class Sources:
    """Lazily loaded input tables, looked up by name.

    A table is read from ``{folder}/{name}.parquet`` unless a keyword argument of that name overrides it with a path or
    a DataFrame. Tables are loaded on first access, so a job requires only the tables it uses.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame | str
    ):
        unknown_tables = set(tables) - {schema.name for schema in schemas.INPUTS}
        if unknown_tables:
            raise ValueError(
                f"unknown input tables: {', '.join(sorted(unknown_tables))}"
            )
        self.spark = spark
        self._folder = folder
        self._tables = tables
        self._opened: dict[str, DataFrame] = {}

    def table(self, schema: TableSchema) -> DataFrame:
        """Return the input table for ``schema``. Its files are listed once, on first access."""
        if schema.name not in self._tables and self._folder is None:
            raise ValueError(f"no location was given for the table {schema.name}")
        source = self._tables.get(schema.name, table_path(self._folder, schema))
        if isinstance(source, str) and schema.name not in self._opened:
            self._opened[schema.name] = read_table(self.spark, source, schema)
        return self._opened.get(schema.name, source)

    def reopened(self) -> Sources:
        """Return a copy that refreshes the file listings of path-based tables."""
        return Sources(self.spark, self._folder, **self._tables)

    def replace(self, **tables: DataFrame | str) -> Sources:
        """Return a copy with the given tables overridden."""
        sources = Sources(self.spark, self._folder, **(self._tables | tables))
        sources._opened = {
            name: df for name, df in self._opened.items() if name not in tables
        }
        return sources

    def as_of(self, day: date) -> Sources:
        """Return a copy limited to observations dated, and runs started, on or before ``day``."""
        return self.replace(
            repo_observations=self.observations.filter(F.col(DATE_COL) <= day),
            collection_runs=self.runs.filter(utc_date("started_at") <= day),
        )

    @property
    def observations(self) -> DataFrame:
        return self.table(schemas.OBSERVATIONS)

    @property
    def runs(self) -> DataFrame:
        return self.table(schemas.RUNS)

    @property
    def watchlist(self) -> DataFrame:
        return self.table(schemas.WATCHLIST)

    @property
    def landed(self) -> DataFrame:
        return self.table(schemas.LANDED_PAYLOADS)

    @property
    def outcomes(self) -> DataFrame:
        return self.table(schemas.FETCH_OUTCOMES)

    @property
    def rules(self) -> DataFrame:
        return self.table(schemas.RULES)

    @property
    def lookups(self) -> DataFrame:
        return self.table(schemas.STATE_LOOKUPS)

    @property
    def reviews(self) -> DataFrame:
        return self.table(schemas.RELEASE_REVIEWS)

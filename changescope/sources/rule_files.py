"""Read and write breaking-change rules as CSV, for manual editing and version control."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changescope.operators.rules import is_valid_pattern
from changescope.sources.schemas import RULES
from changescope.vocabulary import MARKER_KINDS

# Standard CSV: quotes are doubled, backslashes are literal, whitespace is preserved, and only an empty field is null.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_rules(rules_df: DataFrame, folder: str) -> None:
    """Write the rules as a single CSV file in a new folder."""
    rules_df.selectExpr(*RULES.columns).coalesce(1).sortWithinPartitions(
        "marker_id"
    ).write.options(**_CSV_OPTIONS).csv(folder)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read rules from a CSV file or folder, failing on any row that does not match the schema."""
    # Set nullValue to a sentinel that matches no real value; otherwise Spark also reads quoted empty strings as null.
    reader = spark.read.schema(RULES.ddl).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    return reader.csv(path)


def with_validation_error(rules_df: DataFrame) -> DataFrame:
    """Add a ``problem`` column: missing_value, unknown_kind, bad_pattern, or null for a valid rule."""
    validation_error = (
        F.when(
            F.expr(" OR ".join(f"{column} IS NULL" for column in RULES.columns)),
            "missing_value",
        )
        .when(~F.col("marker_kind").isin(*MARKER_KINDS), "unknown_kind")
        .when(~is_valid_pattern("pattern"), "bad_pattern")
    )
    return rules_df.withColumn("problem", validation_error)

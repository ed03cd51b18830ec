"""Helpers for asserting that a DataFrame exactly matches a DuckDB query result, ignoring row order."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(statement).to_arrow_table()


def _to_row_multiset(table: pa.Table) -> Counter:
    columns = (column.to_pylist() for column in table.columns)
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in zip(*columns)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sorted(extra, key=repr)[:2]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )


def assert_matches_sql(actual_df: DataFrame, statement: str, data_dir: str) -> None:
    assert_same_table(actual_df.toArrow(), run_sql(statement, data_dir))

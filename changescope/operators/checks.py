"""Declarative data quality checks that are evaluated together and can return their violating rows."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changescope.functions.dates import hours_between
from changescope.functions.json import json_object
from changescope.functions.text import sql_text
from changescope.operators.keyed import union_all
from changescope.operators.repeats import find_duplicate_candidates
from changescope.sources.schemas import TableSchema

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on one table. ``severity`` is the status reported if it has violations: fail or warn."""

    name: str
    table: str
    severity: str = field(default="fail", kw_only=True)

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return the rows or duplicate keys that violate the check."""

    def as_json(self) -> Column:
        """Return an expression that serializes a row of :meth:`violations` as a JSON object."""
        return json_object("*")


@dataclass(frozen=True)
class RowCheck(Check):
    """A row-level check. ``violated`` is a SQL predicate that is true for invalid rows."""

    violated: str

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.violated)


@dataclass(frozen=True)
class KeyCheck(Check):
    """A uniqueness check on the key formed by ``columns``.

    ``along`` optionally names a date or integer key column whose values are mostly close together. This greatly
    reduces the shuffle on large tables and never changes the result, whatever the column's values.
    """

    columns: tuple[str, ...]
    ignore_nulls: bool
    along: str | None = None

    def suspects(self, tables: Tables) -> DataFrame:
        """Return a superset of the rows that have a duplicate key."""
        df = tables[self.table]
        return (
            df
            if self.along is None
            else find_duplicate_candidates(df, self.columns, self.along)
        )

    def keys(self, tables: Tables) -> DataFrame:
        keys = self.suspects(tables).select(*self.columns)
        return keys.dropna() if self.ignore_nulls else keys

    def violations(self, tables: Tables) -> DataFrame:
        return _find_duplicate_keys(self.keys(tables))


@dataclass(frozen=True)
class QueryCheck(Check):
    """A check that spans multiple rows or tables. ``find`` returns its violations."""

    find: Callable[[Tables], DataFrame]

    def violations(self, tables: Tables) -> DataFrame:
        return self.find(tables)


@dataclass(frozen=True)
class RecordedCheck(Check):
    """A check that reads precomputed violations from a :meth:`CheckRun.violation_log`."""

    log: DataFrame

    def violations(self, tables: Tables) -> DataFrame:
        return self.log.filter(F.col("check_name") == self.name)

    def as_json(self) -> Column:
        return F.col("violation")


def not_null(name: str, table: str, *columns: str, severity: str = "fail") -> Check:
    """Build a check that flags rows with a null in any of ``columns``."""
    return RowCheck(
        name,
        table,
        " OR ".join(f"`{column}` IS NULL" for column in columns),
        severity=severity,
    )


def accepted_values(name: str, table: str, column: str, values: Iterable[str]) -> Check:
    """Build a check that flags rows where ``column`` is not in ``values``. Nulls pass."""
    return RowCheck(
        name, table, f"`{column}` NOT IN ({', '.join(map(sql_text, values))})"
    )


def row_invariant(name: str, table: str, predicate: str) -> Check:
    """Build a check that flags rows where a SQL predicate is false. Rows where it is null pass."""
    return RowCheck(name, table, f"NOT ({predicate})")


def unique_combination(
    name: str, table: str, *columns: str, along: str | None = None
) -> Check:
    """Build a uniqueness check on ``columns`` that treats null as a regular value."""
    return KeyCheck(name, table, columns, ignore_nulls=False, along=along)


def unique(name: str, table: str, *columns: str, along: str | None = None) -> Check:
    """Build a uniqueness check on ``columns`` that ignores keys containing a null."""
    return KeyCheck(name, table, columns, ignore_nulls=True, along=along)


def foreign_key(name: str, table: str, parent: str, key: str) -> Check:
    """Build a check that flags rows whose non-null key is missing from the parent table."""

    def find_orphans(tables: Tables) -> DataFrame:
        return tables[table].dropna(subset=key).join(tables[parent], key, "left_anti")

    return QueryCheck(name, table, find_orphans)


def _find_duplicate_keys(keys: DataFrame) -> DataFrame:
    return (
        keys.groupBy(*keys.columns)
        .agg(F.expr("count(*) AS occurrences"))
        .filter("occurrences > 1")
    )


@dataclass(frozen=True)
class CheckRun:
    """A set of checks and the tables they run against."""

    checks: Sequence[Check]
    tables: Tables

    def report(self) -> DataFrame:
        """Return one row per check with ``table_name``, ``check_name``, ``violations`` and ``status``.

        Every check is evaluated even if others fail. The row checks on a table share one scan, and all key checks
        share one shuffle.
        """
        violation_dfs = []
        key_dfs = []
        exprs_by_table = defaultdict(list)
        for index, check in enumerate(self.checks):
            if isinstance(check, RowCheck):
                exprs_by_table[check.table].append(
                    f"if({check.violated}, {index}, NULL)"
                )
            elif isinstance(check, KeyCheck):
                key_dfs.append(_rename_keys_by_type(check.keys(self.tables), index))
            else:
                violation_dfs.append(
                    check.violations(self.tables).selectExpr(f"{index} AS broken")
                )
        for table, exprs in exprs_by_table.items():
            violation_dfs.append(
                self.tables[table].selectExpr(
                    f"explode(array({', '.join(exprs)})) AS broken"
                )
            )
        if key_dfs:
            violation_dfs.append(
                _find_duplicate_keys(union_all(key_dfs)).select("broken")
            )
        stack_args = ", ".join(
            f"{sql_text(check.table)}, {sql_text(check.name)}, {sql_text(check.severity)}, count_if(broken = {index})"
            for index, check in enumerate(self.checks)
        )
        return (
            union_all(violation_dfs)
            .filter("broken IS NOT NULL")
            .selectExpr(
                f"stack({len(self.checks)}, {stack_args}) AS (table_name, check_name, severity, violations)"
            )
            .selectExpr(
                "table_name",
                "check_name",
                "violations",
                "if(violations = 0, 'pass', severity) AS status",
            )
        )

    def violations(self, check_name: str) -> DataFrame:
        """Return the rows or duplicate keys that violate the named check."""
        return {check.name: check for check in self.checks}[check_name].violations(
            self.tables
        )

    def violation_log(self, *extra_cols: str) -> DataFrame:
        """Return all violations with ``table_name``, ``check_name``, the ``violation`` as JSON and ``extra_cols``."""
        return union_all(
            check.violations(self.tables).select(
                F.lit(check.table).alias("table_name"),
                F.lit(check.name).alias("check_name"),
                check.as_json().alias("violation"),
                *extra_cols,
            )
            for check in self.checks
        )


def _rename_keys_by_type(keys: DataFrame, check_index: int) -> DataFrame:
    """Rename key columns by data type, so that keys from different checks can be unioned into a few shared columns."""
    alias_exprs, type_counts = [], Counter()
    for column, data_type in keys.dtypes:
        type_counts[data_type] += 1
        alias_exprs.append(f"`{column}` AS `{data_type} {type_counts[data_type]}`")
    return keys.selectExpr(f"{check_index} AS broken", *alias_exprs)


def schema_report(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Validate a DataFrame against its declared schema, returning one row per expected or actual column.

    A column fails if its type differs, if it is required and has nulls, or if it is missing or unexpected. A missing
    column has a null ``data_type``; an unexpected one has a null ``is_required``.
    """
    actual_types = dict(df.dtypes)
    expected_types = schema.types
    stack_rows = []
    for column in expected_types | actual_types:
        data_type = (
            sql_text(actual_types[column])
            if column in actual_types
            else "CAST(NULL AS STRING)"
        )
        is_required = (
            column in schema.required
            if column in expected_types
            else "CAST(NULL AS BOOLEAN)"
        )
        null_count = (
            f"count_if(`{column}` IS NULL)" if column in actual_types else "count(*)"
        )
        type_matches = actual_types.get(column) == expected_types.get(column)
        stack_rows.append(
            f"{sql_text(column)}, {data_type}, {is_required}, {null_count}, {type_matches}"
        )
    return df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, data_type, is_required, null_count, fits)"
    ).selectExpr(
        f"{sql_text(schema.name)} AS table_name",
        "* EXCEPT (fits)",
        "if(fits AND NOT (is_required AND null_count > 0), 'pass', 'fail') AS status",
    )


def check_freshness(
    df: DataFrame,
    timestamp_col: str,
    check_times: Sequence[datetime],
    warn_after_hours: float,
    error_after_hours: float,
) -> DataFrame:
    """Report the latest row's age and freshness status at each check time. An empty table has status ``error``."""
    age = hours_between("newest_at", "checked_at")
    status = (
        F.when(age <= warn_after_hours, "pass")
        .when(age <= error_after_hours, "warn")
        .otherwise("error")
    )
    return (
        df.agg(F.max(timestamp_col).alias("newest_at"))
        .select(
            F.explode(F.lit(list(check_times)).cast("array<timestamp>")).alias(
                "checked_at"
            ),
            "newest_at",
        )
        .withColumns({"age_hours": age, "status": status})
    )

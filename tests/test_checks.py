import json

import pytest
from pyspark.sql import functions as F

from changescope.operators import checks
from changescope.plans import quality
from changescope.queries import quality as quality_queries
from changescope.sources.schemas import TableSchema
from changescope.sources.scratch import materialize
from tests.builders import at, model, run, make_observation, table, values

ALL_CHECKS = (
    *quality.SOURCE_CHECKS,
    *quality.MODEL_CHECKS,
    *quality.mart_checks(),
    *quality.STRUCTURE_CHECKS,
)

# Column overrides (SQL expressions) used to build an invalid copy of each table's rows.
INVALID_VALUES = {
    "staged": {"category": "'Orchestration'", "priority": "'high '"},
    "rule_table": {"marker_kind": "'title'"},
    "history": {"valid_to": "valid_from - 1"},
    "metadata_changes": {"before_value": "after_value"},
    "releases": {"before_value": "after_value", "change_type": "'breaking_release'"},
    "signals": {"is_star_spike": "true", "stars_per_day_recent": "1.0"},
    "explained_gaps": {"gap_reason": "'weather'"},
    "dim_repos": {"category": "'agents'", "days_tracked": "-1"},
    "fct_change_events": {
        "github_repo_id": "if(change_type = 'major_release', 99, github_repo_id)",
        "detected_at": "detected_at - 50",
        "evidence": "'{}'",
        "materiality_score": "5",
        **dict.fromkeys(
            ["change_type", "source_model", "base_materiality", "materiality"],
            "'other'",
        ),
    },
    "agg_weekly_digest": {
        "materiality_score": "1",
        "materiality": "'other'",
        "change_type": "'archived'",
    },
    "agg_category_pulse": {"breaking_releases": "releases + 1"},
    "agg_repo_timeline": {"material_events": "change_events + 1"},
}


@pytest.fixture(scope="module")
def sound_tables(spark):
    observations = [
        make_observation(1, 1, latest_release_tag="v1.0.0"),
        make_observation(1, 3, latest_release_tag="v2.0.0", license_spdx="MIT"),
    ]
    warehouse = model(spark, observations, [run(1)])
    return {
        name: materialize(warehouse[name], name)
        for name in {check.table for check in ALL_CHECKS}
    }


def test_valid_tables_pass_every_check(sound_tables):
    report_df = checks.CheckRun(ALL_CHECKS, sound_tables).report()
    assert values(report_df.drop("table_name")) == sorted(
        (check.name, 0, "pass") for check in ALL_CHECKS
    )


def test_every_check_detects_injected_violations(sound_tables):
    def inject_violations(name, df):
        invalid_df = df.withColumns(
            {
                column: F.expr(value)
                for column, value in INVALID_VALUES.get(name, {}).items()
            }
        )
        all_null_df = df.selectExpr(
            *(f"CAST(NULL AS {data_type})" for _, data_type in df.dtypes)
        )
        return materialize(df.union(df).union(invalid_df).union(all_null_df), name)

    report_df = checks.CheckRun(
        ALL_CHECKS,
        {name: inject_violations(name, df) for name, df in sound_tables.items()},
    ).report()
    assert dict(values(report_df, "check_name", "status")) == {
        check.name: check.severity for check in ALL_CHECKS
    }


def test_null_handling_and_violation_counts(spark):
    df = table(
        spark,
        "a int, b string",
        [(1, "it's"), (1, "x"), (1, "x"), (None, None), (None, None), (2, "y")],
    )
    check_definitions = [
        checks.unique("unique", "t", "a"),
        checks.unique_combination("grain", "t", "a", "b"),
        checks.not_null("required", "t", "a", "b", severity="warn"),
        checks.accepted_values("accepted", "t", "b", ["it's", "x"]),
        checks.row_invariant("small", "t", "a < 5"),
        checks.foreign_key("parent", "t", "p", "a"),
    ]
    check_run = checks.CheckRun(
        check_definitions, {"t": df, "p": table(spark, "a int", [(1,)])}
    )
    assert values(check_run.report(), "check_name", "violations", "status") == [
        ("accepted", 1, "fail"),
        ("grain", 2, "fail"),
        ("parent", 1, "fail"),
        ("required", 2, "warn"),
        ("small", 0, "pass"),
        ("unique", 1, "fail"),
    ]
    assert values(check_run.violations("unique")) == [(1, 3)]
    violations_df = check_run.violation_log().filter("check_name = 'accepted'")
    assert [json.loads(row) for row in values(violations_df, "violation")] == [
        {"a": 2, "b": "y"}
    ]


def test_violation_log_row_counts_match_report(spark, data_dir):
    log_counts_df = (
        quality_queries.source_check_violations(spark, data_dir)
        .groupBy("check_name")
        .count()
    )
    failing_df = quality_queries.source_checks(spark, data_dir).filter("violations > 0")
    assert values(log_counts_df) == values(failing_df, "check_name", "violations") != []


def test_sample_tables_fail_only_structure_checks_affected_by_dirty_data(
    spark, data_dir
):
    status = dict(
        values(
            quality_queries.structure_checks(spark, data_dir), "check_name", "status"
        )
    )
    assert set(status) == {check.name for check in quality.STRUCTURE_CHECKS}
    assert {name for name in status if status[name] != "pass"} <= {
        "dim_repos_required",
        "agg_category_pulse_required",
    }


def test_schema_report_flags_mismatched_missing_and_unexpected_columns(spark):
    schema = TableSchema(
        "t",
        "id bigint NOT NULL, name string NOT NULL, rate decimal(18,1), note string, gone int",
    )
    df = table(
        spark,
        "id bigint, name string, rate double, note string, extra int",
        [(1, "", 1.0), (None, "", 2.0)],
    )
    assert values(checks.schema_report(df, schema).drop("table_name")) == [
        ("extra", "int", None, 2, "fail"),
        ("gone", None, False, 2, "fail"),
        ("id", "bigint", True, 1, "fail"),
        ("name", "string", True, 0, "pass"),
        ("note", "string", False, 2, "pass"),
        ("rate", "double", False, 0, "fail"),
    ]


def test_freshness_thresholds_are_inclusive_and_empty_table_is_an_error(spark):
    df = table(spark, "loaded_at timestamp", [(at(0, 0),), (at(1, 0),)])
    check_times = [at(1, hours) for hours in (-1, 36, 37, 72, 73)]
    assert values(
        checks.check_freshness(df, "loaded_at", check_times, 36, 72),
        "age_hours",
        "status",
    ) == [
        (-1, "pass"),
        (36, "pass"),
        (37, "warn"),
        (72, "warn"),
        (73, "error"),
    ]
    assert values(
        checks.check_freshness(df.limit(0), "loaded_at", check_times[:1], 36, 72),
        "status",
    ) == ["error"]


def test_unique_combination_along_date_finds_same_duplicates_with_less_shuffle(
    spark, shuffled_bytes
):
    ids_df = spark.range(64_000, numPartitions=1)
    days_df = ids_df.selectExpr(
        "xxhash64(id % 500) AS key", "date_from_unix_date(int(id / 500)) AS day"
    )
    days_df = days_df.union(
        spark.sql(
            "SELECT 1L, date(NULL) UNION ALL SELECT bigint(NULL), DATE '1969-12-31'"
        )
    )
    duplicates_df = days_df.filter(
        "day IS NULL OR key IS NULL OR key = xxhash64(7L) AND day = '1970-02-02'"
    )
    tables = {"days": materialize(days_df.union(duplicates_df), "days")}
    results = []

    def measure_shuffle_bytes(along):
        check = checks.unique_combination("grain", "days", "key", "day", along=along)
        return shuffled_bytes(
            lambda: results.append(values(check.violations(tables), "key", "day"))
        )

    assert measure_shuffle_bytes("day") < measure_shuffle_bytes(None) / 10
    assert results == [values(duplicates_df)] * 2 and len(results[0]) == 3

from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from changescope import Settings
from changescope.functions import dates, json, materiality, numbers, text
from changescope.operators.payloads import build_string_struct_type, with_json_object
from changescope.plans.releases import with_version
from tests.builders import table, values


def apply_column_function(spark, data_type, function, inputs):
    df = table(spark, f"position int, value {data_type}", enumerate(inputs))
    return [
        result
        for _, result in values(
            df.select("position", function("value").alias("result"))
        )
    ]


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_utc_date_and_hour_ignore_session_timezone(spark):
    timestamps = [
        utc_datetime(2026, 3, 8, 23, 59, 59, 999999),
        utc_datetime(2026, 3, 9),
        utc_datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    assert apply_column_function(spark, "timestamp", dates.utc_date, timestamps) == [
        ts.date() for ts in timestamps
    ]
    assert apply_column_function(spark, "timestamp", dates.utc_hour, timestamps) == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]


def test_weeks_follow_iso_year(spark):
    days = [date(2027, 1, 1), date(2025, 12, 29), date(2026, 1, 4)]
    assert apply_column_function(spark, "date", dates.week_label, days) == [
        "2026-W53",
        "2026-W01",
        "2026-W01",
    ]
    assert apply_column_function(spark, "date", dates.week_start, days) == [
        date(2026, 12, 28),
        *[date(2025, 12, 29)] * 2,
    ]


def test_as_integer_returns_null_on_overflow_or_invalid_input(spark):
    inputs = ["12", "-3", "2147483648", "1.0", "1e3", "many", "", None]
    assert (
        apply_column_function(
            spark, "string", lambda value: json.as_integer(value, "int"), inputs
        )
        == [12, -3] + [None] * 6
    )


def test_as_flag_accepts_only_true_and_false(spark):
    assert (
        apply_column_function(
            spark, "string", json.as_flag, ["true", "false", "1", "yes", None]
        )
        == [True, False] + [None] * 3
    )


def test_as_timestamp_honours_offsets_and_defaults_to_utc(spark):
    expected = {
        "2026-01-05T10:00:00Z": utc_datetime(2026, 1, 5, 10),
        "2026-01-05T10:00:00+09:00": utc_datetime(2026, 1, 5, 1),
        "2026-01-05T10:00:00-0530": utc_datetime(2026, 1, 5, 15, 30),
        "2026-01-05T10:00:00.25Z": utc_datetime(2026, 1, 5, 10, 0, 0, 250000),
        "2026-01-05T10:00Z": utc_datetime(2026, 1, 5, 10),
        "2026-01-05 10:00:00": utc_datetime(2026, 1, 5, 10),
        "2026-01-05": utc_datetime(2026, 1, 5),
        "2026-02-30T10:00:00Z": None,
        "2026": None,
        "yesterday": None,
        "": None,
    }
    assert apply_column_function(spark, "string", json.as_timestamp, expected) == list(
        expected.values()
    )


def test_with_json_object_parses_only_a_single_complete_object(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1},{"id": 2}',
        '{"id": 1}]}',
        '[{"id": 1}]',
        "{'id': 1}",
        "",
        "7",
    ]
    malformed += ['{"id": 1, "n": NaN}', '{"id": 1,}', '{"id": 1, "s": "a\nb"}']
    valid = {
        ' {"owner": {"id": 9}, "id": 1}\n': "1",
        '{"id": "2"}': "2",
        "{}": None,
        "null": None,
        None: None,
    }
    df = table(spark, "position int, text string", enumerate([*malformed, *valid]))
    parsed_df = with_json_object(df, "text", build_string_struct_type(["id"]), "doc")
    actual = values(parsed_df.selectExpr("position", "doc.id", "doc_is_readable"))
    assert [row[1:] for row in actual] == [(None, False)] * len(malformed) + [
        (id_, True) for id_ in valid.values()
    ]


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_order(spark):
    df = table(
        spark,
        "a string, b string",
        [("x", None), (None, "x"), ("", "x"), ("x", ""), ("null", None), (None, None)],
    )
    hashes = values(df.union(df).select(json.fingerprint("a", "b").alias("hash")))
    assert len(set(hashes)) == 6 and {len(value) for value in hashes} == {64}


def test_merge_objects_preserves_decimal_formatting(spark):
    merged = apply_column_function(
        spark,
        "string",
        lambda column: json.merge_objects(column, F.lit('{"b":null}')),
        ['{"a":1.500}'],
    )
    assert merged == ['{"a":1.500,"b":null}']


def test_ratios_round_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in (-4294967295, -17, -1, 0, 1, 3, 1001)
        for denominator in (1, 7, 16, 80, 2000)
    ]
    df = table(spark, "top bigint, bottom int", [*pairs, (5, 0), (None, 3)])
    actual = {
        row[:2]: row[2]
        for row in values(
            df.withColumn("ratio", numbers.rounded_ratio("top", "bottom", 3))
        )
    }
    expected = {
        pair: (Decimal(pair[0]) / pair[1]).quantize(Decimal("0.001"), ROUND_HALF_UP)
        for pair in pairs
    }
    assert actual == expected | {(5, 0): None, (None, 3): None}


def test_without_trailing_zeros_keeps_at_least_one_decimal_place(spark):
    decimals = map(Decimal, ["2.100", "15.000", "100.000", "0.011", "10.050"])
    formatted = apply_column_function(
        spark, "decimal(18,3)", numbers.without_trailing_zeros, decimals
    )
    assert formatted == ["2.1", "15.0", "100.0", "0.011", "10.05"]


def test_repo_name_and_topic_helpers(spark):
    names = ["a/b", "a", "a/b/c", "/b", ""]
    assert apply_column_function(spark, "string", text.owner_of, names) == [
        "a",
        "a",
        "a",
        "",
        "",
    ]
    assert apply_column_function(spark, "string", text.name_of, names) == [
        "b",
        "",
        "b",
        "b",
        "",
    ]
    assert apply_column_function(spark, "string", text.ascii_lower, ["ÉcoLe/Kİt"]) == [
        "École/kİt"
    ]
    arrays = [["b", None, "é", "B", "b"], [], None]
    assert apply_column_function(
        spark, "array<string>", text.sorted_list_text, arrays
    ) == ["B,b,b,é", "", ""]
    assert apply_column_function(
        spark, "array<string>", text.distinct_items, arrays
    ) == [["b", "é", "B"], [], []]


def test_sql_literals_round_trip_special_characters(spark):
    for original in (
        "it's",
        "back\\slash\\n",
        "100\\%_",
        "line\nbreak",
        "${env:HOME}",
        "🎁",
    ):
        assert spark.range(1).selectExpr(text.sql_text(original)).first()[0] == original


def test_materiality_level_and_score_mapping(spark):
    assert apply_column_function(
        spark, "string", materiality.score_of, ["low", "critical", "unheard of", None]
    ) == [1, 4, 1, 1]
    assert apply_column_function(spark, "int", materiality.level_of, [1, 2, 3, 4]) == [
        "low",
        "medium",
        "high",
        "critical",
    ]


def test_with_version_parses_release_tags(spark):
    expected = {
        "v1.12.4": ([1, 12, 4], "", None, False),
        "rust-v0.153.4": ([0, 153, 4], "rust-", None, False),
        "@scope/kit7@4.0.7": ([4, 0, 7], "@scope/kit7@", None, False),
        "sdk==0.4.4": ([0, 4, 4], "sdk==", None, False),
        "V2.0.0-editor": ([2, 0, 0], "", None, False),
        "v3.0.0-rc.1+b5": ([3, 0, 0], "", "rc.1", False),
        "v3.0.0-RC1": ([3, 0, 0], "", None, False),
        "v1.2.3.4": ([1, 2, 3], "", None, False),
        "1.2.3.4.5.6": ([2, 3, 4], "1.", None, False),
        "rt3.11.2-v2.0.1": ([2, 0, 1], "rt3.11.2-", None, False),
        "vv01.002.3": ([1, 2, 3], "v", None, False),
        "2026.8.31": (None, "", None, True),
        "12026.8.31": ([12026, 8, 31], "", None, False),
        "2026-07-28": (None, "2026-07-28", None, True),
        "app-v1.2.2147483648": (None, "app-", None, False),
        "release-4v": (None, "release-4v", None, False),
        "١.٢.٣": (None, "١.٢.٣", None, False),
        "": (None, "", None, False),
    }
    parsed_df = with_version(
        table(spark, "tag string", [(tag,) for tag in expected]), "tag"
    )
    actual = values(
        parsed_df, "tag", "version", "tag_prefix", "prerelease_label", "is_calver_tag"
    )
    assert {row[0]: row[1:] for row in actual} == expected


@pytest.mark.parametrize(
    "setting",
    [
        {"recent_days": 0},
        {"baseline_days": 3},
        {"min_score": 5},
        {"warn_after_hours": 99},
    ],
)
def test_settings_reject_invalid_values(setting):
    with pytest.raises(ValueError):
        Settings(**setting)

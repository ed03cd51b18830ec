import pytest

from changescope.cli import main
from changescope.sources import schemas
from changescope.sources.inputs import table_path
from tests.builders import make_landed_payload, outcome, run, make_observation, sources

INPUT_SCHEMAS = (
    schemas.OBSERVATIONS,
    schemas.RUNS,
    schemas.WATCHLIST,
    schemas.LANDED_PAYLOADS,
    schemas.FETCH_OUTCOMES,
    schemas.RULES,
)


@pytest.fixture
def places(spark, tmp_path):
    def write_inputs(**tables):
        inputs = sources(
            spark,
            [make_observation(1, 1, latest_release_tag="v1.0.0")],
            [run(1)],
            **tables
        )
        for schema in INPUT_SCHEMAS:
            inputs.table(schema).write.parquet(
                table_path(str(tmp_path / "data"), schema)
            )
        return ["--data", str(tmp_path / "data")], [
            "--warehouse",
            str(tmp_path / "warehouse"),
        ]

    return write_inputs


def test_end_to_end_from_landed_payloads_to_digest(places, tmp_path, capsys):
    release = '{"tag_name": "v1.0.1", "body": "Tidy up"}'
    data_args, warehouse_args = places(
        landed=[make_landed_payload(1, 1, 2, release_json=release)],
        outcomes=[outcome(2, "org/repo1", "ok", on=2)],
    )
    assert main(["export-rules", *data_args, "--out", str(tmp_path / "rules")]) == 0
    assert main(["load-rules", "--csv", str(tmp_path / "rules"), *data_args]) == 0
    assert main(["copy-logs", *data_args, *warehouse_args]) == 0
    assert main(["collect", *data_args, *warehouse_args]) == 0
    assert (
        main(
            [
                "transform",
                *data_args,
                *warehouse_args,
                "--gated",
                "--now",
                "2026-02-01T12:00",
            ]
        )
        == 1
    )
    assert main(["digest", *warehouse_args]) == 1
    assert (
        main(
            [
                "--min-score",
                "1",
                "transform",
                *data_args,
                *warehouse_args,
                "--gated",
                "--now",
                "2026-01-06T12:00",
            ]
        )
        == 0
    )
    capsys.readouterr()
    assert main(["digest", *warehouse_args, "--dry-run", "--today", "2026-01-12"]) == 0
    assert (
        "## Low\n\n**org/repo1** — patch release `v1.0.0` → `v1.0.1`"
        in capsys.readouterr().out
    )
    assert not (tmp_path / "warehouse" / "digests").exists()
    assert (
        main(["sql", *warehouse_args, "SELECT change_type FROM fct_change_events"]) == 0
    )
    assert "patch_release" in capsys.readouterr().out


@pytest.mark.parametrize(
    "tables, message",
    [
        (
            {"landed": [make_landed_payload(1, 1, 2, repo_json=None)]},
            "no usable payload",
        ),
        ({"watched": []}, "names a repository"),
    ],
)
def test_collect_fails_without_valid_payloads_or_watchlist(
    places, capsys, tables, message
):
    data_args, warehouse_args = places(**tables)
    assert main(["collect", *data_args, *warehouse_args]) == 1
    assert message in capsys.readouterr().err


def test_ad_hoc_jobs_and_audit_stream_write_output_tables(spark, places, tmp_path):
    data_args, warehouse_args = places(
        landed=[make_landed_payload(1, 1, 2)],
        outcomes=[outcome(1, "org/repo1", "ok", on=2)],
    )
    for command in (
        ["copy-logs", *data_args, *warehouse_args],
        ["verify", *data_args],
        ["resume", *data_args, *warehouse_args, "--out", str(tmp_path / "restart")],
        ["store-history", *warehouse_args],
        ["backfill", *warehouse_args, "--out", str(tmp_path / "widened")],
        ["propose", *data_args, *warehouse_args],
        ["stream", "audit", *data_args, *warehouse_args],
    ):
        assert main(command) == 0
    expected = {
        "restart": 2,
        "widened": 1,
        "warehouse/state_history": 1,
        "warehouse/streams/audit/table": 1,
    }
    assert {
        folder: spark.read.parquet(str(tmp_path / folder)).count()
        for folder in expected
    } == expected


def test_refresh_then_paginated_digest_and_trial_comparison(places, tmp_path, capsys):
    data_args, warehouse_args = places(
        landed=[
            make_landed_payload(1, 1, 1),
            make_landed_payload(2, 1, 2, {"archived": True, "description": "Done"}),
        ]
    )
    assert main(["refresh", *data_args, *warehouse_args]) == 0
    assert "repo_observations_fresh" not in capsys.readouterr().out
    assert (
        main(
            [
                "refresh",
                *data_args,
                *warehouse_args,
                "--audit",
                "--now",
                "2026-02-01T12:00",
            ]
        )
        == 0
    )
    assert "repo_observations_fresh" in capsys.readouterr().out
    assert (
        main(
            ["digest", *warehouse_args, "--page-bytes", "200", "--today", "2026-01-12"]
        )
        == 0
    )
    assert (tmp_path / "warehouse" / "digest_pages" / "2026-W02-p0002.md").exists()
    capsys.readouterr()
    assert (
        main(
            [
                "--min-score",
                "1",
                "trial",
                *data_args,
                *warehouse_args,
                "--out",
                str(tmp_path / "trial"),
            ]
        )
        == 0
    )
    assert "description_changed|enters" in capsys.readouterr().out


def test_runs_query_by_name(places, capsys):
    data_args, _ = places()
    assert main(["query", "version_catalog", *data_args]) == 0
    assert "v1.0.0" in capsys.readouterr().out


def test_query_applies_threshold_options(spark, data_dir, tmp_path):
    assert (
        main(
            [
                "--min-score",
                "4",
                "query",
                "weekly_digest",
                "--data",
                data_dir,
                "--out",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert {
        row.materiality_score
        for row in spark.read.parquet(str(tmp_path / "out")).collect()
    } == {4}

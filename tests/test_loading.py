"""Test rewrites during loads, duplicate payload handling and quarantine recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from changescope import Warehouse
from changescope.plans import ingest
from changescope.plans.watchlist import normalize_watchlist
from changescope.sources.schemas import LANDED_PAYLOADS, WATCHLIST
from changescope.sources.scratch import materialize
from tests.builders import day, log, make_observation, table, values

ALL_REPO_CATEGORIES = dict.fromkeys(range(400), "orchestration")


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.log.rows_per_shard = 40
    return warehouse


def watchlist(spark, categories):
    return table(
        spark,
        WATCHLIST.ddl,
        [
            (repo_id, f"org/repo{repo_id}", category)
            for repo_id, category in categories.items()
        ],
    )


def count_rows_per_file(warehouse):
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(warehouse.log.path).glob("observed*/*/*.parquet")
    }


def raise_interrupted_error(*_):
    raise InterruptedError


def test_with_sequential_ids_does_not_shuffle_payloads(spark, as_if_large, capsys):
    batch_df = materialize(
        spark.range(0, 50, 1, 4).selectExpr("id AS landing_id", "'wide' AS payload"),
        "batch",
    )
    numbered_df = ingest.with_sequential_ids(batch_df, above=100)
    numbered_df.explain("formatted")
    exchanges = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "Exchange\nInput" in node
    ]
    assert exchanges and not any("payload" in node for node in exchanges)
    assert values(numbered_df, "id") == list(range(101, 151))

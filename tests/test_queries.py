"""Verify that each query with a SQL equivalent returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest
from pyspark.sql import functions as F

from changescope import Sources, queries
from changescope.plans.ingest import get_max_id
from tests.builders import values
from tests.sql_comparison import assert_matches_sql
from tests.unruly_tables import write_edge_case_tables

QUERIES = queries.catalog()
QUERIES_WITH_SQL = sorted(
    name for name in QUERIES if (files(queries) / "sql" / f"{name}.sql").is_file()
)
# These only sort, count or persist the output of other queries, which are already tested on the edge-case tables.
DERIVED_QUERIES = """
    archived_major_conflicts change_feed change_mix daily_run dashboard_headline digest_entries digest_evidence_lines
    digest_index digest_threshold_sweep latest_pulse mart_checks mart_schema_contract model_checks pulse_series
    timeline_feed warehouse_build
""".split()
CASES = [(name, "given") for name in QUERIES_WITH_SQL] + [
    (name, "unruly") for name in QUERIES_WITH_SQL if name not in DERIVED_QUERIES
]


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    return {
        "given": data_dir,
        "unruly": write_edge_case_tables(spark, tmp_path_factory.mktemp("unruly")),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Run the selected comparisons concurrently, since a single query on small data uses only one core."""

    def compare(name, tables):
        assert_matches_sql(
            QUERIES[name](spark, folders[tables]),
            queries.equivalent_sql(name),
            folders[tables],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "unruly"])
def test_collect_observations_matches_sql_and_assigns_unused_ids(
    spark, folders, tables
):
    collected_df = QUERIES["collect_observations"](spark, folders[tables])
    masked_ids_df = collected_df.withColumn(
        "id", F.expr("if(action = 'inserted', NULL, id)")
    )
    assert_matches_sql(
        masked_ids_df,
        queries.equivalent_sql("collected_log_without_new_ids"),
        folders[tables],
    )
    new_ids = values(collected_df.filter("action = 'inserted'"), "id")
    assert len(set(new_ids)) == len(new_ids) and new_ids[0] > get_max_id(
        Sources(spark, folders[tables]).observations
    )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from changescope.sources import scratch
from changescope.sources.files import HadoopFiles
from changescope.sources.schemas import RULES, TableSchema
from changescope.sources.tables import KeyedTable, PartitionedTable
from tests.builders import at, day, run, make_observation, sources, table, values

PAIRS_SCHEMA = TableSchema("pairs", "key int NOT NULL, value string")


def list_parquet_files(folder):
    return {str(file) for file in Path(folder).rglob("*.parquet")}


def test_interrupted_partition_rewrite_is_recovered_on_next_run(
    spark, tmp_path, monkeypatch
):
    partitioned_table = PartitionedTable(
        spark, str(tmp_path / "pairs"), PAIRS_SCHEMA, "key"
    )
    partitioned_table.overwrite(
        table(spark, PAIRS_SCHEMA.ddl, [(1, "a"), (2, "b"), (3, "c")])
    )
    untouched_files = list_parquet_files(tmp_path / "pairs" / "key=3")

    def truncate_partition_and_fail(_):
        table(spark, "value string", []).write.mode("overwrite").parquet(
            f"{partitioned_table.path}/key=1"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(partitioned_table, "_apply", truncate_partition_and_fail)
        partitioned_table.rewrite_partitions(
            partitioned_table.read([1, 2]).selectExpr("key", "upper(value) AS value")
        )
    assert values(partitioned_table.read()) == [(2, "b"), (3, "c")]
    partitioned_table.prepare()
    assert values(partitioned_table.read()) == [(1, "A"), (2, "B"), (3, "c")]
    partitioned_table.rewrite_partitions(table(spark, PAIRS_SCHEMA.ddl, [(1, "newer")]))
    partitioned_table.prepare()
    assert values(partitioned_table.read([1])) == [(1, "newer")]
    assert list_parquet_files(tmp_path / "pairs" / "key=3") == untouched_files


def test_overwrite_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        PartitionedTable(spark, str(tmp_path), PAIRS_SCHEMA, "key").overwrite(
            table(spark, PAIRS_SCHEMA.ddl, [(1, "a")])
        )
    assert (tmp_path / "notes.txt").exists()


def test_keyed_table_supports_upsert_after_deleting_all_rows(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path / "pairs"), PAIRS_SCHEMA, ["key"], 8)
    keyed_table.upsert(table(spark, PAIRS_SCHEMA.ddl, [(1, "a"), (2, "b")]))
    keyed_table.replace_rows(keyed_table.read(), table(spark, PAIRS_SCHEMA.ddl, []))
    assert keyed_table.read().isEmpty()
    keyed_table.upsert(table(spark, PAIRS_SCHEMA.ddl, [(2, None)]))
    assert values(keyed_table.read()) == [(2, None)]


def test_keyed_table_preserves_original_bucket_count(spark, tmp_path):
    path = tmp_path / "pairs"
    KeyedTable(spark, str(path), PAIRS_SCHEMA, ["key"], 32).upsert(
        table(spark, PAIRS_SCHEMA.ddl, [(key, "a") for key in range(400)])
    )
    original_files = list_parquet_files(path)
    reopened_table = KeyedTable(spark, str(path), PAIRS_SCHEMA, ["key"], 3)
    reopened_table.upsert(table(spark, PAIRS_SCHEMA.ddl, [(7, "b")]))
    assert (
        len(original_files) == 32
        and len(original_files - list_parquet_files(path)) == 1
    )
    assert values(reopened_table.read().filter("key = 7")) == [(7, "b")]


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    outer_folder = scratch.create_scratch_folder(spark, "before")
    with scratch.scratch_scope():
        scoped_folder = scratch.create_scratch_folder(spark, "inside")
    assert scoped_folder.startswith(scratch.get_scratch_root(spark))
    assert HadoopFiles(spark).exists(outer_folder) and not HadoopFiles(spark).exists(
        scoped_folder
    )
    with pytest.raises(FileExistsError):
        HadoopFiles(spark).new_folder(outer_folder)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.fixture
def repetitive_log(spark, monkeypatch):
    """Return an unsorted log too large for one task: 50 repos, each repeating 2,000 bytes of release notes for 32 days."""
    monkeypatch.setattr("changescope.sources.log.ROWS_PER_TASK", 400, raising=False)
    rng = random.Random(1)
    release_notes = [rng.randbytes(1000).hex() for _ in range(50)]
    rows = [
        make_observation(repo_id, day_offset, latest_release_body=text)
        for day_offset in range(32)
        for repo_id, text in enumerate(release_notes)
    ]
    return sources(spark, rng.sample(rows, len(rows))).observations.coalesce(1)

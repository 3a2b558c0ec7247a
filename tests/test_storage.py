"""Tests for shared storage and batch tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from lendscope import storage
from lendscope.concurrency import run_concurrently
from lendscope.sources import batch_table
from lendscope.sources.batch_table import BatchTable
from lendscope.sources.workspace import Workspace
from tests.support import collect_sorted_rows

SCHEMA = "key int, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, str(tmp_path), SCHEMA)


def test_scratch_tables_are_written_to_shared_dir(spark):
    (file,) = storage.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert storage.get_shared_dir(spark).removeprefix("file:") in file


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_table_does_not_overwrite_non_dataset_paths(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        storage.write_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("name", ["processed/../..", "processed/", "/elsewhere"])
def test_workspace_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="inside the output folder"):
        Workspace(spark, str(tmp_path)).path(name)


def test_json_exists_requires_non_empty_file(spark, tmp_path):
    path = tmp_path / "statistics.json"
    path.touch()
    assert not storage.json_exists(spark, str(path))
    storage.write_json(spark, str(path), {"mean": 1.5})
    assert storage.json_exists(spark, str(path)) and storage.read_json(
        spark, str(path)
    ) == {"mean": 1.5}


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(storage.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="too many rows"):
        storage.collect_bounded(spark.range(4), 3, "rows")


def test_returns_latest_record_per_key_before_and_after_compaction(spark, table):
    assert collect_sorted_rows(table.current(["key"])) == []
    for rows in ([(1, 1), (2, 1)], [(2, 2), (3, 2)], [(3, None)]):
        table.append(storage.create_local_df(spark, rows, SCHEMA))
    assert collect_sorted_rows(table.current(["key"])) == [(1, 1), (2, 2), (3, None)]
    table.compact(["key"])
    table.append(storage.create_local_df(spark, [(1, 4)], SCHEMA))
    assert collect_sorted_rows(table.current(["key"])) == [(1, 4), (2, 2), (3, None)]
    assert collect_sorted_rows(table.current(["key"], before=2)) == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_uncommitted_batch_is_ignored_and_its_id_is_reused(spark, table):
    table.append(storage.create_local_df(spark, [(1, 1)], SCHEMA))
    (Path(table.path) / "batch=0" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.log()) == []
    table.append(storage.create_local_df(spark, [(2, 2)], SCHEMA))
    assert (table.batches(), collect_sorted_rows(table.log())) == ([0], [(2, 2)])


def test_accumulate_is_idempotent_per_batch(spark, table):
    for batch_id in (0, 1, 1):
        table.accumulate(
            batch_id,
            storage.create_local_df(spark, [(1, 10), (batch_id + 1, 1)], SCHEMA),
            ["key"],
        )
    assert collect_sorted_rows(table.snapshot()) == [(1, 21), (2, 1)]


def test_history_reads_from_merged_runs(spark, table, monkeypatch):
    monkeypatch.setattr(batch_table, "RUN_LENGTH", 2)
    for batch_id in range(6):
        table.merge_runs(batch_id, "key", lambda df: df.distinct())
        table.write(
            batch_id,
            storage.create_local_df(spark, [(batch_id, 1), (9, 1)], SCHEMA).coalesce(1),
        )
    assert {Path(file).parent.name for file in table.history(5).inputFiles()} == {
        "0-4",
        "batch=4",
    }
    assert collect_sorted_rows(table.history(5), "key") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
        (9,),
        (9,),
    ]
    assert collect_sorted_rows(table.history(3), "key") == [
        (0,),
        (1,),
        (2,),
        (9,),
        (9,),
    ]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_file() -> str:
        return storage.materialize(spark.range(1, numPartitions=1)).inputFiles()[0]

    existing_file = create_scratch_file()
    with storage.scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
    assert [storage.exists(spark, file) for file in (existing_file, *scoped_files)] == [
        True,
        False,
        False,
    ]

"""Tests that output tables commit atomically and never delete files they did not write."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from cardsieve.sources.scratch import materialized, create_scratch_folder
from cardsieve.sources.versioned import VersionedTable
from tests.comparing import get_physical_plan, collect_sorted_rows, create_dataframe
from tests.stopping import Stopped, stopping_after


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_dataframe(spark, "part string, value int", pairs)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path), partition_by=["part"])


def test_read_before_first_write(open_table, rows):
    with pytest.raises(FileNotFoundError):
        open_table().read()
    assert open_table().read_like(rows(("a", 1))).collect() == []


def test_partitions_are_appended_replaced_and_dropped(open_table, rows):
    table = open_table()
    table.replace(rows(("01", 1), ("a/b=c", 2), (None, 3), ("d", 4)), step=1)
    table.append(rows(("01", 5)))
    assert collect_sorted_rows(table.read_last_write()) == [("01", 5)]
    table.replace_partitions(rows((None, 6)), [None, "d"])
    assert collect_sorted_rows(table.read(["a/b=c", None])) == [(None, 6), ("a/b=c", 2)]
    table.drop_partitions(["a/b=c"])
    assert collect_sorted_rows(open_table().read()) == [(None, 6), ("01", 1), ("01", 5)]
    assert open_table().notes == {"step": 1}


def test_filters_prune_partitions(open_table, rows):
    table = open_table()
    table.replace(rows(("a", 1), ("b", 2)))
    assert "PartitionFilters: [isnotnull(part" in get_physical_plan(
        table.read().filter("part = 'a'")
    )


def test_interrupted_write_leaves_rows_and_metadata_unchanged(
    open_table, rows, tmp_path
):
    open_table().replace(rows(("a", 1)), step=1)
    with pytest.raises(Stopped), stopping_after(0, tmp_path):
        open_table().replace(rows(("a", 2)), step=2)
    table = open_table()
    assert (collect_sorted_rows(table.read()), table.notes) == ([("a", 1)], {"step": 1})
    assert len(table.unused_folders()) == 1


def test_concurrent_writer_is_rejected(open_table, rows):
    first_writer = open_table()
    second_writer = open_table()
    for _ in range(3):
        first_writer.replace(rows(("a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.replace(rows(("a", 2)))


def test_writer_deletes_only_its_own_superseded_folders(open_table, rows, tmp_path):
    (tmp_path / "keep.txt").write_text("not the table's")
    open_table().replace(rows(("a", 0)))
    table = open_table()
    folders = table.folders()
    for value in (1, 2, 3):
        table.replace(rows(("a", value)))
        folders += table.folders()
    assert [Path(folder).exists() for folder in folders] == [True, False, True, True]
    assert (tmp_path / "keep.txt").exists()


def test_compaction_preserves_rows_and_metadata(open_table, rows):
    table = open_table()
    for value in range(3):
        table.append(rows(("a", value)), step=value)
    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert (collect_sorted_rows(table.read(), "value"), table.notes) == (
        [(0,), (1,), (2,)],
        {"step": 2},
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    scratch_folder = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_folder.startswith(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "test")


def test_scratch_table_is_deleted_on_context_exit(rows):
    with materialized(rows(("a", 1))) as staged_df:
        file_path = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file_path.exists()
    assert not file_path.exists()

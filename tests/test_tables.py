"""Tests for output table idempotency and crash recovery, and for the shared scratch directory."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest

from gapwatch import workspace
from gapwatch.sources.tables import HashBucketedTable, Table
from tests.builders import list_data_files, make_df, find_rewritten_partitions
from tests.comparing import assert_same_rows

SCHEMA = "check_day date, name string, value bigint"
FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))
STORED_ROWS = [(FIRST, "a", 1), (FIRST, "b", 2), (SECOND, "c", 3), (THIRD, None, 4)]


class SimulatedCrash(Exception):
    """Raised to simulate a Spark application crash."""


@pytest.fixture(params=["parquet"])
def table(request, spark, folder) -> Table:
    table = Table(spark, folder, SCHEMA, file_format=request.param)
    table.replace(make_df(spark, SCHEMA, STORED_ROWS))
    return table


def test_unwritten_table_is_empty(spark, folder):
    table = Table(spark, folder, SCHEMA)
    assert table.partitions() == []
    assert table.read().columns == ["check_day", "name", "value"]
    assert table.read([FIRST]).isEmpty()


@pytest.mark.parametrize("table", ["parquet", "json"], indirect=True)
def test_replace_overwrites_or_clears_only_specified_partitions(spark, table):
    files_before = list_data_files(table.path)
    table.replace(
        make_df(spark, SCHEMA, [(FIRST, "z", 9)]), [FIRST, SECOND, date(2030, 1, 1)]
    )
    assert find_rewritten_partitions(files_before, table.path) == [
        "2024-03-01",
        "2024-03-02",
    ]
    expected = [(FIRST, "z", 9), (THIRD, None, 4)]
    assert_same_rows(table.read(), expected)
    direct_read_df = spark.read.load(table.path, table.file_format).select(
        "check_day", "name", "value"
    )
    assert_same_rows(direct_read_df, expected)


def test_read_prunes_unrequested_partitions(table):
    for path in Path(table.path, "check_day=2024-03-01").glob("part-*"):
        path.write_text("made up: not Parquet")
    assert_same_rows(table.read([SECOND]), [(SECOND, "c", 3)])


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = list_data_files(table.path)
    changes = [(FIRST, "a", 10), (FIRST, "new", 11)]
    assert table.upsert(make_df(spark, SCHEMA, changes), ["name"]) == ["2024-03-01"]
    assert find_rewritten_partitions(files_before, table.path) == ["2024-03-01"]
    assert_same_rows(table.read(), changes + STORED_ROWS[1:])
    assert list(Path(table.path, "_staging").iterdir()) == []


def test_add_missing_skips_existing_keys_including_null(spark, table):
    incoming_df = make_df(spark, SCHEMA, [(THIRD, None, 40), (THIRD, "d", 5)])
    for _ in range(2):
        table.add_missing(incoming_df, ["name"])
    assert_same_rows(table.read(), [*STORED_ROWS, (THIRD, "d", 5)])


def test_task_output_from_interrupted_write_is_not_published(spark, table):
    incoming_df = make_df(spark, SCHEMA, [(THIRD, "d", 5)])
    orphaned_task_dir = Path(
        table.path, "_temporary", "0", "task_202403250750_0001_m_000000"
    )
    incoming_df.write.parquet(str(orphaned_task_dir), partitionBy="check_day")
    table.add_missing(incoming_df, ["name"])
    assert_same_rows(table.read(), [*STORED_ROWS, (THIRD, "d", 5)])


def test_next_write_recovers_interrupted_partition_swap(spark, table, monkeypatch):
    def drop_partition_and_crash(*_):
        shutil.rmtree(Path(table.path, "check_day=2024-03-01"))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table, "_write", drop_partition_and_crash)
        table.upsert(make_df(spark, SCHEMA, [(FIRST, "a", 10)]), ["name"])

    table.upsert(make_df(spark, SCHEMA, [(FIRST, "b", 20)]), ["name"])
    table.recover()
    assert_same_rows(
        table.read(), [(FIRST, "a", 10), (FIRST, "b", 20), *STORED_ROWS[2:]]
    )


def test_hash_bucketed_table_supports_upsert_and_overwrite(spark, folder):
    schema = "tbl_name string, value bigint"
    table = HashBucketedTable(spark, folder, schema, buckets=3)
    rows = [(f"T{i}", i) for i in range(12)]
    table.overwrite(make_df(spark, schema, rows))
    assert len(table.upsert(make_df(spark, schema, [("T0", -1)]), ["tbl_name"])) == 1
    assert_same_rows(table.read(), [("T0", -1), *rows[1:]])
    table.overwrite(make_df(spark, schema, rows[:1]))
    assert_same_rows(table.read(), rows[:1])


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir, second_dir = (
        workspace.create_scratch_dir(spark, "trial") for _ in range(2)
    )
    assert first_dir != second_dir
    assert first_dir.startswith(workspace.get_shared_dir(spark))


def test_checkpoint_eagerly_uses_reliable_checkpoint(spark):
    checkpointed_df = workspace.checkpoint_eagerly(spark.range(3))
    assert "ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString().decode()

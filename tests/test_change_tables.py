"""Tests for change tables, which store updates as appended rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.sources.change_tables import BATCH_COLUMN, ChangeTable
from gapwatch.sources.tables import HashBucketedTable
from tests.builders import make_df
from tests.comparing import assert_same_rows

COUNTS_SCHEMA = "tbl_name string, checks bigint"


def added(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new).groupBy("tbl_name").agg(F.sum("checks").alias("checks"))
    )


def test_totals_are_correct_after_batch_replay_and_compaction(spark, folder):
    table = HashBucketedTable(
        spark, folder, f"{COUNTS_SCHEMA}, {BATCH_COLUMN}", buckets=1
    )
    totals = ChangeTable(table, ["tbl_name"], compact_after=3)
    for batch_id in (0, 1, 2, 2, 3, 3):
        totals.update(
            make_df(spark, COUNTS_SCHEMA, [("A", 1), (f"B{batch_id % 2}", 10)]),
            added,
            batch_id,
        )
    assert_same_rows(totals.read(), [("A", 4), ("B0", 20), ("B1", 20)])
    assert table.read().count() < 8


def test_persisted_bucket_count_overrides_new_setting(spark, folder):
    counts_df = make_df(spark, COUNTS_SCHEMA, [(f"T{n}", n) for n in range(50)])
    for num_buckets in (2, 16):
        table = HashBucketedTable(spark, folder, COUNTS_SCHEMA, buckets=num_buckets)
        table.upsert(counts_df, ["tbl_name"])
    assert table.partitions() == ["0", "1"]
    assert_same_rows(table.read(), counts_df)

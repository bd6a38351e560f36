"""Tests that partition count, not size, grows with the log, and that each row is shuffled once."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from gapwatch.jobs import ingest, late_deliveries
from gapwatch.operators import log_quality, relational
from gapwatch.workspace import stored
from tests.builders import delivered
from tests.comparing import assert_same_rows
from tests.test_plans import explain_plan


@pytest.fixture
def hot_log(spark) -> DataFrame:
    """A skewed log: 6,000 checks with unique timestamps over two days, a third for one table."""
    row_id = F.col("id")
    table_id = F.when(row_id % 3 == 0, 0).otherwise(row_id % 100)
    timestamp_parts = (24 + row_id % 2, F.floor(row_id / 120), F.floor(row_id / 2) % 60)
    log_df = spark.range(6000).select(
        F.format_string("S.T%d", table_id).alias("tbl_name"),
        F.lit("NO_DATA").alias("status"),
        F.format_string("2024-03-%d 07:%02d:%02d", *timestamp_parts).alias(
            "check_date"
        ),
        F.lit("old").alias("note"),
        F.lit(None).cast("string").alias("data_non_exists_time"),
    )
    return stored(log_df)


@pytest.fixture
def shuffles(monkeypatch) -> dict[str, list[int]]:
    """Record the shuffle count of each write, keyed by table path."""
    original_save = DataFrameWriter.save
    shuffle_counts = {}

    def save_spy(writer, path, *args):
        shuffle_counts.setdefault(path, []).append(
            explain_plan(writer._df).count("Exchange")
        )
        original_save(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return shuffle_counts


def test_range_partition_bounds_partition_size_under_skew(hot_log, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_RANGE", 300)
    partitioned_df = relational.range_partition(hot_log, ["tbl_name", "check_date"])
    sizes = [
        size
        for _, size in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 6000
    assert max(sizes) <= 600


def test_merged_log_is_written_without_extra_shuffle(spark, hot_log, shuffles, folder):
    late_deliveries.seed_merged_log(hot_log, folder)
    lines_df = delivered(
        spark, {"2024-03-26/a.csv": ["S.T0,NO_DATA,2024-03-24 07:00:00,new,"]}
    )
    merged_counts_df = (
        late_deliveries.merge_into_log(lines_df, folder)
        .groupBy("note", "origin")
        .count()
    )
    assert_same_rows(merged_counts_df, [("old", "stored", 5999), ("new", "both", 1)])
    assert shuffles[late_deliveries.merged_log_table(spark, folder).path] == [1, 0]


def test_day_store_is_deduplicated_and_written_in_one_shuffle(
    spark, hot_log, shuffles, folder
):
    loaded_df = ingest.load_log(
        hot_log.union(hot_log.filter("tbl_name = 'S.T1'")), folder
    )
    assert_same_rows(loaded_df.groupBy("copies").count(), [(1, 5960), (2, 40)])
    assert shuffles[ingest.day_store(spark, folder).path] == [1]


def test_defect_profile_repartitions_before_aggregating(hot_log):
    # Inject synthetic defects: conflicting statuses, invalid timestamps and duplicates.
    subset_df = hot_log.filter("tbl_name = 'S.T1'")
    conflicting_df = subset_df.withColumn("status", F.lit("HAS_DATA"))
    invalid_date_df = subset_df.withColumns(
        {"note": F.col("check_date"), "check_date": F.lit("never")}
    )
    log_df = hot_log.union(conflicting_df).union(invalid_date_df).union(invalid_date_df)
    profile_df = log_quality.count_defects_by_schema(log_df)
    plan = explain_plan(profile_df)
    assert "Aggregate" not in plan[plan.rindex("Exchange") :]
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Broadcast", plan)
    assert plan.count("Exchange") == 3
    assert_same_rows(profile_df, [("S", 6120, 100, 80, 0, 0, 0, 40, 40)])

"""Tests that physical plans scale on a large cluster, where no input is small enough to broadcast."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from datetime import date
from io import StringIO

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.operators import verdicts
from gapwatch.operators.checks import parse_checks
from gapwatch.operators.warehouse_checks import TableSpec, daily_presence
from gapwatch.operators.watch_list import checks_in_gaps, pair_with_list_rows
from gapwatch.period import Period
from gapwatch.plans.catalog import all_queries

# Maximum shuffle count for each query that runs as a single plan from input to result.
EXPECTED_SHUFFLE_COUNTS = {
    "alert_changes": 4,
    "alert_rule_disagreements": 4,
    "alert_run_hours": 5,
    "alert_streaks": 3,
    "approx_arrival_quantiles": 4,
    "check_log_profile": 4,
    "failure_spike_days": 5,
    "failure_volume_forecast": 5,
    "flapping_tables": 4,
    "hidden_failures": 7,
    "late_arrivals": 3,
    "latest_failures": 3,
    "monthly_availability": 4,
    "noisiest_tables": 5,
    "outage_episodes": 6,
    "rolling_alert_rates": 5,
    "schedule_value_sets": 1,
    "schedule_verdicts": 3,
    "schema_incidents": 4,
    "status_transitions": 5,
    "suggest_gap_schedules": 3,
    "watched_checks": 2,
    "weekday_numbering_impact": 4,
}


@pytest.fixture(scope="module")
def large(spark) -> SparkSession:
    """A session with auto-broadcast disabled and the AQE skew threshold lowered to 10 KB."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 10_000,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 10_000,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plan_avoids_unscalable_operators_and_extra_shuffles(large, awkward_dir, name):
    plan = explain_plan(all_queries()[name](large, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Broadcast", plan)
    assert plan.count("Exchange hashpartitioning") <= EXPECTED_SHUFFLE_COUNTS[name]


def test_daily_query_pushes_down_date_filter(large, awkward_dir):
    plan = explain_plan(all_queries()["latest_failures"](large, awkward_dir))
    assert "GreaterThanOrEqual(check_date,2024-03-25)" in plan
    assert "LessThanOrEqual(check_date,2024-03-25 23:59:59)" in plan


def test_daily_presence_pushes_down_date_filter(large, awkward_dir):
    orders = TableSpec("orders", "o_orderdate"), large.read.parquet(
        f"{awkward_dir}/orders.parquet"
    )
    plan = explain_plan(daily_presence([orders], Period.of_day(date(2024, 1, 2))))
    assert "GreaterThanOrEqual(o_orderdate,2024-01-01T00:00)" in plan
    assert "LessThan(o_orderdate,2024-01-02T00:00)" in plan


def test_unused_note_column_is_pruned(large, awkward_dir):
    for name in (
        "outage_episodes",
        "failure_spike_days",
        "check_sweeps",
        "table_freshness",
    ):
        assert "note:string" not in explain_plan(
            all_queries()[name](large, awkward_dir)
        )


@pytest.mark.parametrize(
    "join", [pair_with_list_rows, checks_in_gaps, verdicts.judge_failures]
)
def test_hot_key_triggers_aqe_skew_join(large, join):
    row_id = F.col("id")
    null_string = F.lit(None).cast("string")
    table_name = F.concat(
        F.lit("S.T"), F.when(row_id % 3 == 0, 0).otherwise(row_id % 1000)
    )
    log_df = large.range(0, 30_000, numPartitions=8).select(
        table_name.alias("tbl_name"),
        F.lit("NO_DATA").alias("status"),
        F.format_string("2024-03-25 07:%02d:00", row_id % 60).alias("check_date"),
        F.sha1(row_id.cast("string")).alias("note"),
        null_string.alias("data_non_exists_time"),
    )
    watch_list_df = large.range(1000).select(
        F.concat(F.lit("S.T"), row_id).alias("full_tbl_schema_name"),
        F.lit("* * * * 0,1").alias("data_non_exists_time"),
    )
    joined_df = join(parse_checks(log_df), watch_list_df)
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in explain_plan(joined_df)


def test_unwatched_tables_aggregates_before_join(spark, awkward_dir):
    plan = explain_plan(all_queries()["unwatched_tables"](spark, awkward_dir))
    assert "Join" not in plan[plan.index("partial_count") :]

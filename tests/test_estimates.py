"""Test that sketch-based estimates match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, time

import pytest
from pyspark.sql import functions as F

from gapwatch.jobs import summaries
from gapwatch.operators import sketches
from gapwatch.period import Period
from gapwatch.plans.defaults import HISTORY
from gapwatch.plans.patterns import queries
from gapwatch.sources.datasets import CHECK_LOG
from tests import brute_force
from tests.builders import make_check, checks


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_rolling_failing_table_counts_are_within_tolerance(spark, data_dir):
    failures = {(c.day, c.name) for c in brute_force.read_checks(data_dir) if c.failing}
    rows = queries.approx_failing_table_counts(spark, data_dir).collect()
    assert sorted(row.check_day for row in rows) == HISTORY.days()
    for window_end, *estimates in rows:
        for window_days, estimate in zip((1, 7, 28), estimates, strict=True):
            tables = {
                name
                for day, name in failures
                if 0 <= (window_end - day).days < window_days
            }
            assert_close_count(estimate, len(tables))


def test_stored_sketches_are_compact_and_merge_over_any_date_range(spark, folder):
    row_id = F.col("id")
    log_df = spark.range(300_000).select(
        F.concat(F.lit("S.T"), row_id - F.floor(row_id / 100_000) * 50_000),
        F.lit("NO_DATA"),
        F.format_string("2024-03-0%d 07:00:00", F.floor(row_id / 100_000) + 1),
        *[F.lit(None).cast("string")] * 2,
    )
    columns = [field.split()[0] for field in CHECK_LOG.schema.split(", ")]
    sketches_df = summaries.summarise_failures(log_df.toDF(*columns), folder)
    assert all(len(row.sketch) < 17_000 for row in sketches_df.collect())
    for start, end, exact in (
        (1, 1, 100_000),
        (2, 3, 150_000),
        (1, 9, 200_000),
        (4, 9, 0),
    ):
        period = Period(date(2024, 3, start), date(2024, 3, end))
        assert_close_count(summaries.count_failing_tables(spark, folder, period), exact)


def test_arrival_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    success_times = brute_force.group_by_key(
        ((c.name, c.day), c.time)
        for c in brute_force.watched_checks(data_dir)
        if c.status == "HAS_DATA"
    )
    arrivals = brute_force.group_by_key(
        (
            (brute_force.get_schema_name(name), day.replace(day=1)),
            (min(times) - datetime.combine(day, time.min)).seconds,
        )
        for (name, day), times in success_times.items()
    )
    rows = queries.approx_arrival_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(arrivals)
    for schema_name, month, count, *quantiles in rows:
        exact = sorted(arrivals[schema_name, month])
        tolerance = 0.01 * count + 1
        assert count == len(exact) and quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(exact, value) + 1
            max_rank = bisect_right(exact, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * count <= max_rank + tolerance
            )


def assert_frequent_notes(rows: list, exact: Counter) -> None:
    total = exact.total()
    assert {note for note, n in exact.items() if n >= 0.002 * total} <= {
        row.note for row in rows
    }
    for note, estimate, total_checks in rows:
        assert total_checks == total and exact[note] >= 0.001 * total
        assert abs(estimate - exact[note]) <= 0.001 * total


def test_frequent_failure_notes(spark, data_dir):
    failures = (c for c in brute_force.read_checks(data_dir) if c.failing)
    exact = Counter(c.note for c in failures if c.note is not None)
    assert_frequent_notes(
        queries.approx_frequent_failure_notes(spark, data_dir).collect(), exact
    )


def test_finds_frequent_notes_when_cardinality_exceeds_sketch_capacity(spark):
    exact = Counter(
        {f"rare {n}": 1 for n in range(60_000)} | {f"n{n}": n for n in range(50, 250)}
    )
    rows = [
        make_check("A", "NO_DATA", "2024-03-25 07:00:00", note)
        for note in exact.elements()
    ]
    assert_frequent_notes(
        sketches.find_frequent_notes(checks(spark, *rows)).collect(), exact
    )


def test_frequent_notes_are_empty_without_failures(spark):
    passing_df = checks(spark, make_check("A", "HAS_DATA", "2024-03-25 07:00:00", "ok"))
    assert sketches.find_frequent_notes(passing_df).isEmpty()

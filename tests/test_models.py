"""Tests that the models beat simple baselines on held-out days without data leakage."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.statuses import KNOWN_STATUSES
from gapwatch.jobs import predictions
from gapwatch.models import failure_risk, note_status, volume_forecast, weekly_profiles
from gapwatch.operators import incidents
from gapwatch.plans.defaults import (
    FORECAST_DAYS,
    FORECAST_TRAINING_DAYS,
    MODEL_TEST_DAYS,
)
from gapwatch.plans.inputs import read_checks_and_watch_list, read_checks
from gapwatch.plans.predictions import queries
from gapwatch.sources.datasets import CHECK_LOG, WATCH_LIST
from tests import brute_force
from tests.builders import make_check, checks, watch_list
from tests.comparing import assert_same_rows


def get_daily_failure_flags(data_dir: str) -> dict[tuple[str, date], bool]:
    flags_by_table_day = brute_force.group_by_key(
        ((c.name, c.day), c.failing) for c in brute_force.watched_checks(data_dir)
    )
    return {key: any(flags) for key, flags in flags_by_table_day.items()}


def inject_failures_from(checks_df: DataFrame, start_day: date) -> DataFrame:
    status = F.when(F.col("check_day") >= start_day, "NO_DATA").otherwise(
        F.col("status")
    )
    return checks_df.withColumn("status", status)


def test_failure_risk_beats_base_rate_baseline(spark, sample_dir, folder):
    run = failure_risk.train_and_score(
        *read_checks_and_watch_list(spark, sample_dir), MODEL_TEST_DAYS, folder
    )
    rows = run.predictions.collect()
    labels = get_daily_failure_flags(sample_dir)
    test_days = MODEL_TEST_DAYS.days()
    test_labels = [
        (name, day, failed)
        for (name, day), failed in labels.items()
        if day in test_days
    ]
    assert_same_rows([row[:3] for row in rows], test_labels)
    base_rate = fmean(
        failed for (_, day), failed in labels.items() if day < MODEL_TEST_DAYS.first
    )
    mse = fmean((row.probability - row.failed) ** 2 for row in rows)
    baseline_mse = fmean((base_rate - row.failed) ** 2 for row in rows)
    assert mse <= 0.75 * baseline_mse
    reported_metrics = (
        run.metrics["squared_error"],
        run.metrics["baseline_squared_error"],
    )
    assert reported_metrics == pytest.approx((mse, baseline_mse))
    assert list(Path(folder).glob("failure_risk_models/*/metadata"))


def test_failure_risk_depends_on_earlier_days_only(spark, awkward_dir, folder):
    checks_df, watch_list_df = read_checks_and_watch_list(spark, awkward_dir)
    cutoff_day = date(2024, 3, 21)
    original_df, altered_df = (
        failure_risk.train_and_score(input_df, watch_list_df, MODEL_TEST_DAYS, folder)
        .predictions.filter(F.col("check_day") <= cutoff_day)
        .select("tbl_name", "check_day", F.round("probability", 6))
        for input_df in (checks_df, inject_failures_from(checks_df, cutoff_day))
    )
    assert_same_rows(original_df, altered_df)


def test_next_day_failure_risk_matches_backtest(spark, awkward_dir, folder):
    log_df = CHECK_LOG.read(spark, awkward_dir)
    watch_list_df = WATCH_LIST.read(spark, awkward_dir)
    run_day = date(2024, 3, 21)
    next_day = date(2024, 3, 22)
    Path(folder, "failure_risk_models", "9999-half-saved", "metadata").mkdir(
        parents=True
    )
    with pytest.raises(FileNotFoundError):
        predictions.predict_failure_risk(log_df, watch_list_df, run_day, folder)

    run = predictions.train_failure_risk(log_df, watch_list_df, MODEL_TEST_DAYS, folder)
    predicted_rows = predictions.predict_failure_risk(
        log_df, watch_list_df, run_day, folder
    ).collect()
    backtest_rows = (
        run.predictions.filter(F.col("check_day") == next_day).drop("failed").collect()
    )
    assert backtest_rows and set(backtest_rows) < set(predicted_rows)
    assert sorted(row.tbl_name for row in predicted_rows) == sorted(
        brute_force.read_watch_list(awkward_dir)
    )


def test_failure_risk_handles_empty_history(spark, folder):
    checks_df = checks(spark, make_check("A", "NO_DATA", "2024-03-25 07:00:00"))
    watch_list_df = watch_list(spark, ("A", None))
    run = failure_risk.train_and_score(
        checks_df, watch_list_df, MODEL_TEST_DAYS, folder
    )
    assert 0 < run.predictions.first().probability < 1


def test_weekly_profiles_match_brute_force(spark, awkward_dir):
    flags_by_table = brute_force.group_by_key(
        (name, (brute_force.weekday(day), failed))
        for (name, day), failed in get_daily_failure_flags(awkward_dir).items()
    )
    expected = [
        (
            name,
            [
                fmean(brute_force.group_by_key(daily_flags).get(weekday, [0]))
                for weekday in range(7)
            ],
        )
        for name, daily_flags in flags_by_table.items()
        if len(daily_flags) >= 14
    ]
    profiles_df = weekly_profiles.build_weekly_profiles(
        *read_checks_and_watch_list(spark, awkward_dir)
    )
    assert_same_rows(profiles_df, expected)


def test_clusters_explain_most_of_the_variance(spark, sample_dir):
    def sum_squared_deviations(profiles: list[list[float]]) -> float:
        return np.square(profiles - np.mean(profiles, axis=0)).sum()

    rows = queries.failure_profile_clusters(spark, sample_dir).collect()
    clusters = brute_force.group_by_key((row.cluster, row.profile) for row in rows)
    assert set(clusters) <= set(range(8))
    assert sum(
        map(sum_squared_deviations, clusters.values())
    ) <= 0.3 * sum_squared_deviations([row.profile for row in rows])
    assignments = {(tuple(row.profile), row.cluster) for row in rows}
    assert len(assignments) == len(dict(assignments))


@pytest.mark.parametrize("different", [0, 1, 2, 7])
def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, different):
    failure_rate = F.floor(F.col("id") / 3) / 8
    profiles_df = spark.range(3 * different).select(
        F.array_repeat(failure_rate, 7).alias("profile")
    )
    clusters_df = weekly_profiles.cluster_profiles(profiles_df).select("cluster")
    assert_same_rows(
        clusters_df, [(cluster_id,) for cluster_id in range(different)] * 3
    )


def test_note_model_predicts_status_of_held_out_checks(spark, sample_dir):
    checks_with_notes = [
        c for c in brute_force.read_checks(sample_dir) if c.note is not None
    ]
    held_out = [
        c
        for c in checks_with_notes
        if c.status in KNOWN_STATUSES and c.day >= MODEL_TEST_DAYS.first
    ]
    null_status_counts = Counter(c.note for c in checks_with_notes if c.status is None)
    test_counts = Counter(c.note for c in held_out)
    run = note_status.impute_statuses(
        read_checks(spark, sample_dir), MODEL_TEST_DAYS.first
    )
    rows = run.predictions.collect()
    expected = [
        (note, null_status_counts[note], test_counts[note])
        for note in null_status_counts | test_counts
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    predicted = {row.note: row.predicted_status for row in rows}
    assert fmean(predicted[c.note] == c.status for c in held_out) >= 0.9
    hits_by_status = brute_force.group_by_key(
        (c.status, predicted[c.note] == c.status) for c in held_out
    )
    assert run.metrics == pytest.approx(
        {status: fmean(hits_by_status[status]) for status in hits_by_status}
    )


def test_note_model_excludes_test_days_from_training(spark):
    train_rows = [make_check("A", "NO_DATA", "2024-02-01 07:00:00", "empty")] * 20
    test_rows = [make_check("A", "HAS_DATA", "2024-03-01 07:00:00", "empty")] * 200
    run = note_status.impute_statuses(
        checks(spark, *train_rows, *test_rows), date(2024, 3, 1)
    )
    assert_same_rows(run.predictions, [("empty", 0, 200, "NO_DATA")])


def test_forecast_beats_per_schema_mean_baseline(spark, sample_dir):
    labels = get_daily_failure_flags(sample_dir)
    training_days = FORECAST_TRAINING_DAYS.days()
    volumes = Counter(
        (brute_force.get_schema_name(name), day)
        for (name, day), failed in labels.items()
        if failed
    )
    schemas = {
        brute_force.get_schema_name(name)
        for name, day in labels
        if day in training_days
    }
    means = {
        schema: fmean(volumes[schema, day] for day in training_days)
        for schema in schemas
    }
    rows = queries.failure_volume_forecast(spark, sample_dir).collect()
    actuals = [
        (schema, day, volumes[schema, day])
        for schema in schemas
        for day in FORECAST_DAYS.days()
    ]
    assert_same_rows([row[:3] for row in rows], actuals)
    assert all(0 <= row.forecast < math.inf for row in rows)
    mae = fmean(abs(row.forecast - row.actual) for row in rows)
    assert mae <= 0.8 * fmean(abs(means[row.schema_name] - row.actual) for row in rows)


def test_forecast_ignores_data_from_forecast_period(spark, awkward_dir):
    checks_df, watch_list_df = read_checks_and_watch_list(spark, awkward_dir)
    original_df, altered_df = (
        volume_forecast.forecast_failures(
            input_df, watch_list_df, FORECAST_TRAINING_DAYS, FORECAST_DAYS
        )
        for input_df in (
            checks_df,
            inject_failures_from(checks_df, FORECAST_DAYS.first),
        )
    )
    assert_same_rows(original_df.drop("actual"), altered_df.drop("actual"))


def test_earliest_failure_with_distinct_note_is_top_root_cause(spark):
    days = [date(2024, 3, 1) + timedelta(days=7 * week) for week in range(3)]
    rows = [
        make_check("S.SOURCE", "ERROR_DATA", f"{day} 06:00:00", "disk full")
        for day in days
    ]
    rows += [
        make_check(f"S.MART{n}", "NO_DATA", f"{day} 07:0{n}:00", f"0 of {n}00 rows")
        for day in days
        for n in range(1, 5)
    ]
    rows += [
        make_check("S.MART1", "NO_DATA", "2024-03-20 07:00:00"),
        make_check(None, None, None),
        rows[0],
    ]
    watch_list_df = watch_list(spark, *((row[0], None) for row in rows))
    causes = incidents.rank_root_causes(checks(spark, *rows), watch_list_df).collect()
    expected_ranking = ["S.SOURCE", *(f"S.MART{n}" for n in range(1, 5))]
    expected = [
        (day, *ranked_table)
        for day in days
        for ranked_table in enumerate(expected_ranking, 1)
    ]
    assert_same_rows(
        [(row.check_day, row.position, row.tbl_name) for row in causes], expected
    )
    history_scores = [row.history_score for row in sorted(causes) if row.position == 1]
    assert history_scores == pytest.approx([0, 1 / 2, 2 / 3])


@pytest.mark.parametrize("sign", ["timing", "note", "history"])
def test_single_signal_determines_top_root_cause(spark, sign):
    # Three variants of the same note, and one that differs only after its first line.
    notes = {"A": "lỗi\n0 rows", "B": "Lỗi \n 7 ROWS", "C": "lo\u0302\u0303i\n0 rows"}
    notes["Z"] = "lỗi\ndisk full" if sign == "note" else notes["A"]

    def make_incident(day: int, z_fails_first: bool) -> list[tuple]:
        hours = {name: 6 if name == "Z" and z_fails_first else 7 for name in notes}
        timestamps = {
            name: f"2024-03-0{day} 0{hour}:00:00" for name, hour in hours.items()
        }
        return [
            make_check(f"S.{name}", "NO_DATA", timestamps[name], notes[name])
            for name in notes
        ]

    rows = make_incident(1, sign == "history") + make_incident(8, sign == "timing")
    watch_list_df = watch_list(spark, *((row[0], None) for row in rows))
    causes_df = incidents.rank_root_causes(checks(spark, *rows), watch_list_df).filter(
        "check_day = '2024-03-08'"
    )
    expected = [("S.Z", 1), ("S.A", 2), ("S.B", 2), ("S.C", 2)]
    assert_same_rows(causes_df.select("tbl_name", "position"), expected)


def test_forecast_uses_earliest_training_days(spark):
    earliest_days = [day for day in FORECAST_TRAINING_DAYS.days()[:46] if day.weekday()]
    checks_df = checks(
        spark,
        *(make_check("S.A", "NO_DATA", f"{day} 07:00:00") for day in earliest_days),
    )
    forecast_df = volume_forecast.forecast_failures(
        checks_df,
        watch_list(spark, ("S.A", None)),
        FORECAST_TRAINING_DAYS,
        FORECAST_DAYS,
    )
    assert_same_rows(forecast_df.select("forecast"), [(1.0,)] * len(FORECAST_DAYS))

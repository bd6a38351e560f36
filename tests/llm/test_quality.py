"""Tests for text statistics, robust covariance and quality filtering. Junk texts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapwatch.llm import queries, sql
from gapwatch.llm.quality import evaluate_quality
from gapwatch.llm.robust_covariance import MinCovarianceEstimator, chi_squared_quantile
from tests.comparing import assert_matches_sql
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_df, generate_words, text

GROUPED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string"


def test_chi_squared_quantiles_match_reference_values():
    assert chi_squared_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_squared_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_estimator_stays_accurate_and_detects_outliers_at_20_percent_contamination(
    spark,
):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8, 0.0], [0.8, 1.0, 0.3], [0.0, 0.3, 2.0]])
    inliers = rng.multivariate_normal([0, 0, 0], covariance, 2400)
    # These outliers are within range on each feature and only violate the correlation structure.
    points = np.vstack([inliers, rng.normal([2.2, -2.2, 0], 0.4, (600, 3))])
    rows = [
        (scale, n, (scale * p).tolist())
        for scale in (1, 9)
        for n, p in enumerate(points)
    ]
    points_df = make_df(spark, rows, "group int, n int, point array<double>")

    estimator = MinCovarianceEstimator([0.01] * 3)
    distances_df = estimator.with_distances(
        points_df, estimator.fit(points_df)
    ).orderBy("group", "n")
    distances = np.array([row.distance for row in distances_df.collect()]).reshape(
        2, -1
    )
    true_distances = np.einsum("ij,jk,ik->i", points, np.linalg.inv(covariance), points)
    assert np.abs(np.sqrt(distances) - np.sqrt(true_distances)).max() < 0.5

    centred = points - points.mean(axis=0)
    classical_distances = np.einsum(
        "ij,jk,ik->i", centred, np.linalg.inv(np.cov(points.T)), centred
    )
    threshold = chi_squared_quantile(0.999, 3)
    assert (distances[:, 2400:] > threshold).all() and (
        classical_distances[2400:] < threshold
    ).all()


def test_edge_case_statistics_match_reference_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a a a a",
        "a b c x a b c",
        "x\n\n \nx\nx \n \nx\r\n<#>",
        "$ " * 49,
    ]
    texts += [text(1, 49), text(1, 50), text(2, 100_000), "again " * 100_000]
    texts += [f"{text(3, 15)} {text(4, n)} {text(3, 15)}" for n in (29, 30)]
    rows = [(n, body, None, "s" if n % 2 else None) for n, body in enumerate(texts)]
    docs_df = make_df(
        spark,
        [*rows, rows[-1], (None, text(5, 60), "alone", None)],
        GROUPED_DOCS_SCHEMA,
    )
    conflicting_columns = {
        name: F.lit(0) for name in ("words", "group", "n_words", "kept")
    }
    docs_df.withColumns(conflicting_columns).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    quality_df = queries.quality_verdicts(spark, str(tmp_path))
    assert_matches_sql(
        quality_df.drop("kept", "distance"), sql.TEXT_STATISTICS, str(tmp_path)
    )
    assert quality_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()
    assert quality_df.filter("doc_id IS NULL").first().kept


def test_outliers_are_detected_per_source(spark):
    def make_tabular_text(seed: int) -> str:
        return " | ".join(
            f"{word}{n}" for n, word in enumerate(generate_words(seed, 60 + seed % 90))
        )

    rows = [(n, text(n, 60 + 5 * n), "en", "books") for n in range(80)]
    rows += [(100 + n, make_tabular_text(n), "en", "books") for n in range(12)]
    rows += [(200 + n, make_tabular_text(n), "en", None) for n in range(40)]
    # These duplicates would dominate the fit if each were counted separately.
    rows += [(150, text(7, 90).upper(), "en", "books")] * 300
    rejected = (
        evaluate_quality(make_df(spark, rows, GROUPED_DOCS_SCHEMA))
        .filter("NOT kept")
        .collect()
    )
    assert sorted(row.doc_id for row in rejected) == [*range(100, 112), *[150] * 300]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_df(spark, [], GROUPED_DOCS_SCHEMA)).collect() == []


def test_query_matches_reference_sql_and_held_out_labels(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    assert assert_matches_sql(
        quality_df.drop("kept", "distance"), sql.TEXT_STATISTICS, sample_dir
    )
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    base_passed_df = quality_df.filter("NOT base_failed").join(labels_df, "doc_id")
    retention_rates = dict(
        base_passed_df.groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert retention_rates[1] >= 0.98 and retention_rates[0] <= 0.2

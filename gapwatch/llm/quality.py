"""Document quality filtering based on text statistics, using only DataFrame operations.

Two fixed rules reject texts that are too short or too repetitive. The remaining documents are
scored by Mahalanobis distance from the distribution of their language and source. That distribution
is estimated robustly, so low-quality documents cannot distort it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.columns import WORD_PATTERN, split_words
from gapwatch.llm.robust_covariance import MinCovarianceEstimator, chi_squared_quantile
from gapwatch.workspace import stored

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Deviation tolerated for each feature of `_feature_vector`, even in a group with zero variance.
_MIN_STDDEV = (0.06, 0.04, 0.08, 0.15, 0.12)


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    coverage: float = 0.9999,
) -> DataFrame:
    """Return `doc_id`, the `STATISTICS`, `base_failed`, `distance` and `kept` for each row.

    Statistics cover the full `text`. `word_chars` counts code points in words, `n_symbols` counts
    the characters `#*$%&|<>` and `n_capitals` counts uppercase letters. `n_lines` counts lines
    containing a word, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts words covered by a trigram that occurs more than once in the text.

    A row is kept if it passes the fixed rules and lies within the ellipsoid that would contain the
    `coverage` fraction of its group under a normal distribution. The estimator is fitted on the
    distinct feature vectors of passing rows, so duplicates are all scored but count once in the
    fit. Groups of three or fewer have no outliers. `distance` is null if no row in a group passes.

    Null text is treated as empty and fails. A null language or source is a valid grouping value.
    Other columns are ignored, and empty input produces empty output.
    """
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeated > max_repeat_percent * n_words
    )
    features = stored(_compute_statistics(docs, group_cols)).withColumns(
        {"base_failed": base_failed, "point": _feature_vector()}
    )

    estimator = MinCovarianceEstimator(_MIN_STDDEV)
    training_points = (
        features.filter(~F.col("base_failed")).select("group", "point").distinct()
    )
    scored = estimator.with_distances(features, estimator.fit(stored(training_points)))
    is_outlier = F.col("distance") > chi_squared_quantile(coverage, len(_MIN_STDDEV))
    return scored.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        F.round(F.sqrt("distance"), 6).alias("distance"),
        (~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))).alias("kept"),
    )


def _compute_statistics(docs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-row statistics. Sorting finds repeats without quadratic time on long texts."""
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select(
        "doc_id",
        F.struct(*group_cols).alias("group"),
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
    )
    stats = tokenized.withColumns(
        {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "triples": _sorted_trigrams(words),
        }
    )
    repeats = stats.withColumn("starts", _repeated_trigram_starts(F.col("triples")))
    positions = F.flatten(
        F.transform("starts", lambda start: F.sequence(start, start + 2))
    )
    return repeats.withColumn(
        "n_repeat_words", F.size(F.array_distinct(positions))
    ).select("doc_id", "group", *(F.col(name).cast("bigint") for name in STATISTICS))


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their `start` positions, sorted so duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = [
        F.slice(words, shift, n_trigrams).alias(f"word{shift}") for shift in (1, 2, 3)
    ]
    starts = F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams).alias("start")
    return F.sort_array(F.arrays_zip(*shifted, starts))


def _repeated_trigram_starts(trigrams: Column) -> Column:
    def match_next(trigram: Column, index: Column) -> Column:
        following = F.get(trigrams, index + 1)
        equal = [
            trigram[f"word{shift}"] == following[f"word{shift}"] for shift in (3, 2, 1)
        ]
        return F.when(
            equal[0] & equal[1] & equal[2],
            F.array(trigram["start"], following["start"]),
        )

    return F.flatten(F.array_compact(F.transform(trigrams, match_next)))


def _feature_vector() -> Column:
    """Build length-normalized features that are approximately normal for clean text."""

    def safe_divide(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    ratios = (
        safe_divide("n_symbols", "word_chars"),
        safe_divide("n_capitals", "word_chars"),
        safe_divide("n_dup_lines", "n_lines"),
        safe_divide("n_repeat_words", "n_words"),
    )
    log_word_length = F.log1p(safe_divide("word_chars", "n_words"))
    return F.array(log_word_length, *(F.asin(F.sqrt(ratio)) for ratio in ratios))

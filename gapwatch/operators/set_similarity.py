"""Exact Jaccard similarity self-join over sets of days, without an all-pairs comparison.

There are few days and many tables, so nearly any two sets share a day and joining on single days
would approach a cross join. Sets are instead joined on *signatures*: combinations of several of
their days. Two published filters limit the number of signatures without losing a pair.

* Prefix filter (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
  With days in one common order, rarest first, a set of size `n` that shares `overlap` days with
  another set has the first `level` of them among its first `n - overlap + level` days.
* Token classes (Wang et al., "Local Similarity Search for Unstructured Text", 2016). If days are
  hashed into `c` classes, any `(width - 1) * c + 1` days include `width` of one class. So only
  combinations within a class are needed, and their number grows linearly with a set's size.

Every candidate pair is then verified on the full sets. The cost scales with the number of similar
pairs; if only each set's nearest neighbour is needed, `find_nearest_sets` avoids enumerating them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.operators.relational import skew_safe_join, salted_join, spread_by
from gapwatch.workspace import checkpoint_eagerly


@dataclass(frozen=True)
class SimilarityThreshold:
    """The minimum Jaccard index and overlap required for two sets to be similar."""

    min_similarity: Fraction
    min_shared: int

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1 or self.min_shared < 1:
            raise ValueError(
                "similar sets must be required to have something in common"
            )

    def overlap_as_larger(self, size: Column) -> Column:
        """Return the minimum overlap with a similar set of equal or smaller size."""
        return F.greatest(
            _ceil_multiply(size, self.min_similarity), F.lit(self.min_shared)
        )

    def overlap_as_smaller(self, size: Column) -> Column:
        """Return the minimum overlap with a similar set of equal or larger size."""
        return self.overlap_of(size, size)

    def overlap_of(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap that makes two sets of these sizes similar."""
        ratio = self.min_similarity / (1 + self.min_similarity)
        return F.greatest(
            _ceil_multiply(size + other_size, ratio), F.lit(self.min_shared)
        )


def find_similar_sets(
    sets: DataFrame, threshold: SimilarityThreshold, width: int | None = None
) -> DataFrame:
    """Return each pair of similar sets within a scope exactly once.

    `sets` has a unique `set_id`, a `scope` and `days`, an array of distinct integers. It is read
    several times, so checkpoint it first. The result has `set_a`, `set_b`, `days_a`, `days_b` and
    `shared_days`. `width`, the number of days in a signature, affects only performance.
    """
    width = width or _choose_signature_width(sets)
    larger, smaller = build_set_signatures(sets, threshold, width)
    candidates = salted_join(
        larger.toDF("signature", "set_b", "all_b", "passed_b", "lower_b", "level"),
        smaller.drop("level").toDF(
            "signature", "set_a", "all_a", "passed_a", "lower_a"
        ),
        "signature",
    )
    size_a, size_b = F.size("all_a"), F.size("all_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (F.col("set_a") < F.col("set_b"))
    )
    # Keep a pair only for its first matching signature, which avoids a deduplication step.
    # An earlier match exists if both sets skipped the same day or match in a lower class.
    first_in_class = ~F.arrays_overlap("passed_a", "passed_b")
    return verify_candidates(
        candidates.filter(
            is_ordered & first_in_class & ~_matches_in_lower_class(width)
        ),
        threshold,
    )


def _matches_in_lower_class(width: int) -> Column:
    """Check whether the two prefixes share enough days in any lower class to form a signature."""
    signature_size = F.least("level", F.lit(width))
    shared_days = F.array_intersect("lower_a", "lower_b")
    classes = F.array(
        F.sort_array(F.transform(shared_days, lambda day: _class_index(day, width)))
    )

    def has_run(sorted_classes: Column) -> Column:
        runs = F.filter(
            sorted_classes,
            lambda value, i: value == F.get(sorted_classes, i + signature_size - 1),
        )
        return F.size(runs) > 0

    return (F.size(shared_days) >= signature_size) & F.exists(classes, has_run)


def build_set_signatures(
    sets: DataFrame, threshold: SimilarityThreshold, width: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Build each set's signatures as the larger and as the smaller side of a pair.

    Similar sets share at least one signature. Both DataFrames have `signature`, `set_id`, `days`,
    `passed` (days the signature skipped in its class), `lower` (prefix days in lower classes) and
    `level`.
    """
    width = width or _choose_signature_width(sets)
    sorted_sets = checkpoint_eagerly(spread_by(_sort_days_by_frequency(sets), "set_id"))
    size = F.size("days")

    min_overlap = threshold.overlap_as_larger(size)
    larger = sorted_sets.withColumns(
        {"level": _overlap_level(min_overlap, width), "overlap": min_overlap}
    )
    # The larger set determines the level, so the smaller needs signatures for every possible level.
    levels = F.transform(
        F.sequence(min_overlap, size), lambda overlap: _overlap_level(overlap, width)
    )
    smaller = sorted_sets.withColumn(
        "level", F.explode(F.array_distinct(levels))
    ).withColumn("overlap", F.greatest(threshold.overlap_as_smaller(size), "level"))
    return _generate_signatures(larger, width), _generate_signatures(smaller, width)


def verify_candidates(
    candidates: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Keep the (`set_a`, `set_b`) pairs whose full day sets, `all_a` and `all_b`, are similar."""
    size_a, size_b = F.size("all_a"), F.size("all_b")
    overlap = F.size(F.array_intersect("all_a", "all_b"))
    min_overlap = threshold.overlap_of(size_a, size_b)
    return candidates.filter(
        (F.least(size_a, size_b) >= min_overlap) & (overlap >= min_overlap)
    ).select(
        "set_a",
        "set_b",
        size_a.cast("bigint").alias("days_a"),
        size_b.cast("bigint").alias("days_b"),
        overlap.cast("bigint").alias("shared_days"),
    )


def similarity() -> Column:
    """Return the Jaccard index of a pair from `find_similar_sets`."""
    return F.col("shared_days") / (
        F.col("days_a") + F.col("days_b") - F.col("shared_days")
    )


def _choose_signature_width(sets: DataFrame) -> int:
    """Scale the width with log10 of the largest scope's size to limit false-positive candidates."""
    (max_scope_size,) = sets.groupBy("scope").count().agg(F.max("count")).first()
    return max(3, math.ceil(math.log10(max_scope_size or 1)))


def _sort_days_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's days by ascending frequency in its scope, so mass failures come last."""
    set_days = sets.select("scope", "set_id", F.explode("days").alias("day"))
    frequencies = set_days.groupBy("scope", "day").count()
    return (
        skew_safe_join(set_days, frequencies, ["scope", "day"])
        .groupBy("scope", "set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "day")))["day"].alias("days")
        )
    )


def _overlap_level(overlap: Column, width: int) -> Column:
    """Return the required prefix overlap, at most `overlap`, for a power-of-two class count."""
    num_classes = F.call_function(
        "shiftleft", F.lit(1), F.length(F.bin(F.floor((overlap - 1) / (width - 1)))) - 1
    )
    return F.when(overlap <= width, overlap).otherwise(num_classes * (width - 1) + 1)


def _generate_signatures(sets: DataFrame, width: int) -> DataFrame:
    """Hash each combination of `min(width, level)` prefix days from the same token class."""
    level = F.col("level")
    remaining_days = F.col("rest")
    prefix = F.slice("days", 1, F.size("days") - F.col("overlap") + level)
    class_days = F.filter(
        prefix, lambda day: _class_index(day, width) == F.col("day_class")
    )
    lower_class_days = F.filter(
        prefix, lambda day: _class_index(day, width) < F.col("day_class")
    )
    signatures = (
        sets.filter(F.size("days") >= F.col("overlap"))
        .withColumn(
            "day_class", F.explode(F.sequence(F.lit(0), _num_classes(width) - 1))
        )
        .withColumn("lower", lower_class_days)
        .withColumns(
            {
                "signature": F.xxhash64("scope", level),
                "rest": class_days,
                "passed": F.array(),
            }
        )
    )
    state_columns = ["set_id", "days", "level", "signature", "rest", "passed", "lower"]
    for position in range(width):
        choices = F.when(level > position, remaining_days).otherwise(F.array(F.lit(0)))
        signatures = signatures.select(
            *state_columns, F.posexplode(choices).alias("index", "day")
        ).withColumns(
            {
                "signature": F.xxhash64("signature", "day"),
                "rest": F.slice(
                    remaining_days, F.col("index") + 2, F.size(remaining_days)
                ),
                "passed": F.concat(
                    "passed", F.slice(remaining_days, 1, F.col("index"))
                ),
            }
        )
    return signatures.select("signature", "set_id", "days", "passed", "lower", "level")


def _num_classes(width: int) -> Column:
    return F.greatest(F.floor((F.col("level") - 1) / (width - 1)), F.lit(1))


def _class_index(day: Column, width: int) -> Column:
    return F.pmod(F.hash(day), _num_classes(width))


def _ceil_multiply(value: Column, ratio: Fraction) -> Column:
    """Return `ceil(value * ratio)` as an integer."""
    return F.ceil(value * ratio.numerator / ratio.denominator).cast("int")

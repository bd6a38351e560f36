"""Find tables that have data errors on the same days, which suggests a shared upstream source.

Tables with identical error days are grouped into one *pattern* before the similarity join, so
any number of tables that always fail together cost the join no more than a single table.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.statuses import ERROR_DATA, has_status
from gapwatch.functions.text import schema_of
from gapwatch.operators.components import connected_components, spanning_forest
from gapwatch.operators.nearest_sets import find_nearest_sets
from gapwatch.operators.relational import reduce_by, skew_safe_join, salted_join
from gapwatch.operators.set_similarity import (
    SimilarityThreshold,
    find_similar_sets,
    similarity,
)
from gapwatch.workspace import checkpoint_eagerly, stored

SHARED_SOURCE_THRESHOLD = SimilarityThreshold(
    min_similarity=Fraction(1, 2), min_shared=3
)
CROSS_SCHEMA_THRESHOLD = SimilarityThreshold(
    min_similarity=Fraction(3, 5), min_shared=4
)

_PATTERN_KEY = ["scope", "days"]


def build_error_histories(checks: DataFrame, min_days: int) -> DataFrame:
    """Collect the distinct ERROR_DATA `days` of each table that has at least `min_days` of them."""
    return (
        checks.filter(has_status(ERROR_DATA))
        .groupBy("tbl_name")
        .agg(F.sort_array(F.collect_set(F.unix_date("check_day"))).alias("days"))
        .filter(F.size("days") >= min_days)
    )


def find_co_failing_pairs(
    checks: DataFrame, threshold: SimilarityThreshold = SHARED_SOURCE_THRESHOLD
) -> DataFrame:
    """Return all same-schema table pairs with similar error days, such that `tbl_a` < `tbl_b`."""
    tables, patterns = _build_error_patterns(
        checks, threshold.min_shared, schema_of("tbl_name")
    )
    num_days = F.size("days").cast("bigint")
    self_pairs = patterns.filter(F.col("tables") > 1).select(
        F.col("set_id").alias("set_a"),
        F.col("set_id").alias("set_b"),
        *(num_days.alias(name) for name in ("days_a", "days_b", "shared_days")),
    )
    pairs = checkpoint_eagerly(
        find_similar_sets(patterns, threshold).unionByName(self_pairs)
    )
    members = checkpoint_eagerly(_members(tables, patterns))
    for side in "ab":
        pairs = salted_join(
            pairs, members.toDF(f"tbl_{side}", f"set_{side}"), f"set_{side}"
        )

    is_ordered = F.col("tbl_a") < F.col("tbl_b")

    def swap_if_unordered(name: str, other: str) -> Column:
        return F.when(is_ordered, F.col(name)).otherwise(F.col(other)).alias(name)

    return pairs.filter(is_ordered | (F.col("set_a") != F.col("set_b"))).select(
        swap_if_unordered("tbl_a", "tbl_b"),
        swap_if_unordered("tbl_b", "tbl_a"),
        swap_if_unordered("days_a", "days_b"),
        swap_if_unordered("days_b", "days_a"),
        "shared_days",
        similarity().alias("similarity"),
    )


def find_co_failure_groups(
    checks: DataFrame, threshold: SimilarityThreshold = SHARED_SOURCE_THRESHOLD
) -> DataFrame:
    """Group tables by the connected components of the `find_co_failing_pairs` graph.

    Each group is named after its minimum table name. Groups and link counts are computed at the
    pattern level. Pattern pairs are never materialised or shuffled: the task that finds them emits
    only its counts and a spanning forest.
    """
    tables, patterns = _build_error_patterns(
        checks, threshold.min_shared, schema_of("tbl_name")
    )
    weighted_patterns = patterns.withColumn("set_id", F.struct("set_id", "tables"))
    pairs = find_similar_sets(weighted_patterns, threshold).select("set_a.*", "set_b.*")
    weighted_edges = pairs.toDF("source", "source_weight", "target", "target_weight")
    forest = stored(spanning_forest(weighted_edges))
    neighbour_counts = forest.groupBy(F.col("source").alias("set_id")).agg(
        F.sum("neighbour_weight").alias("neighbours")
    )
    edges = forest.select("source", "target")
    labels = connected_components(edges).withColumnRenamed("node", "set_id")
    linked_patterns = checkpoint_eagerly(
        patterns.join(neighbour_counts, "set_id", "left")
        .join(labels, "set_id", "left")
        .select(
            *_PATTERN_KEY,
            "set_id",
            "tables",
            F.coalesce("component", "set_id").alias("component"),
            (F.col("tables") - 1 + F.coalesce("neighbours", F.lit(0))).alias("links"),
        )
        .filter(F.col("links") > 0)
    )
    groups = linked_patterns.groupBy("component").agg(
        F.min("set_id").alias("group_name"), F.sum("tables").alias("group_size")
    )
    pattern_groups = skew_safe_join(linked_patterns, groups, ["component"])
    return skew_safe_join(tables, pattern_groups, _PATTERN_KEY).select(
        "tbl_name", "group_name", "group_size", "links"
    )


def find_cross_schema_matches(
    checks: DataFrame,
    min_days: int = 5,
    threshold: SimilarityThreshold = CROSS_SCHEMA_THRESHOLD,
) -> DataFrame:
    """Return each error-prone table's best match in another schema, if one meets `threshold`.

    A pattern is represented by one table each from its minimum and maximum schema name. If any of
    its tables is outside a given schema, so is one of these two.
    """
    sort_key = F.struct(schema_of("tbl_name"), "tbl_name")
    bounds = F.min(sort_key)["tbl_name"].alias("first"), F.max(sort_key)[
        "tbl_name"
    ].alias("last")
    tables, patterns = _build_error_patterns(checks, min_days, F.lit(""), *bounds)

    def null_if_same_schema(candidate_col: str, table_col: str) -> Column:
        return F.when(
            schema_of(candidate_col) != schema_of(table_col), F.col(candidate_col)
        )

    representative = F.explode(
        F.array_compact(F.array("first", null_if_same_schema("last", "first")))
    )
    nearest = find_nearest_sets(
        patterns.withColumn("set_id", representative), threshold, schema_of
    )
    exact_match = F.coalesce(
        null_if_same_schema("first", "tbl_name"),
        null_if_same_schema("last", "tbl_name"),
    )
    # Only single-schema patterns need a nearest neighbour, and their `set_id` equals `first`.
    return (
        skew_safe_join(tables, patterns.join(nearest, "set_id", "left"), _PATTERN_KEY)
        .select(
            "tbl_name",
            F.coalesce(exact_match, "neighbour").alias("similar_table"),
            F.when(exact_match.isNull(), F.col("similarity"))
            .otherwise(1.0)
            .alias("similarity"),
        )
        .filter(F.col("similar_table").isNotNull())
    )


def _build_error_patterns(
    checks: DataFrame, min_days: int, scope: Column, *extra_aggs: Column
) -> tuple[DataFrame, DataFrame]:
    """Return scoped error histories and their patterns, identified by minimum table name."""
    tables = checkpoint_eagerly(
        build_error_histories(checks, min_days).withColumn("scope", scope)
    )
    base_aggs = F.min("tbl_name").alias("set_id"), F.count("*").alias("tables")
    return tables, checkpoint_eagerly(
        reduce_by(tables, _PATTERN_KEY, *base_aggs, *extra_aggs)
    )


def _members(tables: DataFrame, patterns: DataFrame) -> DataFrame:
    return skew_safe_join(tables, patterns, _PATTERN_KEY).select("tbl_name", "set_id")

"""Exact nearest-neighbour search over sets that scales to large clusters of similar sets.

Candidate pairs come from buckets of sets with a shared signature. To avoid comparing all pairs in a
skewed bucket, its days are split into *common* days, found in many of its sets, and the rest.

* Two sets that share an uncommon day are compared in that day's much smaller bucket.
* For two that share only common days, the smallest set with the same common days is at least as
  good a match as any other. Only that set, and a second from another group, remain candidates.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.operators.relational import (
    reduce_by,
    skew_safe_join,
    salted_join,
    flatten_struct,
)
from gapwatch.operators.set_similarity import (
    SimilarityThreshold,
    build_set_signatures,
    similarity,
    verify_candidates,
)
from gapwatch.workspace import checkpoint_eagerly

_MEMBER_COLUMNS = ["signature", "as_larger", "set_id", "days"]
_COMMON_DAY_FRACTION = 0.25


def find_nearest_sets(
    sets: DataFrame,
    threshold: SimilarityThreshold,
    get_group: Callable[[str], Column],
    skew_threshold: int = 500,
) -> DataFrame:
    """Return the best `neighbour` and `similarity` for each `set_id` with a match in another group.

    `sets` has the same schema as for `find_similar_sets`, and `get_group` derives the group from a
    set ID column. `skew_threshold`, the size above which a bucket may be split, affects only
    performance.
    """
    larger, smaller = build_set_signatures(sets, threshold)
    members = larger.withColumn("as_larger", F.lit(True)).union(
        smaller.withColumn("as_larger", F.lit(False))
    )
    probe_dfs, index_dfs = [], []
    while True:
        members = checkpoint_eagerly(members.select(*_MEMBER_COLUMNS))
        probe_dfs.append(members)
        skewed_buckets = checkpoint_eagerly(
            _find_skewed_buckets(members, skew_threshold)
        )
        if skewed_buckets.isEmpty():
            index_dfs.append(members)
            break
        skewed_members = skew_safe_join(members, skewed_buckets, ["signature"])
        index_dfs.append(
            skew_safe_join(members, skewed_buckets, ["signature"], "left_anti")
        )
        index_dfs.append(_smallest_by_common_days(skewed_members, get_group))
        members = _bucket_by_uncommon_day(skewed_members)

    as_larger = F.col("as_larger")
    candidates = salted_join(
        _prepare_join_side(probe_dfs, as_larger, "a"),
        _prepare_join_side(index_dfs, ~as_larger, "b"),
        "key",
    )
    pairs = verify_candidates(
        candidates.filter(get_group("set_a") != get_group("set_b")), threshold
    )
    best = F.max(
        F.struct(similarity().alias("similarity"), F.col("set_b").alias("neighbour"))
    )
    nearest = reduce_by(
        pairs.withColumnRenamed("set_a", "set_id"), ["set_id"], best.alias("best")
    )
    return flatten_struct(nearest, "best")


def _find_skewed_buckets(members: DataFrame, skew_threshold: int) -> DataFrame:
    """Return large buckets where splitting at least halves the pairs, with their `common` days."""
    sizes = members.groupBy("signature").agg(F.count("*").alias("size"))
    count, size = F.col("count"), F.col("size")
    is_common = count >= size * _COMMON_DAY_FRACTION
    return (
        skew_safe_join(members, sizes.filter(size > skew_threshold), ["signature"])
        .withColumn("day", F.explode("days"))
        .groupBy("signature", "size", "day")
        .count()
        .groupBy("signature")
        .agg(
            F.collect_list(F.when(is_common, F.col("day"))).alias("common"),
            F.sum(F.when(is_common, 0).otherwise((count / size) ** 2)).alias(
                "pairs_left"
            ),
        )
        .filter(F.col("pairs_left") <= 0.5)
    )


def _smallest_by_common_days(
    skewed_members: DataFrame, get_group: Callable[[str], Column]
) -> DataFrame:
    """Keep the two smallest sets from different groups per bucket and subset of common days."""
    keys = ["signature", "as_larger", "common"]
    keyed = skewed_members.withColumns(
        {"common": F.array_intersect("common", "days"), "home": get_group("set_id")}
    )
    smallest = F.min(F.struct(F.size("days").alias("size"), "set_id", "days")).alias(
        "smallest"
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("size", "set_id"))
    per_group = flatten_struct(reduce_by(keyed, [*keys, "home"], smallest), "smallest")
    return (
        per_group.withColumn("place", rank)
        .filter(F.col("place") <= 2)
        .select(*_MEMBER_COLUMNS)
    )


def _bucket_by_uncommon_day(skewed_members: DataFrame) -> DataFrame:
    """Assign each set to one sub-bucket per uncommon day, using an order-independent signature."""
    return (
        skewed_members.withColumn("day", F.explode(F.array_except("days", "common")))
        .withColumn("signature", F.col("signature").bitwiseXOR(F.xxhash64("day")))
        .select(*_MEMBER_COLUMNS)
        .distinct()
    )


def _prepare_join_side(dfs: list[DataFrame], role: Column, suffix: str) -> DataFrame:
    members = reduce(DataFrame.unionByName, dfs)
    keyed = members.select(F.xxhash64("signature", role), "set_id", "days")
    return keyed.toDF("key", f"set_{suffix}", f"all_{suffix}")

"""General-purpose DataFrame operators that stay parallel under key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.functions.times import descending_time_key
from gapwatch.period import Period

ROWS_PER_RANGE = 300_000


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters don't recompute it.

    Spark inlines a projected expression into every filter that references it, but not the output
    of a generator. Filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def newest(time_col: str, *tiebreakers: str, among: Column | None = None) -> Column:
    """Aggregate to a struct of the latest row's `time_col` and `tiebreakers`.

    Ties are broken by the smallest `tiebreakers`. Unlike a ranking window, this can be combined
    with other aggregates, and gives the same result when reapplied to earlier results and new rows.
    """
    candidate = F.struct(
        descending_time_key(F.col(time_col)).alias("_age"), time_col, *tiebreakers
    )
    return F.min(candidate if among is None else F.when(among, candidate)).dropFields(
        "_age"
    )


def reduce_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Group and aggregate, optimised for Spark's sort-based aggregation of structs and strings.

    Table names share long prefixes, so a leading hash key is added to resolve nearly every sort
    comparison cheaply.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_lead"), *keys)
        .agg(*aggregates)
        .drop("_lead")
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields."""
    return df.select("*", f"{struct_col}.*").drop(struct_col)


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Equi-join on `keys` so that adaptive query execution (AQE) can always split hot keys.

    Spark doesn't split a skewed join that shares its partitioning with an aggregate before or
    after it. A leading hash key gives the join its own partitioning, and speeds up its sort as in
    `reduce_by`. Spark still decides whether `right` is small enough to broadcast.
    `also` is an optional extra join condition that rows with equal keys must satisfy.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"the keys {mismatched} need the same type on both sides to hash alike"
        )
    aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [F.xxhash64(*keys) == F.xxhash64(*aliases.values())]
    key_conditions += [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    condition = key_conditions if also is None else [*key_conditions, also]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all of the session's shuffle partitions ahead of a fan-out.

    AQE would otherwise coalesce the small input and leave the work to a handful of tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def range_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition with about `ROWS_PER_RANGE` rows each, for grouping by nearly unique keys.

    Map-side aggregation barely reduces such data, but buffers or spills a whole input split.
    Afterwards, grouping by `keys` or a superset needs no further shuffle, and a larger input yields
    more tasks instead of larger ones. Only rows with identical keys have to share a task. This
    costs two extra scans: an eager row count and one to sample the range bounds.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(
        max(cores, math.ceil(df.count() / ROWS_PER_RANGE)), *keys
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_slice: int = 500
) -> DataFrame:
    """Perform a many-to-many inner join, salting the hot keys.

    The skew is in the join's output, which AQE doesn't measure. Right rows with a hot key are
    hashed into salt buckets and each left row is replicated to every bucket, so all matches are
    found while no left row joins much more than `rows_per_slice` right rows in one task.
    """
    hot_keys = (
        right.groupBy(key)
        .agg(F.ceil(F.count("*") / rows_per_slice).alias("_slices"))
        .filter(F.col("_slices") > 1)
    )
    num_salts = F.coalesce("_slices", F.lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        df = skew_safe_join(df, hot_keys, [key], "left").withColumn("_slice", salt)
        return spread_by(df.drop("_slices"), key, "_slice")

    salted_left = salt_and_repartition(
        left, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_right = salt_and_repartition(
        right, F.pmod(F.xxhash64(*right.columns), num_salts)
    )
    return salted_left.join(salted_right, [key, "_slice"]).drop("_slice")


def fill_missing_days(counts: DataFrame, key: str, period: Period) -> DataFrame:
    """Return one row per key and day of the period, filling missing counts with 0.

    `counts` has one row per key and `check_day`, so each key collects at most one entry per day. A
    key whose rows all fall outside the period gets zeros for every day.
    """
    measures = [name for name in counts.columns if name not in (key, "check_day")]
    entry = F.when(
        period.contains(F.col("check_day")), F.struct("check_day", F.struct(*measures))
    )
    by_day = counts.groupBy(key).agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_day")
    )
    days = F.explode(F.sequence(F.lit(period.first), F.lit(period.last)))
    day_counts = F.col("by_day")[F.col("check_day")]
    return by_day.withColumn("check_day", days).select(
        key,
        "check_day",
        *(F.coalesce(day_counts[name], F.lit(0)).alias(name) for name in measures),
    )


def with_positions(
    histogram: DataFrame, key: str, value: str, band_width: int = 3600
) -> DataFrame:
    """Add exact cumulative counts to a histogram of integers, in ascending value order per key.

    `histogram` has one row per key and value, with its `count`. This adds `position`, the number
    of occurrences up to and including the value, and `total`; both exclude nulls. Running sums are
    computed within bands and offset by the preceding bands, so no task sorts all of a key's rows.
    """
    occurrences = F.when(F.col(value).isNotNull(), F.col("count")).otherwise(0)
    banded = histogram.withColumn(
        "_band", F.coalesce(F.floor(F.col(value) / band_width), F.lit(0))
    )
    key_window = Window.partitionBy(key)
    offsets = (
        banded.groupBy(key, "_band")
        .agg(F.sum(occurrences).alias("_size"))
        .select(
            key,
            "_band",
            (F.sum("_size").over(key_window.orderBy("_band")) - F.col("_size")).alias(
                "_offset"
            ),
            F.sum("_size").over(key_window).alias("total"),
        )
    )
    running_count = F.sum(occurrences).over(
        Window.partitionBy(key, "_band").orderBy(value)
    )
    return (
        banded.join(offsets, [key, "_band"])
        .withColumn("position", F.col("_offset") + running_count)
        .drop("_band", "_offset")
    )

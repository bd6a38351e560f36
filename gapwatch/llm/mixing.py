"""Mix sources to target weights with Pareto order sampling, using only DataFrame operations.

If a source's target is 2.4 times its size, every document is included twice and the remaining 0.4
is sampled. For that sample, each document gets an inclusion probability and a uniform random
number, and is ranked by the odds of the number divided by the odds of the probability (Rosén, "On
sampling with probability proportional to size", 1997). The sample size is fixed in the target's
unit, such as words, so the result is within half a document of the target.

No single task sorts a whole source or holds all sources. Each sample's cutoff is found by
aggregating over successively finer rank buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.llm.columns import alias_columns, pack_columns, unpack_columns
from gapwatch.operators.relational import skew_safe_join, with_positions
from gapwatch.workspace import stored

# Log ranks have the same spread for any probability: a band expects at most 1 in 8,192 rows.
_BANDS_PER_LOG_UNIT = 2048
_BANDS_PER_ZONE = 256
# Sample sort keys, from coarse to fine. `task` and `position` only break ties between duplicates.
_ORDER = (("zone",), ("band",), ("rank", "task"), ("position",))


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `weight_cycle`, round-robin in code point order, null last."""
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    index_columns = {
        "all": F.lit(0),
        "serial": F.monotonically_increasing_id(),
        "count": F.lit(1),
    }
    indexed_sources = with_positions(
        stored(sorted_sources.withColumns(index_columns)), "all", "serial"
    )
    cycle_index = ((F.col("position") - 1) % len(weight_cycle)).cast("int")
    return indexed_sources.select(
        "source", F.lit(list(map(float, weight_cycle)))[cycle_index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, the source's `target` size and the row's number of `copies` in the mix.

    `docs` needs `doc_id`, `source` and `size`; `weights` needs `source` and `weight`. A budget of
    `share` times the total size is allocated to sources by weight. Each target is capped at
    `max_copies` times the source's size, and the excess is redistributed to the other sources.
    Inclusion probabilities are proportional to `preference`, a positive value such as a quality
    score, which defaults to `log1p(size)`. The result is deterministic for the same rows and seed,
    regardless of partitioning.

    A null source is treated as a regular source, and sources without a weight get no copies. Rows
    with a null or zero size get no copies. Duplicate rows and rows with null ids count as separate
    documents. Other columns are preserved unless an output column has the same name. Empty input
    returns an empty DataFrame.
    """
    size = F.coalesce(F.col("size").cast("bigint"), F.lit(0))
    sampling_weight = F.log1p(size) if preference is None else preference
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "source", size), 12
    )
    rows = stored(
        pack_columns(
            docs,
            # Wrap the join key in a struct so that equality is null-safe.
            source=F.struct("source"),
            size=size,
            preference=F.greatest(sampling_weight.cast("double"), F.lit(1e-6)),
            random=(random_bits + 0.5) / 2.0**52,
            task=F.spark_partition_id(),
            position=F.monotonically_increasing_id(),
        )
    )
    plans = _build_source_plans(rows, weights, share, max_copies)
    ranked = _with_ranks(skew_safe_join(rows, plans, ["source"]))

    sort_key = F.struct(*(name for level in _ORDER for name in level))
    is_sampled = (sort_key < F.col("cut")) | (
        (sort_key == F.col("cut")) & F.col("cut_is_drawn")
    )
    copies = F.when(
        F.col("size") > 0, F.col("certain") + is_sampled.cast("int")
    ).otherwise(0)
    mixed = skew_safe_join(ranked, _sample_cutoffs(ranked, plans), ["source"], "left")
    return unpack_columns(
        mixed.withColumn("copies", copies), "source_size", "target", "copies"
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """Explode each row into `copies` rows, replacing `copies` with the 1-based copy number."""
    copy_numbers = F.sequence(F.lit(1), F.col("copies"))
    return mixed.filter(F.col("copies") > 0).withColumn(
        "copies", F.explode(copy_numbers)
    )


def _build_source_plans(
    rows: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target`, guaranteed copies (`certain`) and remaining sample `budget`."""
    size = F.col("source_size")
    weight = F.col("weight")
    # Sum as decimals so the result doesn't depend on aggregation order.
    mass = F.sum((F.col("preference") * F.col("size")).cast("decimal(28, 6)")).cast(
        "double"
    )
    source_weights = weights.groupBy(F.struct("source").alias("source")).agg(
        F.max(weight).alias("weight")
    )
    sources = stored(
        rows.groupBy("source")
        .agg(F.sum("size").alias("source_size"), mass.alias("mass"))
        .join(source_weights, "source", "left")
        .withColumn("weight", F.greatest(weight, F.lit(0)).cast("decimal(28, 12)"))
        .withColumn("cap", max_copies * size)
    )
    target = F.least(
        F.col("cap").cast("double"),
        _water_filling_level(sources, share) * weight.cast("double"),
    )
    full_copies = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0)).cast("int")
    plan_columns = alias_columns(
        target=target, certain=full_copies, budget=target - full_copies * size
    )
    return sources.select("source", "source_size", "mass", *plan_columns)


def _water_filling_level(sources: DataFrame, share: float) -> float:
    """Find the allocation per unit of weight at which the capped targets sum to the mix size.

    Each iteration redistributes the excess from capped sources until no more reach their cap.
    """
    level = 0.0
    while True:
        is_capped = F.col("cap") < level * F.col("weight").cast("double")
        sum_columns = (
            F.col("source_size"),
            F.when(is_capped, F.col("cap")),
            F.when(~is_capped, F.col("weight")),
        )
        total_size, capped_size, uncapped_weight = sources.agg(
            *map(F.sum, sum_columns)
        ).first()
        next_level = (
            (share * total_size - (capped_size or 0)) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _with_ranks(rows: DataFrame) -> DataFrame:
    """Add the Pareto `rank` (0 for guaranteed inclusion) and its `band` and `zone` buckets."""
    probability = F.try_divide(F.col("budget") * F.col("preference"), F.col("mass"))
    probability = F.least(F.greatest(probability, F.lit(1e-15)), F.lit(1.0))
    random, rank = F.col("random"), F.col("rank")
    ranked = rows.withColumn(
        "rank", random / (1 - random) * (1 - probability) / probability
    )
    band = F.floor(_BANDS_PER_LOG_UNIT * F.log(rank + 1e-300))
    return ranked.withColumns({"band": band, "zone": F.floor(band / _BANDS_PER_ZONE)})


def _sample_cutoffs(ranked: DataFrame, plans: DataFrame) -> DataFrame:
    """Find each source's `cut`: the sort key of the row at which its budget is exhausted."""
    rows = ranked.drop("budget")
    cutoffs = plans.select("source", "budget")
    join_keys = ["source"]
    for level in _ORDER:
        size = F.col("size")
        preceding_size = (
            F.sum(size).over(Window.partitionBy("source").orderBy(*level)) - size
        )
        cutoffs = stored(
            skew_safe_join(rows, cutoffs.drop("size"), join_keys)
            .groupBy(*join_keys, *level, "budget")
            .agg(F.sum(size).alias("size"))
            .withColumn("budget", F.col("budget") - preceding_size)
            .filter((F.col("budget") >= 0) & (F.col("budget") < size))
        )
        join_keys += level
    include_cutoff_row = 2 * F.col("budget") >= F.col("size")
    return cutoffs.select(
        "source",
        *alias_columns(cut=F.struct(*join_keys[1:]), cut_is_drawn=include_cutoff_row),
    )

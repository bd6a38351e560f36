"""Tests for source mixing against a plain Python reference that sorts each source."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gapwatch.llm import mixing, queries
from gapwatch.llm.mixing import assign_cyclic_weights, mix_sources, repeated
from tests.comparing import assert_same_rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_df, text, words_in

DOC_SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_redistributed_targets(sizes: Counter) -> dict:
    """Compute targets for cyclic weights 1, 2 and 3, redistributing until none exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    uncapped_weights = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(uncapped_weights.values())
        over_cap = [
            source
            for source, w in uncapped_weights.items()
            if scale * w > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def test_sample_is_prefix_of_pareto_order_per_source(spark):
    rng = random.Random(0)
    sources = ["big"] * 30 + ["Z", "a", "\uffff", "𝄞", None, "a", "b"] * 2 + ["c"]
    rows = [
        (n, rng.choice(sources), int(rng.lognormvariate(4, 1)) + 1) for n in range(3000)
    ]
    docs_df = make_df(spark, rows, DOC_SIZES_SCHEMA)
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(0), "doc_id", "source", "size"), 12
    )
    weights_df = assign_cyclic_weights(docs_df, (1, 2, 3))
    mixed_rows = mix_sources(
        docs_df.withColumn("random", (hash_bits + 0.5) / 2**52), weights_df
    ).collect()

    sizes = Counter()
    for row in mixed_rows:
        sizes[row.source] += row.size
    targets = compute_redistributed_targets(sizes)
    assert any(targets[source] == 3 * size for source, size in sizes.items())
    for source, target in targets.items():
        source_rows = [row for row in mixed_rows if row.source == source]
        base_copies, remaining_budget = divmod(target, sizes[source])
        scale = remaining_budget / sum(
            row.size * math.log1p(row.size) for row in source_rows
        )

        def compute_pareto_rank(row, scale=scale) -> float:
            probability = min(max(scale * math.log1p(row.size), 1e-15), 1)
            return row.random / (1 - row.random) * (1 - probability) / probability

        for row in sorted(source_rows, key=compute_pareto_rank):
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.copies == base_copies + (2 * remaining_budget >= row.size)
            remaining_budget -= row.size
    repartitioned_mix_df = mix_sources(docs_df.repartition(7), weights_df).select(
        "doc_id", "copies"
    )
    assert_same_rows(
        repartitioned_mix_df, [(row.doc_id, row.copies) for row in mixed_rows]
    )


def test_inclusion_probability_is_proportional_to_preference(spark):
    rows = [(n, "s", 10, 1 + 2 * (n % 2)) for n in range(8000)]
    docs_df = make_df(spark, rows, f"{DOC_SIZES_SCHEMA}, liking int")
    weights_df = make_df(spark, [("s", 1.0)], WEIGHTS_SCHEMA)
    mixed_df = mix_sources(docs_df, weights_df, share=1.4, preference=F.col("liking"))
    mean_copies = dict(mixed_df.groupBy("liking").agg(F.avg("copies")).collect())
    assert mean_copies == {
        1: pytest.approx(1.2, abs=0.02),
        3: pytest.approx(1.6, abs=0.02),
    }
    assert repeated(mixed_df).select("doc_id", "copies").distinct().count() == 11_200


@pytest.mark.parametrize("budget", [0.0, 1.0, 5000.0, 9999.0])
def test_rank_bands_are_not_skewed_for_any_budget(spark, budget):
    plan_columns = {
        "budget": F.lit(budget),
        "mass": F.lit(10_000.0),
        "preference": F.lit(1.0),
    }
    ranked_df = mixing._with_ranks(
        spark.range(10_000).withColumns({**plan_columns, "random": F.rand(0)})
    )
    assert ranked_df.groupBy("band").count().filter("count > 20").isEmpty()


def test_handles_duplicate_rows_missing_weights_and_column_name_collisions(spark):
    rows = [(None, "same", 10)] * 100 + [
        (1, None, 100),
        (2, None, None),
        (3, "unweighted", 100),
    ]
    docs_df = make_df(spark, rows, DOC_SIZES_SCHEMA).withColumns(
        {"rank": F.lit("x"), "target": F.lit("y")}
    )
    weights_df = make_df(
        spark, [("same", 1.0), (None, 5.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    mixed_df = (
        mix_sources(docs_df, weights_df)
        .groupBy("doc_id", "rank", "target")
        .agg(F.sum("copies"))
    )
    expected = [
        (None, "x", 900.0, 90),
        (1, "x", 300.0, 3),
        (2, "x", 300.0, 0),
        (3, "x", 0.0, 0),
    ]
    assert_same_rows(mixed_df, expected)


@pytest.mark.parametrize("rows", [[], [(1, "s", 0), (2, None, None)]])
def test_empty_or_zero_size_input_yields_no_copies(spark, rows):
    docs_df = make_df(spark, rows, DOC_SIZES_SCHEMA)
    mixed_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, (1, 2)))
    assert_same_rows(mixed_df, [(*row, 0, 0.0, 0) for row in rows])


def test_query_counts_words_and_meets_targets_within_half_max_document_size(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, text(0, 100_000), *(text(n, n) for n in range(900))]
    rows = [(n, body, f"s{n % 7}" if n % 8 else None) for n, body in enumerate(texts)]
    make_df(spark, rows, f"{DOCS_SCHEMA}, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    mixed_df = queries.source_mix(spark, str(tmp_path))
    assert [dtype for _, dtype in mixed_df.dtypes[:5]] == ["bigint"] * 3 + [
        "double",
        "bigint",
    ]
    assert_same_rows(
        mixed_df.select("doc_id", "size"), [(n, len(words_in(t))) for n, t, _ in rows]
    )
    assert mixed_df.filter("taken IS NULL OR taken > 3 * size").isEmpty()
    source_stats = (
        mixed_df.groupBy("source", "target")
        .agg(F.sum("taken"), F.max("size"))
        .collect()
    )
    assert all(
        abs(sampled_size - target) <= max_size / 2
        for _, target, sampled_size, max_size in source_stats
    )

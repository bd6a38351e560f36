"""Tests for the similarity join, connected components and relational helpers against brute force."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations, permutations
from random import Random

import pytest

from gapwatch.functions.text import schema_of
from gapwatch.operators import co_failures
from gapwatch.operators.components import connected_components
from gapwatch.operators.nearest_sets import find_nearest_sets
from gapwatch.operators.relational import skew_safe_join, salted_join, with_positions
from gapwatch.operators.set_similarity import SimilarityThreshold, find_similar_sets
from gapwatch.plans.patterns.queries import approx_similar_tables
from tests import brute_force
from tests.builders import make_check, checks, make_df
from tests.comparing import assert_same_rows


def jaccard(set_a: set, set_b: set) -> Fraction:
    return Fraction(len(set_a & set_b), len(set_a | set_b))


def generate_similar_sets(rng: Random, count: int) -> list[set[int]]:
    """Generate sets of widely varying sizes by randomly perturbing a few base sets."""
    base_sets = [
        set(rng.sample(range(90), size)) for size in (1, 3, 4, 6, 9, 15, 30, 60, 90)
    ]
    return [
        {day for day in rng.choice(base_sets) if rng.random() < 0.8}
        | {rng.randrange(90)}
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("likeness", "width"),
    [
        (co_failures.SHARED_SOURCE_THRESHOLD, 3),
        (co_failures.CROSS_SCHEMA_THRESHOLD, 6),
        (SimilarityThreshold(Fraction(1, 4), min_shared=1), 2),
    ],
)
def test_similar_sets_match_brute_force(spark, likeness, width):
    sets = {
        f"{n:03}": (str(n % 2), days)
        for n, days in enumerate(generate_similar_sets(Random(8), 200))
    }
    rows = [(name, scope, sorted(days)) for name, (scope, days) in sets.items()]
    sets_df = make_df(spark, "set_id string, scope string, days array<int>", rows)
    pairs_df = find_similar_sets(sets_df, likeness, width)
    expected = [
        (a, b, len(days_a & days_b))
        for (a, (scope_a, days_a)), (b, (scope_b, days_b)) in combinations(
            sets.items(), 2
        )
        if scope_a == scope_b
        and len(days_a & days_b) >= likeness.min_shared
        and jaccard(days_a, days_b) >= likeness.min_similarity
    ]
    pairs = [
        (*sorted((row.set_a, row.set_b)), row.shared_days) for row in pairs_df.collect()
    ]
    assert len(expected) > 200
    assert_same_rows(pairs, expected)


@pytest.mark.parametrize("crowd", [8, 1000])
def test_nearest_sets_match_brute_force_regardless_of_bucket_size(spark, crowd):
    rng = Random(4)
    threshold = co_failures.CROSS_SCHEMA_THRESHOLD
    near_duplicates = [
        {*rng.sample(range(8), 7), *rng.sample(range(8, 50), rng.randint(1, 3))}
        for _ in range(300)
    ]
    sets = {
        f"{rng.choice('AAAABC')}.{i}": days
        for i, days in enumerate(near_duplicates + generate_similar_sets(rng, 100))
    }
    similarities_by_set = brute_force.group_by_key(
        (name, jaccard(days, other_days))
        for (name, days), (other_name, other_days) in permutations(sets.items(), 2)
        if name[0] != other_name[0]
        and len(days & other_days) >= threshold.min_shared
        and jaccard(days, other_days) >= threshold.min_similarity
    )
    rows = [(name, "", sorted(days)) for name, days in sets.items()]
    sets_df = make_df(spark, "set_id string, scope string, days array<int>", rows)
    results = find_nearest_sets(sets_df, threshold, schema_of, crowd).collect()
    assert sorted(row.set_id for row in results) == sorted(similarities_by_set)
    for name, similarity, neighbour in results:
        assert name[0] != neighbour[0]
        assert jaccard(sets[name], sets[neighbour]) == max(similarities_by_set[name])
        assert similarity == float(max(similarities_by_set[name]))


@pytest.mark.parametrize("edges_per_task", [20, 1000])
def test_connected_components_labels_chain_star_and_pair(spark, edges_per_task):
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    star = [("star", f"star{n}") for n in range(100)]
    edges_df = make_df(
        spark, "source string, target string", [*chain, *star, ("pair1", "pair2")]
    )
    labels = connected_components(edges_df.repartition(8), edges_per_task).collect()
    members_by_label = brute_force.group_by_key(
        (label, node[:4]) for node, label in labels
    )
    assert_same_rows(
        members_by_label.values(), [["chai"] * 301, ["star"] * 101, ["pair"] * 2]
    )


def test_tables_with_identical_failure_days_form_one_group(spark):
    days = [date(2024, 3, 1) + timedelta(days=n) for n in range(3)]
    table_names = [f"S.T{n:04}" for n in range(3000)]
    rows = [
        make_check(name, "ERROR_DATA", f"{day} 07:00:00")
        for name in table_names
        for day in days
    ]
    groups_df = co_failures.find_co_failure_groups(checks(spark, *rows)).drop(
        "tbl_name"
    )
    assert_same_rows(groups_df, [("S.T0000", 3000, 2999)] * 3000)


def test_grouping_near_duplicates_materialises_rows_per_table_not_per_edge(
    spark, monkeypatch
):
    day_pairs = list(combinations(range(10, 45), 2))
    rows = [
        make_check(
            f"S.T{i:03}",
            "ERROR_DATA",
            f"{date(2024, 1, 1) + timedelta(days=day)} 07:00:00",
        )
        for i, extra_days in enumerate(day_pairs)
        for day in (*range(10), *extra_days)
    ]
    original_stored = co_failures.stored
    row_counts = []

    def stored_spy(df):
        row_counts.append((stored_df := original_stored(df)).count())
        return stored_df

    monkeypatch.setattr(co_failures, "stored", stored_spy)
    groups_df = co_failures.find_co_failure_groups(checks(spark, *rows)).drop(
        "tbl_name"
    )
    assert_same_rows(
        groups_df, [("S.T000", len(day_pairs), len(day_pairs) - 1)] * len(day_pairs)
    )
    assert max(row_counts) <= 4 * len(day_pairs)


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_approx_similar_tables_returns_nearest_neighbour_per_table(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    error_days_by_table = brute_force.group_by_key(
        (c.name, c.day)
        for c in brute_force.read_checks(data_dir)
        if c.status == "ERROR_DATA"
    )
    histories = {
        name: set(days)
        for name, days in error_days_by_table.items()
        if len(set(days)) >= 5
    }
    neighbours = {
        name: {
            other_name: similarity
            for other_name, other_days in histories.items()
            if brute_force.get_schema_name(other_name)
            != brute_force.get_schema_name(name)
            and (similarity := jaccard(days, other_days)) >= Fraction(3, 5)
        }
        for name, days in histories.items()
    }
    results = approx_similar_tables(spark, data_dir).collect()
    assert (
        sorted(row.tbl_name for row in results)
        == sorted(filter(neighbours.get, neighbours))
        != []
    )
    for name, other_name, similarity in results:
        assert (
            similarity
            == float(neighbours[name][other_name])
            == float(max(neighbours[name].values()))
        )


def test_salted_join_matches_plain_join_on_skewed_key(spark):
    rows = [("hot" if n % 3 else f"cold{n % 5}", n) for n in range(60)] + [(None, 60)]
    left_df, right_df = (
        make_df(spark, f"key string, {side} bigint", rows) for side in "ab"
    )
    assert_same_rows(
        salted_join(left_df, right_df, "key", rows_per_slice=7),
        left_df.join(right_df, "key"),
    )


def test_skew_safe_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_safe_join(
            spark.range(3), spark.range(3).selectExpr("CAST(id AS INT) AS id"), ["id"]
        )


def test_positions_are_cumulative_across_bands(spark):
    rng = Random(2)
    histogram = Counter((rng.choice("xy"), rng.randrange(100)) for _ in range(300))
    rows = [(*key, count) for key, count in histogram.items()]
    histogram_df = make_df(
        spark, "key string, value bigint, count bigint", [*rows, ("x", None, 5)]
    )
    for row in (
        with_positions(histogram_df, "key", "value", band_width=7).dropna().collect()
    ):
        value_counts = [(value, count) for key, value, count in rows if key == row.key]
        assert row.position == sum(
            count for value, count in value_counts if value <= row.value
        )
        assert row.total == sum(count for _, count in value_counts)

"""Tests for Order MinHash, alignment and near-duplicate clustering against brute force."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gapwatch.llm import near_dedup, queries
from gapwatch.llm.near_dedup import drop_near_duplicates, with_duplicate_clusters
from gapwatch.llm.order_minhash import Shingles, is_within_edit_distance
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    generate_words,
    text,
    words_in,
)


def edit_distance(first: Sequence, second: Sequence) -> int:
    codes = {item: code for code, item in enumerate({*first, *second})}
    second_codes = np.array([codes[item] for item in second])
    columns = np.arange(len(second) + 1)
    row = columns
    for item in first:
        row = np.append(
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + (second_codes != codes[item])),
        )
        row = np.minimum.accumulate(row - columns) + columns
    return int(row[-1])


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    """Return each row's document ID, cluster ID and cluster size by comparing all pairs."""
    shingles = [
        [tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))]
        for words in (words_in(body) for _, body in rows)
    ]
    shingle_sets = list(map(set, shingles))
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if b in clusters[a] or shingle_sets[a].isdisjoint(shingle_sets[b]):
            continue
        max_length = max(len(shingles[a]), len(shingles[b]))
        overlap = sum(shingle in shingle_sets[b] for shingle in shingles[a])
        if (
            2 * overlap > max_length
            and 5 * edit_distance(shingles[a], shingles[b]) <= max_length
        ):
            merged = clusters[a] | clusters[b]
            for index in merged:
                clusters[index] = merged
    return [
        (
            doc_id,
            min({rows[index][0] for index in cluster} - {None}, default=None),
            len(cluster),
        )
        for (doc_id, _), cluster in zip(rows, clusters, strict=True)
    ]


def estimate_sketch_similarity(first: list[str], second: list[str]) -> float:
    sketches = Shingles.of(pa.array([" ".join(first), " ".join(second)]), 5).sketches(
        2000, 3
    )
    return np.mean(sketches[0] == sketches[1])


@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2, st.integers(0, 15))
@settings(deadline=None, max_examples=500)
def test_banded_alignment_matches_full_edit_distance(first, second, max_edits):
    actual = is_within_edit_distance(
        np.array(first, np.uint64), np.array(second, np.uint64), max_edits
    )
    assert actual == (edit_distance(first, second) <= max_edits)


@pytest.mark.parametrize("period", [1, 7, 5000])
def test_alignment_is_exact_for_long_and_periodic_sequences(period):
    first = (np.arange(2000) % period + 10).astype(np.uint64)
    second = np.insert(np.delete(first, [3, 700, 701]), [300, 1500], 9)
    distance = edit_distance(first.tolist(), second.tolist())
    assert is_within_edit_distance(
        first, second, distance
    ) and not is_within_edit_distance(first, second, distance - 1)


def test_sketches_are_sensitive_to_order_and_repetition():
    words = generate_words(1, 1000)
    reordered = [
        word for start in range(900, -1, -100) for word in words[start : start + 100]
    ]
    assert estimate_sketch_similarity(words, words[:900]) == pytest.approx(
        0.9**3, abs=0.05
    )
    assert estimate_sketch_similarity(words, reordered) < 0.05
    assert estimate_sketch_similarity(words[:50], words[:50] * 4) < 0.05


@pytest.fixture(scope="module")
def planted() -> list[tuple]:
    base_words = generate_words(1, 200)
    chain_words = generate_words(2, 600)
    shared_prefix = text(3, 120)
    long_words = generate_words(4, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "one\n",
        # Variants of one document on both sides of the similarity threshold.
        *(
            " ".join(apply_random_edits(base_words, seed, 1 + seed % 11))
            for seed in range(70)
        ),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 400, 15)),
        " ".join(base_words[100:] + base_words[:100]),
        # Distinct documents whose shared prefix causes bucket collisions, plus a few near duplicates.
        *(f"{shared_prefix} {text(100 + n, 40)}" for n in range(50)),
        *(f"{shared_prefix} {text(100 + n, 10)} {text(300 + n, 30)}" for n in range(8)),
        " ".join(long_words),
        " ".join(apply_random_edits(long_words, 5, 200)),
    ]
    duplicate = (900, text(6, 30))
    return [
        *enumerate(texts),
        duplicate,
        duplicate,
        (None, duplicate[1]),
        (None, text(7, 30)),
        (0, text(8, 9)),
    ]


def test_clusters_match_brute_force(spark, planted):
    clusters_df = with_duplicate_clusters(make_df(spark, planted)).drop("text")
    assert_same_rows(clusters_df, brute_force_clusters(planted))


def test_deduplication_keeps_exactly_one_row_per_cluster(spark, planted):
    row_counts = Counter(
        (cluster_id, size) for _, cluster_id, size in brute_force_clusters(planted)
    )
    expected = [
        (min_id,)
        for (min_id, size), count in row_counts.items()
        for _ in range(count // size)
    ]
    deduplicated_rows = drop_near_duplicates(make_df(spark, planted)).collect()
    assert_same_rows([(row.doc_id,) for row in deduplicated_rows], expected)
    assert set(map(tuple, deduplicated_rows)) <= set(planted)


def test_documents_just_below_threshold_do_not_cause_pair_explosion(spark, monkeypatch):
    rows = [
        (seed, " ".join(apply_random_edits(generate_words(1, 300), seed, 11)))
        for seed in range(500)
    ]
    original_fn = near_dedup._pairs_across_components
    pair_counts = []

    def record_pair_count(*args):
        pair_counts.append((pairs_df := original_fn(*args)).count())
        return pairs_df

    monkeypatch.setattr(near_dedup, "_pairs_across_components", record_pair_count)
    assert (
        with_duplicate_clusters(make_df(spark, rows)).filter("class_size = 1").count()
        > 450
    )
    assert pair_counts[0] < len(rows)


def test_handles_column_name_collisions_and_empty_input(spark):
    conflicting_columns = {
        name: F.lit(name) for name in ("digest", "identity", "class_id")
    }
    docs_df = make_df(spark, [(1, "a b"), (2, "a  b")]).withColumns(conflicting_columns)
    row = with_duplicate_clusters(docs_df).filter("doc_id = 2").first()
    assert (row.digest, row.identity, row.class_id, row.class_size) == (
        "digest",
        "identity",
        1,
        2,
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), [(1, "a b", "digest", "identity", "class_id")]
    )
    assert with_duplicate_clusters(make_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, cluster_id) for doc_id, cluster_id, _ in brute_force_clusters(rows)
    ]
    assert_same_rows(queries.near_duplicate_clusters(spark, sample_dir), expected)

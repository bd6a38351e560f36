"""Tests for the FM-index and substring deduplication against brute-force references."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gapwatch.llm import queries, sql, substring_dedup
from gapwatch.llm.arrays import lengths_to_offsets
from gapwatch.llm.fm_index import FMIndex, WaveletTree
from gapwatch.llm.substring_dedup import remove_repeated_passages
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    generate_words,
    text,
    words_in,
)


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    ngram_counts = Counter(
        ngram for _, content in rows for ngram in get_ngrams(words_in(content))
    )
    results = []
    for doc_id, content in rows:
        words = words_in(content)
        starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        intervals = zip(
            sorted(i for i in removed_indices if i - 1 not in removed_indices),
            sorted(i + 1 for i in removed_indices if i + 1 not in removed_indices),
            strict=True,
        )
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append(
            (
                doc_id,
                content,
                len(words),
                len(removed_indices),
                list(intervals),
                kept_text,
            )
        )
    return results


def test_wavelet_tree_rank_on_skewed_sequence():
    rng = np.random.default_rng(0)
    sequence = np.unique(rng.zipf(1.5, 5000), return_inverse=True)[1]
    symbols = rng.choice(sequence, 500)
    positions = rng.integers(0, 5001, (2, 500))
    expected = [
        [np.sum(sequence[:p] == s) for s, p in zip(symbols, row)] for row in positions
    ]
    assert WaveletTree(sequence).rank(symbols, positions).tolist() == expected


@given(
    st.lists(st.text("abc", min_size=1, max_size=25), min_size=1, max_size=5),
    st.integers(1, 3),
)
@settings(deadline=None)
def test_matching_statistics_returns_longest_match_lengths(texts, min_count):
    def encode(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.unique(list("".join(strings)), return_inverse=True)[1]
        return symbols, lengths_to_offsets(
            np.array([len(string) for string in strings])
        )

    def count_occurrences(pattern: str) -> int:
        return sum(
            content.startswith(pattern, i)
            for content in texts
            for i in range(len(content))
        )

    query_texts = texts + [content[::-1] for content in texts]
    expected = [
        sum(
            count_occurrences(query[i:end]) >= min_count
            for end in range(i + 1, len(query) + 1)
        )
        for query in query_texts
        for i in range(len(query))
    ]
    index = FMIndex(*encode(texts))
    actual = index.matching_statistics(
        *encode(query_texts), np.full(len(query_texts), min_count)
    )
    assert actual.tolist() == expected


@pytest.mark.parametrize("crowd", [2, 64])
def test_injected_duplicates_and_edge_cases_match_brute_force(spark, crowd):
    passage = text(1, 35)
    short_passage = text(2, 34)
    long_doc_words = generate_words(3, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{text(10 + n, 50)} a{n} {passage} b{n} {text(90 + n, n)}"
            for n in range(70)
        ),
        *(f"{text(200 + n, 40)} c{n} {short_passage} d{n}" for n in range(3)),
        passage.replace(" ", "\n\t"),
        passage.upper(),
        f"{text(4, 40)} between {text(4, 40)}",
        "echo " * 35,
        "ho " * 36,
        "tick tock " * 400,
        " ".join(long_doc_words),
        " ".join(apply_random_edits(long_doc_words, 5, 900)),
    ]
    duplicate_row = (500, text(6, 60))
    unique_text = text(7, 60)
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (500, unique_text),
        (None, passage),
        (None, text(8, 40)),
    ]
    deduped_df = remove_repeated_passages(make_df(spark, rows), crowd=crowd)
    assert_same_rows(deduped_df, brute_force_dedup(rows, 35))


@pytest.mark.parametrize("window", [1, 12])
def test_random_texts_from_two_word_vocabulary_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(70))) + f" end{n}")
        for n in range(60)
    ]
    deduped_df = remove_repeated_passages(make_df(spark, rows), window, crowd=6)
    assert_same_rows(deduped_df, brute_force_dedup(rows, window))


def test_shards_are_bounded_and_never_split_a_partition_key():
    partition_keys = np.repeat(np.arange(100), 70)
    passages = pa.table(
        {"home": partition_keys, "text": ["word " * 200] * len(partition_keys)}
    )
    shards = list(substring_dedup._group_into_shards(passages.to_batches(333)))
    assert len(shards) > 2 and sum(map(len, shards)) == len(partition_keys)
    assert sum(len(shard["home"].unique()) for shard in shards) == 100


def test_handles_column_collisions_and_empty_input(spark):
    extra_columns = {name: F.lit(name) for name in ("owner", "row", "runs", "n_words")}
    docs_df = make_df(spark, [(1, "a b c"), (2, "a b d")]).withColumns(extra_columns)
    row = remove_repeated_passages(docs_df, window=2).filter("doc_id = 1").first()
    assert (row.owner, row.row, row.runs) == ("owner", "row", "runs")
    assert (row.n_words, row.kept_text) == (3, "c")
    assert remove_repeated_passages(make_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.repeated_passages(spark, sample_dir)
    assert assert_matches_sql(result_df, sql.REPEATED_PASSAGES, sample_dir)

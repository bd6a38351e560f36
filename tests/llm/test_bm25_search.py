"""Tests for BM25 search against a brute-force reference that scores every document."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from gapwatch.llm import queries, sql
from gapwatch.llm.bm25_search import search
from gapwatch.llm.inverted_index import BM25, SCORE_UNIT, BlockMaxIndex, shards
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, text

QUERIES_SCHEMA = "query_id string, text string"


def brute_force_search(
    docs: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    def count_terms(body: str | None) -> Counter:
        return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (body or "").lower()))

    doc_terms = [(doc_id, count_terms(body)) for doc_id, body in docs]
    doc_freq = Counter(term for _, terms in doc_terms for term in terms)
    mean_length = sum(terms.total() for _, terms in doc_terms) / len(doc_terms)

    def score(query: Counter, terms: Counter) -> float:
        quantized_score = 0
        norm = 1.2 * (0.25 + 0.75 * terms.total() / mean_length)
        for term in query.keys() & terms.keys():
            idf = math.log(
                1 + (len(doc_terms) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            impact = idf * terms[term] * 2.2 / (terms[term] + norm)
            quantized_score += query[term] * math.ceil(impact / SCORE_UNIT)
        return quantized_score * SCORE_UNIT

    results = []
    for query_id, body in query_rows:
        query = count_terms(body)
        hits = [
            (doc_id, value)
            for doc_id, terms in doc_terms
            if (value := score(query, terms))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results += [
            (query_id, rank, *hit) for rank, hit in enumerate(hits[:k], start=1)
        ]
    return results


@pytest.mark.parametrize(
    ("k", "bounds"),
    [(10, {}), (3, {"terms_per_block": 500, "postings_per_shard": 1000})],
)
def test_search_matches_brute_force(spark, k, bounds):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *(text(n, rng.choice([5, 40, 200])) for n in range(600))]
    texts += [text(1, 40)] * 30 + [text(2, 150_000) + " needle"]
    docs = [
        *enumerate(texts),
        (None, "Twin, twin!"),
        (-4, "twin TWIN"),
        (-4, "twin TWIN"),
    ]
    rng.shuffle(docs)
    query_rows = [(f"q{n}", text(n, rng.choice([1, 3, 40, 200]))) for n in range(25)]
    query_rows += [(None, body) for body in EDGE_CASE_TEXTS] + [
        ("ties", text(1, 40)),
        ("none", "unheard"),
    ]
    query_rows += [("twin", "twin needle")] * 2
    corpus_df = make_df(spark, docs).withColumns({"score": F.lit(1), "query": F.lit(2)})
    result_df = search(
        corpus_df,
        make_df(spark, query_rows, QUERIES_SCHEMA).withColumn("terms", F.lit(3)),
        k,
        **bounds,
    )
    assert_same_rows(result_df, brute_force_search(docs, query_rows, k))


def test_pruning_skips_most_postings_of_common_terms():
    rare_suffixes = {n: " rare" * (1 + n % 7) for n in range(0, 4000, 100)}
    texts = [f"the of and {text(n, 30)}{rare_suffixes.get(n, '')}" for n in range(4000)]
    (shard,) = shards([pa.record_batch({"doc_id": range(4000), "text": texts})], 10**6)
    ((_, query),) = next(
        shards([pa.record_batch({"doc_id": [0], "text": ["the of rare"]})], 99)
    )
    doc_freqs = np.array(
        [sum((b.terms == term).sum() for _, b in shard) for term in query.terms]
    )
    model = BM25(4000, 33 * 4000)
    index = BlockMaxIndex(shard, query.terms, model.idf(doc_freqs), model)
    ids, _ = index.search(np.arange(3), np.ones(3), 5, 0.0)
    assert len(ids) >= 5 and all(ids % 100 == 0)
    assert index.postings_read < doc_freqs.sum() / 20


def test_empty_inputs_return_no_results(spark):
    assert (
        search(
            make_df(spark, []), make_df(spark, [("q", "a")], QUERIES_SCHEMA)
        ).collect()
        == []
    )
    assert (
        search(make_df(spark, [(1, "a")]), make_df(spark, [], QUERIES_SCHEMA)).collect()
        == []
    )
    assert (
        search(
            make_df(spark, [(1, None)]), make_df(spark, [("q", None)], QUERIES_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert assert_matches_sql(
        queries.best_matches(spark, sample_dir), sql.BEST_MATCHES, sample_dir
    )

"""Exact BM25 top-k search with minimal shuffling of the corpus.

A first pass computes global corpus statistics so that scores are comparable across shards. Queries
are then broadcast in blocks of bounded size. Each task indexes its documents shard by shard and
returns its local top k per query, and these are merged into the exact global top k.

The corpus is searched in rounds, each much larger than all earlier rounds combined. A round uses
the current k-th best scores as thresholds, so it returns about as few hits as the first regardless
of its task count. Only the early rounds, 1/16 of the corpus, are shuffled to fill whole shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.llm import arrays, frames
from gapwatch.llm.columns import alias_columns, text_or_empty
from gapwatch.llm.inverted_index import BM25, SCORE_UNIT, BlockMaxIndex, shards
from gapwatch.llm.term_counts import TermCounts
from gapwatch.operators.relational import with_positions
from gapwatch.sources.datasets import empty_dataframe
from gapwatch.workspace import create_scratch_dir, stored

_NULL_ID = np.iinfo(np.int64).max
_HITS_SCHEMA = "query bigint, doc_id bigint, score double"
_ROUND_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class _QueryBlock:
    """Queries encoded as indices into a shared `vocabulary`, weighted by term frequency."""

    numbers: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    vocabulary: np.ndarray
    idf: np.ndarray


def search(
    docs_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    terms_per_block: int = 2_000_000,
    postings_per_shard: int = 1_500_000,
) -> DataFrame:
    """Return the top `k` documents per query as `query_id`, `rank`, `doc_id` and `score`.

    `docs_df` needs an integer `doc_id` and `text`; `queries_df` needs `query_id` and `text`. Terms
    are lowercased runs of letters, marks and digits, and query terms are weighted by frequency.
    A broadcast holds fewer than `terms_per_block` terms plus those of one query, and a task holds
    one shard at a time. Neither limit affects the result.

    Ties are broken by ascending ID, nulls last. Only documents that share a term with the query are
    returned, so null and empty texts never match, though they are included in the document count.
    Duplicate rows are treated as separate documents or queries. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = docs_df.sparkSession
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID))
    corpus_df = docs_df.select(
        *alias_columns(doc_id=doc_id, text=text_or_empty("text"))
    )
    stats_df = stored(_corpus_statistics(corpus_df, postings_per_shard))
    totals = stats_df.filter(F.isnull("term")).drop("term").first()
    doc_count, total_length, shard_count = totals or (0, 0, 1)
    model = BM25(doc_count, total_length, k1, b)
    query_terms_df = stored(_query_terms(queries_df))
    block_ranges = _query_block_ranges(query_terms_df, terms_per_block)

    hits_dir = create_scratch_dir(spark, "search-hits")
    for first_query, last_query in block_ranges:
        block_df = query_terms_df.filter(
            F.col("query").between(first_query, last_query)
        )
        broadcast_block = spark.sparkContext.broadcast(
            _collect_query_block(block_df, stats_df, model)
        )
        top_k_df = empty_dataframe(spark, f"{_HITS_SCHEMA}, rank int")
        for round_df in _split_into_rounds(corpus_df, shard_count):
            thresholds = _score_thresholds(top_k_df, broadcast_block.value, k)
            hits_df = _top_k_per_task(
                round_df, broadcast_block, thresholds, model, k, postings_per_shard
            )
            top_k_df = stored(_global_top_k(hits_df.union(top_k_df.drop("rank")), k))
        top_k_df.write.mode("append").parquet(hits_dir)
        broadcast_block.destroy()
    return (
        spark.read.schema(f"{_HITS_SCHEMA}, rank int")
        .parquet(hits_dir)
        .join(query_terms_df.select("query", "query_id"), "query")
        .select(
            "query_id",
            "rank",
            F.nullif("doc_id", F.lit(_NULL_ID)).alias("doc_id"),
            "score",
        )
    )


def _corpus_statistics(corpus_df: DataFrame, postings_per_shard: int) -> DataFrame:
    """Compute document frequency per term, plus a row of corpus totals with a null `term`."""
    column_names = ["term", "documents", "length", "shards"]

    def compute_shard_stats(batches: frames.Batches) -> frames.Batches:
        for shard in shards(batches, postings_per_shard):
            doc_freqs = pc.value_counts(
                pa.chunked_array([term_counts.terms for _, term_counts in shard])
            )
            doc_lengths = np.concatenate(
                [term_counts.lengths for _, term_counts in shard]
            )
            yield pa.record_batch(
                [*doc_freqs.flatten(), *[pa.nulls(len(doc_freqs))] * 2], column_names
            )
            yield pa.record_batch(
                [[None], [len(doc_lengths)], [doc_lengths.sum()], [1]], column_names
            )

    counts_df = frames.map_batches(
        corpus_df,
        compute_shard_stats,
        ", ".join(f"{name} bigint" for name in column_names),
    )
    return counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[1:])
    )


def _query_terms(queries_df: DataFrame) -> DataFrame:
    """Count each query's terms and add a surrogate key that is stable only once materialized."""

    def count_terms(batch: pa.RecordBatch) -> pa.StructArray:
        term_counts = TermCounts.of(batch["text"])
        return arrays.make_struct_array(
            terms=arrays.make_list_array(term_counts.terms, term_counts.bounds),
            counts=arrays.make_list_array(term_counts.counts, term_counts.bounds),
        )

    schema = "terms array<bigint>, counts array<int>"
    counts_df = frames.with_computed_columns(
        queries_df, count_terms, schema, text=text_or_empty("text")
    )
    query_key = F.monotonically_increasing_id().alias("query")
    return counts_df.select(query_key, "query_id", "terms", "counts")


def _query_block_ranges(
    query_terms_df: DataFrame, terms_per_block: int
) -> list[tuple[int, int]]:
    """Return the first and last query key of each block."""
    sizes_df = query_terms_df.select(
        F.lit(0).alias("all"), "query", (F.size("terms") + 1).alias("count")
    )
    block_id = F.floor((F.col("position") - F.col("count")) / terms_per_block)
    blocks = with_positions(sizes_df, "all", "query").groupBy(block_id)
    return [row[1:] for row in blocks.agg(F.min("query"), F.max("query")).collect()]


def _collect_query_block(
    block_df: DataFrame, stats_df: DataFrame, model: BM25
) -> _QueryBlock:
    vocabulary_df = block_df.select(F.explode("terms").alias("term")).distinct()
    term_stats = (
        vocabulary_df.join(stats_df, "term", "left")
        .select("term", "documents")
        .toArrow()
    )
    queries = block_df.select("query", "terms", "counts").toArrow()
    terms, offsets = arrays.flatten_lists(queries["terms"].combine_chunks())
    return _QueryBlock(
        numbers=queries["query"].to_numpy(),
        bounds=offsets,
        terms=pc.index_in(terms, term_stats["term"].combine_chunks()).to_numpy(),
        weights=pc.list_flatten(queries["counts"]).to_numpy(),
        vocabulary=term_stats["term"].to_numpy(),
        idf=model.idf(term_stats["documents"].fill_null(0).to_numpy()),
    )


def _split_into_rounds(corpus_df: DataFrame, shard_count: int) -> Iterator[DataFrame]:
    """Split the corpus by hash into rounds of increasing size, starting with a few shards."""
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(shard_count))
    start = 0
    for exponent in range(int(math.log(shard_count, _ROUND_GROWTH_FACTOR)), 0, -1):
        end = shard_count // _ROUND_GROWTH_FACTOR**exponent
        yield corpus_df.filter((bucket >= start) & (bucket < end)).repartition(
            end - start
        )
        start = end
    yield corpus_df.filter(bucket >= start)


def _score_thresholds(top_k_df: DataFrame, queries: _QueryBlock, k: int) -> np.ndarray:
    """Return the minimum score needed to enter each query's top `k`, in units of `SCORE_UNIT`."""
    kth_hits = top_k_df.filter(F.col("rank") == k).toArrow()
    row_indices = pc.index_in(queries.numbers, kth_hits["query"].combine_chunks())
    return kth_hits["score"].take(row_indices).fill_null(0).to_numpy() / SCORE_UNIT


def _top_k_per_task(
    corpus_df: DataFrame,
    broadcast_block: Broadcast[_QueryBlock],
    thresholds: np.ndarray,
    model: BM25,
    k: int,
    postings_per_shard: int,
) -> DataFrame:
    def search_partition(batches: frames.Batches) -> frames.Batches:
        queries = broadcast_block.value
        top_ids = np.zeros((len(queries.numbers), k), dtype=np.int64)
        top_scores = np.zeros(top_ids.shape)

        def update_top_k(index: BlockMaxIndex) -> None:
            for query_idx, (start, end) in enumerate(pairwise(queries.bounds.tolist())):
                terms = queries.terms[start:end]
                weights = queries.weights[start:end].astype(float)
                threshold = max(thresholds[query_idx], top_scores[query_idx, -1])
                ids, scores = index.search(terms, weights, k, threshold)
                ids = np.append(top_ids[query_idx], ids)
                scores = np.append(top_scores[query_idx], scores)
                order = np.lexsort((ids, -scores))[:k]
                top_ids[query_idx], top_scores[query_idx] = ids[order], scores[order]

        for shard in shards(batches, postings_per_shard):
            update_top_k(BlockMaxIndex(shard, queries.vocabulary, queries.idf, model))
        hit_indices = np.nonzero(top_scores)
        columns = [
            queries.numbers[hit_indices[0]],
            top_ids[hit_indices],
            top_scores[hit_indices] * SCORE_UNIT,
        ]
        yield pa.record_batch(columns, ["query", "doc_id", "score"])

    return frames.map_batches(corpus_df, search_partition, _HITS_SCHEMA)


def _global_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    )
    return hits_df.withColumn("rank", rank).filter(F.col("rank") <= k)

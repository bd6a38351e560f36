"""Predefined queries that each apply one corpus operator to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm import (
    bm25_search,
    mixing,
    near_dedup,
    piece_encoding,
    quality,
    secret_scan,
    substring_dedup,
    toxicity,
)
from gapwatch.llm.columns import split_words
from gapwatch.llm.inputs import PIECE_MODEL, RANK_FILE, read_table, tokenizer_file

SOURCE_WEIGHTS = (1, 2, 3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages and hash the remaining text."""
    cleaned = substring_dedup.remove_repeated_passages(
        _read_documents(spark, data_dir), window=35
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def secret_spans(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's secret spans, counts by kind and a hash of the regex-matched spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    rank_file = tokenizer_file(RANK_FILE, tokenizer_dir)
    scanner = secret_scan.SecretScanner.from_file(rank_file, whole_assignments=True)
    return secret_scan.with_secrets(_read_documents(spark, data_dir), scanner).select(
        "doc_id",
        *map(count_secrets, secret_scan.PATTERN_KINDS),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate cluster."""
    return near_dedup.with_duplicate_clusters(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it is typical of its language and source."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance"),
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of every 100th document."""
    docs = _read_documents(spark, data_dir)
    queries = docs.filter(F.col("doc_id") % 100 == 0).withColumnRenamed(
        "doc_id", "query_id"
    )
    return bm25_search.search(docs, queries, k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and per-category probabilities."""
    scored = toxicity.with_toxicity(
        _read_documents(spark, data_dir), train_toxicity_chain(spark, data_dir)
    )
    probability_cols = [
        f"{category}_probability" for category in reversed(toxicity.CATEGORIES)
    ]
    return scored.select("doc_id", F.col("rejected").alias("toxic"), *probability_cols)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_by_word_count(docs, keep=["doc_id", "source"])
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best segmentations and whether its text round-trips."""
    return tokenize_documents(_read_documents(spark, data_dir), tokenizer_dir)


def train_toxicity_chain(
    spark: SparkSession, data_dir: str
) -> toxicity.ClassifierChain:
    """Train a classifier chain on the `documents` and `labels` tables in `data_dir`."""
    labels = read_table(spark, data_dir, "labels")
    return toxicity.train_chain(
        toxicity.sample_labelled_examples(_read_documents(spark, data_dir), labels)
    )


def mix_by_word_count(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Mix sources by word count with cyclic weights 1, 2 and 3, retaining the `keep` columns."""
    doc_sizes = docs.select(
        *keep, F.size(split_words(F.col("text"))).cast("bigint").alias("size")
    )
    return mixing.mix_sources(
        doc_sizes, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace `text` with its segmentations and `n_tokens`."""
    encoded = piece_encoding.encode(
        docs, tokenizer_file(PIECE_MODEL, tokenizer_dir), n_best=4
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint")).drop("text")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")

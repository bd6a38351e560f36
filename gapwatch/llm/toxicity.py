"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, 2009).

Each category has a logistic model over a text's terms and the probabilities of the preceding
categories. Training uses out-of-fold predictions for those probabilities, so later models learn how
reliable earlier ones are on unseen text.

A term is a word or its *stem*, the first five characters (McNamee, Nicholas and Mayfield, 2009).
Stems are language-independent, pool evidence across related words and generalise to unseen forms.

Sampling and feature selection run in Spark. Only the sample's sparse occurrences of the selected
terms are collected for fitting on the driver, and scoring is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.llm import arrays, frames
from gapwatch.llm.columns import alias_columns, text_or_empty
from gapwatch.llm.logistic import LogisticModel, SparseRows, fit_logistic
from gapwatch.llm.term_counts import TermCounts
from gapwatch.llm.words import TokenizedTexts
from gapwatch.workspace import stored

CATEGORIES = ("insult", "veiled", "toxic")

# Common English insults. Only used to categorise toxic examples, never to flag a text as toxic.
INSULTS = (
    "asshole bastard bitch clown coward creep cretin disgusting dumb fool freak garbage idiot"
    " imbecile jerk liar loser moron pathetic scum stupid trash ugly useless worthless"
).split()

# Minimum chi-squared statistic for a term's overrepresentation in a category to be significant.
_TERM_EVIDENCE_THRESHOLD = 20.0
# In a large sample even stop words are significant, so also require a minimum effect size: among
# texts with the term, the category's rate must close this fraction of the gap from base rate to 1.
_MIN_ASSOCIATION = 0.25
# Feature scale for a preceding category's probability, comparable to the most informative terms.
_CATEGORY_EVIDENCE = 4.0
# Terms are upweighted in texts shorter than the first length; the boost is capped at the second.
_ORDINARY_TERMS, _FEWEST_TERMS = 400, 40

_STEM_CHARACTERS = 5
# Hashes of words with the same stem differ only in these bits. The stem's hash has all of them set.
_SUFFIX_MASK = (1 << 24) - 1


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, over the hashed terms of `vocabulary` and the earlier categories."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: tuple[LogisticModel, ...]

    def probabilities(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words = TokenizedTexts.terms(texts)
        features = _build_presence_features(
            _hash_words(words), words.bounds, words.counts, self.vocabulary
        )
        predictions = {}
        for category, model in zip(self.categories, self.links, strict=True):
            predictions[category] = model.probabilities(features)
            features = features.with_column(predictions[category])
        return predictions


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> DataFrame:
    """Return `text` and the `CATEGORIES` labels for up to `max_examples` ids with a `toxic` label.

    A toxic text is labelled `insult` if it contains one of the `INSULTS`, and `veiled` otherwise.
    Null ids and labels are dropped, and an id with conflicting labels is treated as toxic.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    is_toxic = F.col("toxic")
    has_insult = F.col("text").rlike(rf"(?i)\b(?:{'|'.join(INSULTS)})s?\b")
    return texts.join(F.broadcast(sampled_labels), "doc_id").select(
        "text",
        (is_toxic & has_insult).alias("insult"),
        (is_toxic & ~has_insult).alias("veiled"),
        "toxic",
    )


def train_chain(
    examples: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    max_examples: int = 40_000,
    max_terms: int = 20_000,
    n_folds: int = 3,
    penalty: float = 1.0,
) -> ClassifierChain:
    """Fit a classifier chain on rows with `text` and one label per category, in the given order.

    Samples up to `max_examples` distinct texts and selects up to `max_terms` terms. Texts are
    deduplicated, taking the union of their labels, to prevent leakage across folds. Null labels
    are treated as false. With no examples, every predicted probability is 0.5.
    """
    sample = stored(_deduplicate_examples(examples, categories, n_folds))
    if sample.count() > max_examples:
        sampled_keys = sample.select("key").orderBy("key").limit(max_examples)
        sample = sample.join(F.broadcast(sampled_keys), "key")
    vocabulary, evidence = _select_informative_terms(
        sample, len(categories), n_folds, max_terms
    )
    features, label_matrix, fold_ids = _collect_training_data(
        sample, vocabulary, len(categories)
    )

    chain_models = []
    for category_index, labels in enumerate(label_matrix.T):
        fold_models = []
        # The last iteration holds out a nonexistent fold, so it trains on all examples.
        for holdout_fold in range(n_folds + 1):
            # Scaling a term up by its evidence reduces the regularisation on its weight.
            scales = np.append(
                evidence[:, category_index, holdout_fold],
                np.full(category_index, _CATEGORY_EVIDENCE),
            )
            fitted = fit_logistic(
                features.scaled(scales), labels, penalty, fold_ids != holdout_fold
            )
            fold_models.append(LogisticModel(fitted.weights * scales, fitted.intercept))
        chain_models.append(fold_models.pop())
        out_of_fold = np.choose(
            fold_ids, [model.probabilities(features) for model in fold_models]
        )
        features = features.with_column(out_of_fold)
    return ClassifierChain(tuple(categories), vocabulary, tuple(chain_models))


def with_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Score the full `text` of each row, adding `<category>_probability` columns and `rejected`.

    A row is rejected if the probability of the chain's last category, which is conditioned on all
    the others, exceeds `threshold`. A null or empty text scores the same as any text with no
    vocabulary terms. Rows are scored independently, so duplicates are kept and empty input gives
    empty output. Other columns are preserved unless an output column has the same name.
    """
    output_columns = [f"{category}_probability" for category in chain.categories]

    def score_batch(batch: pa.RecordBatch) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            list(chain.probabilities(batch["text"]).values()), output_columns
        )

    schema = ", ".join(f"`{name}` double" for name in output_columns)
    scored = frames.with_computed_columns(
        docs, score_batch, schema, text=text_or_empty("text")
    )
    return scored.withColumn("rejected", F.col(output_columns[-1]) > threshold)


def _hash_words(words: TokenizedTexts) -> np.ndarray:
    stem_hashes = words.shortened(_STEM_CHARACTERS).hashes().view(np.int64)
    return stem_hashes & ~_SUFFIX_MASK | words.hashes().view(np.int64) & _SUFFIX_MASK


def _known_word_positions(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the positions where the word or its stem is in the vocabulary."""
    candidates = np.flatnonzero(
        pc.is_in(words | _SUFFIX_MASK, pa.array(vocabulary | _SUFFIX_MASK))
    )
    terms = np.stack([words[candidates], words[candidates] | _SUFFIX_MASK])
    return candidates[np.isin(terms, vocabulary).any(axis=0)]


def _deduplicate_examples(
    examples: DataFrame, categories: Sequence[str], n_folds: int
) -> DataFrame:
    """Return one row per distinct text: hash `key`, distinct `words`, `length`, `flags`, `fold`."""

    def extract_distinct_words(batch: pa.RecordBatch) -> pa.StructArray:
        words = TokenizedTexts.terms(batch["text"])
        counts = TermCounts.of_hashes(_hash_words(words), words.bounds)
        distinct_words = arrays.make_list_array(counts.terms, counts.bounds)
        return arrays.make_struct_array(words=distinct_words, length=counts.lengths)

    text = text_or_empty("text")
    labels = F.array(
        *(F.coalesce(F.col(name).cast("int"), F.lit(0)) for name in categories)
    )
    keyed_examples = examples.select(
        *alias_columns(key=F.xxhash64(text), text=text, flags=labels)
    )
    merged_labels = F.array(*(F.max(F.col("flags")[i]) for i in range(len(categories))))
    schema = "words array<bigint>, length bigint"
    return (
        frames.with_computed_columns(
            keyed_examples, extract_distinct_words, schema, text=F.col("text")
        )
        .groupBy("key", "words", "length")
        .agg(merged_labels.alias("flags"))
        .withColumn("fold", F.pmod("key", F.lit(n_folds)))
    )


def _select_informative_terms(
    sample: DataFrame, n_categories: int, n_folds: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected terms and their evidence, indexed by term, category and holdout fold.

    Chi-squared selection is repeated with each fold held out, so a fold's labels can't leak into
    its own predictions.
    """
    indicators = [F.col("flags")[i] for i in range(n_categories)] + [F.lit(1)]
    count_exprs = {
        (i, fold): F.count_if((F.col("fold") == fold) & (indicator > 0)).alias(
            f"n{i}_{fold}"
        )
        for i, indicator in enumerate(indicators)
        for fold in range(n_folds)
    }
    totals = sample.agg(*count_exprs.values()).first()

    def get_training_counts(
        category_index: int, holdout_fold: int
    ) -> tuple[Column, int]:
        count_columns = [
            f"n{category_index}_{fold}"
            for fold in range(n_folds)
            if fold != holdout_fold
        ]
        return F.expr(" + ".join(count_columns)), sum(
            totals[name] for name in count_columns
        )

    def chi_squared(category_index: int, holdout_fold: int) -> Column:
        (observed, n_positives), (doc_freq, n_docs) = get_training_counts(
            category_index, holdout_fold
        ), get_training_counts(n_categories, holdout_fold)
        base_rate = n_positives / max(n_docs, 1)
        residual = observed - doc_freq * base_rate
        variance = (
            doc_freq * (1 - doc_freq / max(n_docs, 1)) * base_rate * (1 - base_rate)
        )
        is_associated = residual >= _MIN_ASSOCIATION * doc_freq * (1 - base_rate)
        return F.coalesce(
            F.when(is_associated, F.try_divide(residual * residual, variance)),
            F.lit(0.0),
        )

    scores = starmap(chi_squared, product(range(n_categories), range(n_folds + 1)))
    terms = F.array_union(
        "words", F.transform("words", lambda word: word.bitwiseOR(_SUFFIX_MASK))
    )
    selected_terms = (
        sample.select(F.explode(terms).alias("term"), "fold", "flags")
        .groupBy("term")
        .agg(F.count("*").alias("texts"), *count_exprs.values())
        .filter(F.col("texts") > 2)
        .select("term", F.array(*scores).alias("scores"))
        .filter(F.array_max("scores") >= _TERM_EVIDENCE_THRESHOLD)
        .orderBy(F.array_max("scores").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    relative_scores = (
        pc.list_flatten(selected_terms["scores"]).to_numpy() / _TERM_EVIDENCE_THRESHOLD
    )
    evidence = np.where(relative_scores >= 1, np.log1p(relative_scores), 0.0)
    return selected_terms["term"].to_numpy(), evidence.reshape(
        -1, n_categories, n_folds + 1
    )


def _collect_training_data(
    sample: DataFrame, vocabulary: np.ndarray, n_categories: int
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Collect the sample's features, labels and folds, dropping out-of-vocabulary words first."""

    def filter_known_words(batch: pa.RecordBatch) -> pa.StructArray:
        words, bounds = arrays.flatten_lists(batch["words"])
        positions = _known_word_positions(words.to_numpy(), vocabulary)
        known_words = arrays.make_list_array(
            words.take(positions), positions.searchsorted(bounds)
        )
        return arrays.make_struct_array(words=known_words)

    schema = "words array<bigint>"
    filtered = frames.with_computed_columns(
        sample, filter_known_words, schema, None, words=F.col("words")
    )
    table = filtered.toArrow().sort_by("key")
    words, bounds = arrays.flatten_lists(table["words"].combine_chunks())
    labels = pc.list_flatten(table["flags"]).to_numpy().reshape(-1, n_categories)
    features = _build_presence_features(
        words.to_numpy(), bounds, table["length"].to_numpy(), vocabulary
    )
    return features, labels > 0, table["fold"].to_numpy()


def _build_presence_features(
    words: np.ndarray, bounds: np.ndarray, lengths: np.ndarray, vocabulary: np.ndarray
) -> SparseRows:
    """Build one sparse row per text, with a value of at least 1 for each vocabulary term present.

    A stem's value grows with the number of distinct words in the text that share it. Length
    normalisation never reduces a value below 1, so padding with benign text can't hide abuse.
    """
    vocab_size = len(vocabulary)
    positions = _known_word_positions(words, vocabulary)
    text_ids, word_hashes = np.unique(
        [arrays.segment_ids(positions.searchsorted(bounds)), words[positions]], axis=1
    )
    terms = np.append(word_hashes, word_hashes | _SUFFIX_MASK)
    term_ids = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    flat_indices, word_counts = np.unique(
        (np.tile(text_ids, 2) * vocab_size + term_ids)[term_ids >= 0],
        return_counts=True,
    )
    rows, columns = np.divmod(flat_indices, vocab_size)
    density = word_counts * _ORDINARY_TERMS / lengths[rows].clip(_FEWEST_TERMS)
    return SparseRows(rows, columns, np.sqrt(density.clip(1)), len(lengths), vocab_size)

"""Tests for the toxicity classifier chain. All abusive texts are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gapwatch.llm import queries
from gapwatch.llm.inputs import read_table
from gapwatch.llm.toxicity import sample_labelled_examples, train_chain, with_toxicity
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    get_executed_plan,
    generate_words,
    text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
SLANG = [f"grob{letter}" for letter in "abcdefgh"]


def make_labelled_docs(start_id: int, count: int) -> list[tuple]:
    rows = []
    for doc_id in range(start_id, start_id + count):
        rng = random.Random(doc_id)
        words = generate_words(doc_id, rng.choice([30, 100, 400]))
        toxic_terms = {0: ["IDIOT!", "moron,", "loser"], 1: SLANG}.get(doc_id % 10, [])
        words += (
            rng.choices(toxic_terms, k=2 + len(words) // 100) if toxic_terms else []
        )
        rng.shuffle(words)
        rows.append((doc_id, " ".join(words), int(bool(toxic_terms))))
    return rows


@pytest.fixture(scope="module")
def chain(spark):
    docs_df = make_df(spark, make_labelled_docs(0, 1500), f"{DOCS_SCHEMA}, toxic int")
    return train_chain(sample_labelled_examples(docs_df, docs_df), max_examples=1200)


def test_predicts_categories_for_held_out_texts(spark, chain):
    scored_df = with_toxicity(
        make_df(spark, make_labelled_docs(2000, 500), f"{DOCS_SCHEMA}, toxic int"),
        chain,
    )
    rows = scored_df.collect()
    assert sum(row.rejected != row.toxic for row in rows) <= 2
    assert (
        sum((row.insult_probability > 0.5) != (row.doc_id % 10 == 0) for row in rows)
        <= 5
    )
    assert (
        sum((row.veiled_probability > 0.5) != (row.doc_id % 10 == 1) for row in rows)
        <= 5
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_final_classifier_uses_upstream_predictions(chain):
    assert chain.links[-1].weights[-2:].min() > 1


def test_overfit_classifier_gets_low_downstream_weight(spark):
    # Each group of three texts shares a marker token and a random label: too few examples
    # to predict a held-out text's label from the rest of its group.
    labels = [random.Random(n // 3).random() < 0.1 for n in range(1500)]
    rows = [
        (f"{text(n, 20)} mark{n // 3}", label, label) for n, label in enumerate(labels)
    ]
    chain = train_chain(
        make_df(spark, rows, "text string, a boolean, b boolean"), ["a", "b"]
    )
    assert len(chain.vocabulary) > 30 and abs(chain.links[1].weights[-1]) < 1


def test_classifies_unseen_word_forms_by_stem(spark):
    def make_example(n: int) -> tuple[str, bool]:
        # Each word form occurs in only one text. The two stems differ at the fifth character.
        stem = "грюмз" if n % 10 == 0 else "грюмб"
        return f"{text(n, 60)} {stem}{n}a {stem}{n}b", n % 10 == 0

    schema = "text string, toxic boolean"
    chain = train_chain(
        make_df(spark, map(make_example, range(400)), schema), ["toxic"]
    )
    scored_df = with_toxicity(
        make_df(spark, map(make_example, range(400, 500)), schema), chain
    )
    assert all(row.rejected == row.toxic for row in scored_df.collect())


def test_handles_edge_cases_long_texts_and_column_collisions(spark, chain):
    long_toxic_text = f"{text(1, 200_000)} idiot moron loser"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text(2, 200_000)),
        (None, long_toxic_text),
        (None, long_toxic_text),
    ]
    scored_df = with_toxicity(
        make_df(spark, rows).withColumn("rejected", F.lit("x")), chain
    )
    assert_same_rows(
        scored_df.select("doc_id", "rejected"),
        [(doc_id, doc_id is None) for doc_id, _ in rows],
    )


def test_sampling_handles_null_conflicting_and_unmatched_labels(spark):
    docs_df = make_df(
        spark, [(1, "you idiot"), (2, None), (3, "hm"), (None, "x"), (4, "you grob")]
    )
    labels_df = make_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (4, 1), (5, 1)],
        LABELS_SCHEMA,
    )
    expected = [
        ("you idiot", True, False, True),
        ("", False, False, False),
        ("you grob", False, True, True),
    ]
    assert_same_rows(sample_labelled_examples(docs_df, labels_df), expected)
    assert sample_labelled_examples(docs_df, labels_df, max_examples=1).count() <= 1


def test_empty_training_set_rejects_nothing(spark):
    untrained_chain = train_chain(
        sample_labelled_examples(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    )
    assert (
        not with_toxicity(make_df(spark, [(1, "idiot")]), untrained_chain)
        .first()
        .rejected
    )
    assert with_toxicity(make_df(spark, []), untrained_chain).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    large_sample_dir = f"{sample_dir}/../sf0.1"
    docs_df, labels_df = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    # Split on the text hash so duplicates cannot leak between the training and test sets.
    is_held_out = F.pmod(F.hash("text"), F.lit(4)) == 0
    chain = train_chain(
        sample_labelled_examples(docs_df.filter(~is_held_out), labels_df)
    )
    scored_df = with_toxicity(
        docs_df.filter(is_held_out).join(labels_df, "doc_id"), chain
    )
    rejection_rates = dict(
        scored_df.groupBy("toxic").agg(F.avg(F.col("rejected").cast("int"))).collect()
    )
    assert rejection_rates[1] >= 0.8 and rejection_rates[0] <= 0.01


def test_query_scores_every_document(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir)
    assert scored_df.dtypes[:2] == [("doc_id", "bigint"), ("toxic", "boolean")]
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert_same_rows(scored_df.dropna().select("doc_id"), docs_df.select("doc_id"))

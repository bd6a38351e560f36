"""Tests for each corpus pipeline stage. The toxic text and the password are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gapwatch.llm.inputs import PIECE_MODEL, tokenizer_file
from gapwatch.llm.piece_encoding import decode
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    generate_words,
    text,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN, TOXIC = range(300), range(300, 360)
COPY, NEAR_COPY, LEAKY = 400, 401, 402


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    texts = {n: text(n, 100) for n in CLEAN} | {
        n: f"{text(n, 98)} stupid idiot" for n in TOXIC
    }
    texts[COPY], texts[NEAR_COPY] = texts[1], " ".join(
        apply_random_edits(generate_words(3, 100), 0, 2)
    )
    texts[LEAKY] = f"{text(LEAKY, 90)} password: hunter2hunter2"
    sources = {n: "b" if n % 2 or n >= COPY else "a" for n in texts}
    rows = [(n, body, "en", sources[n], len(body)) for n, body in texts.items()]
    labels = [(n, int(n in TOXIC)) for n in (*CLEAN, *TOXIC) if n % 3]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, data_dir):
    rows = decode(
        corpus_pipeline.run(spark, data_dir), tokenizer_file(PIECE_MODEL)
    ).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert not doc_counts.keys() & {*TOXIC, COPY, NEAR_COPY}
    assert all(doc_counts[n] in (1, 2) for n in CLEAN if n % 2)
    source_counts = Counter(row.source for row in rows)
    assert source_counts["b"] / source_counts["a"] == pytest.approx(2, abs=0.05)
    for row in rows:
        redacted = f"{text(LEAKY, 90)} password: <SECRET>"
        assert row.text == (redacted if row.doc_id == LEAKY else text(row.doc_id, 100))
        assert row.n_chars == len(row.text)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    texts = [*EDGE_CASE_TEXTS, text(1000, 100_000)]
    rows = [(n, body, None, None, None) for n, body in enumerate(texts)]
    rows += [(None, "said twice", "en", None, 10)] * 2
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    conflicting_columns = {
        column: F.lit("x") for column in ("rejected", "row", "size", "copies", "ids")
    }
    result_df = stage(spark, docs_df.withColumns(conflicting_columns), data_dir)

    ids = [row[0] for row in rows]
    expected_ids = {"near_dedup": [0, *ids[3:-1]], "source_mix": ids[3:]}.get(name, ids)
    assert_same_rows(
        [(row.doc_id,) for row in result_df.collect()], [(n,) for n in expected_ids]
    )
    if name != "piece_encoding":
        assert result_df.dtypes == docs_df.dtypes
    assert stage(spark, make_df(spark, [], DOCUMENTS_SCHEMA), data_dir).collect() == []

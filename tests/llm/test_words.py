"""Tests for vectorized word tokenization and hashing."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gapwatch.llm.arrays import bounded_slices
from gapwatch.llm.columns import split_words
from gapwatch.llm.term_counts import TermCounts
from gapwatch.llm.words import TokenizedTexts
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, words_in


@given(st.lists(st.text("ab é𝄞\n\t\x00\x1c\u00a0", max_size=60), max_size=6))
@settings(deadline=None)
def test_splits_on_whitespace_and_hashes_words_consistently(texts):
    words = TokenizedTexts.split(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in words_in(text)]
    indices = np.arange(len(words))
    assert words.strings(indices).to_pylist() == expected
    assert words.joined(indices, words.bounds).to_pylist() == [
        " ".join(words_in(t)) for t in texts
    ]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


@given(st.lists(st.text("ab é語𝄞", max_size=30), max_size=6), st.integers(1, 6))
@settings(deadline=None)
def test_word_truncation_handles_multibyte_characters(texts, max_chars):
    words = TokenizedTexts.split(pa.array(texts, pa.string())).shortened(max_chars)
    expected = [word[:max_chars] for text in texts for word in words_in(text)]
    assert words.strings(np.arange(len(words))).to_pylist() == expected


def test_long_word_hash_depends_on_every_byte_position():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(TokenizedTexts.split(pa.array(variants)).hashes())) == 100


def test_terms_ignore_unicode_case_and_punctuation():
    terms = TokenizedTexts.terms(pa.array(["ÉTÉ—été, “Wörd”! 42_x。"]))
    assert terms.strings(np.arange(len(terms))).to_pylist() == [
        "été",
        "été",
        "wörd",
        "42",
        "x",
    ]
    term_counts = TermCounts.of(pa.array(["a b A", "", "b"]))
    assert term_counts.bounds.tolist() == [
        0,
        2,
        2,
        3,
    ] and term_counts.lengths.tolist() == [3, 0, 1]
    assert Counter(term_counts.counts.tolist()) == {1: 2, 2: 1}


def test_spark_tokenization_matches_python_reference(spark):
    rows = (
        make_df(spark, enumerate(EDGE_CASE_TEXTS))
        .select("text", split_words(F.col("text")))
        .collect()
    )
    assert all(words == words_in(text) for text, words in rows)


def test_bounded_slices_cover_input_and_respect_soft_limit():
    sizes = np.array([0, 3, 3, 50, 0, 1, 9, 2])
    slices = list(bounded_slices(sizes, 5))
    assert np.concatenate([sizes[chunk] for chunk in slices]).tolist() == sizes.tolist()
    assert all(sizes[chunk][:-1].sum() < 5 for chunk in slices)
    assert not list(bounded_slices(sizes[:0], 5))

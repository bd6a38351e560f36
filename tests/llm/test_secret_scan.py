"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gapwatch.llm import queries
from gapwatch.llm.inputs import RANK_FILE, tokenizer_file
from gapwatch.llm.secret_scan import SecretScanner, redact_secrets, with_secrets
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, text

RANDOM_KEY = "q7Xv2LpZ9wRk4NtB8yHs3JdF"


@pytest.fixture(scope="module")
def scanner() -> SecretScanner:
    return SecretScanner.from_file(tokenizer_file(RANK_FILE))


def find_known_secret_spans(content: str) -> list[tuple]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        (
            "assign",
            re.finditer(assignment_pattern, content, re.IGNORECASE | re.ASCII),
            2,
            6,
        ),
        ("access", re.finditer("AKIA[A-Z0-9]+", content), 0, 20),
        ("hex", re.finditer("[0-9a-f]+", content), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, matches, group, min_length in detectors
        for match in matches
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_random_detection_rate(scanner: SecretScanner, strings: list[str]) -> float:
    results = scanner.scan(pa.array(strings))
    return sum(
        any(kind == "random" for kind, *_ in spans) for *_, spans in results
    ) / len(strings)


def test_query_matches_brute_force_on_fuzzed_texts(spark, tmp_path):
    parts = [
        "ToKen",
        "api_key",
        "pa\u017f\u017fword",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
    ]
    parts += [
        "é𝄞",
        "\n",
        "abc12",
        "AKIA",
        "EXAMPLE0",
        "0123456789ab",
        "secret=",
        RANDOM_KEY,
    ]
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=60)) for _ in range(400))]
    texts += [texts[-1], f"{text(1, 300_000)} passwd='at.the.end'"]
    make_df(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")

    rows = queries.secret_spans(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_known_secret_spans(texts[row.doc_id] or "")
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert re.findall("(?:assign|access|hex):[0-9:]+", row.spans) == formatted_spans
    assert all(
        any(row[column] for row in rows) for column in ("n_access", "n_hex", "n_random")
    )


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [f'é token = "{"0a" * 20}"', f"secret: {RANDOM_KEY}", "password=short"]
    make_df(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    spans_df = queries.secret_spans(spark, str(tmp_path)).select("doc_id", "spans")
    assert_same_rows(
        spans_df, [(0, "assign:2:51,hex:11:51"), (1, "assign:0:32"), (2, "")]
    )


@pytest.mark.parametrize("signs", ["", "+/", "_-"])
def test_detects_random_keys_by_tokenization(scanner, signs):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits + signs
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 64))) for _ in range(500)]
    assert compute_random_detection_rate(scanner, keys) >= 0.99


def test_detects_long_lowercase_keys(scanner):
    rng = random.Random(2)
    keys = ["".join(rng.choices(string.ascii_lowercase, k=32)) for _ in range(500)]
    assert compute_random_detection_rate(scanner, keys) >= 0.95


def test_digests_identifiers_and_words_are_not_flagged_as_random(scanner):
    non_secrets = [
        hashlib.sha1(b"a").hexdigest().upper(),
        f"commit/{hashlib.sha1(b'b').hexdigest()}",
        f"sha384-{RANDOM_KEY * 2}",
        "3f2b8c1e-9d4a-4e7b-a6c5-0f1e2d3c4b5a",
        "01HZX3K9QW7V5B2N8M4RTYCDEF",
        "AbstractSingletonProxyFactoryBean",
        "convertXMLHttpRequest2JSONResponse",
        "FCT_TXN_DLY_AGG_V2_2024",
        "usr/lib/x86_64-linux-gnu/libxcb",
        "Donaudampfschifffahrtsgesellschaft",
        "31415926535897932384626",
        "-" * 100_000,
    ]
    assert [
        value
        for value in non_secrets
        if compute_random_detection_rate(scanner, [value])
    ] == []


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, scanner):
    text_with_secrets = f'é token = "{"0a" * 20}" and {RANDOM_KEY}.'
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text_with_secrets),
        (None, text_with_secrets),
    ]
    docs_df = make_df(spark, rows).withColumn("redacted", F.lit(1))
    expected = [(doc_id, content, 1) for doc_id, content in enumerate(EDGE_CASE_TEXTS)]
    expected += [(None, 'é token = "<SECRET>" and <SECRET>.', 1)] * 2
    assert_same_rows(redact_secrets(docs_df, scanner), expected)


def test_handles_invalid_utf8_column_collision_and_empty_input(spark, scanner):
    docs_df = spark.sql(
        "SELECT CAST(X'FF' AS string) || 'token=abcdef' AS text, 1 AS secrets"
    )
    assert with_secrets(docs_df, scanner).first().secrets == [("assign", 7, 13)]
    assert with_secrets(make_df(spark, []), scanner).collect() == []

"""Tests for n-best segmentation against enumeration and for decoding against SentencePiece."""

from __future__ import annotations

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from gapwatch.llm import queries
from gapwatch.llm.inputs import PIECE_MODEL, tokenizer_file
from gapwatch.llm.piece_encoding import decode, encode, segmentation
from gapwatch.llm.piece_lattice import SCORE_UNIT, Lattice, Vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, get_executed_plan, text


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def compute_n_best_scores(body: str, tokenizer, scores: list[int], n: int) -> list[int]:
    """Return the top n segmentation scores for the text, keeping the top n at each position."""
    body = f" {body}" if body else ""
    special_checks = (tokenizer.is_unknown, tokenizer.is_control, tokenizer.is_byte)
    prefix_scores = [[0]] + [[] for _ in body]
    for end in range(1, len(body) + 1):
        for start in range(max(end - 16, 0), end):
            substring = body[start:end]
            piece_id = tokenizer.piece_to_id(substring.replace(" ", "▁"))
            if (
                not any(check(piece_id) for check in special_checks)
                and "▁" not in substring
            ):
                piece_score = scores[piece_id]
            elif len(substring) == 1:
                piece_score = sum(
                    scores[tokenizer.piece_to_id(f"<0x{byte:02X}>")]
                    for byte in substring.encode()
                )
            else:
                continue
            prefix_scores[end] += [
                score + piece_score for score in prefix_scores[start]
            ]
        prefix_scores[end] = sorted(prefix_scores[end], reverse=True)[:n]
    return prefix_scores[-1]


@pytest.mark.parametrize("n", [1, 6])
def test_segmentations_are_n_best_and_decode_to_original_text(
    spark, model_path, library, n
):
    rng = random.Random(n)
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "𝄞",
        "<s><0x41></s>",
        "the the the",
        " " * 40,
        "x = f(y);\r\n\tÜber",
    ]
    texts += [text(seed, 1 + seed) for seed in range(30)]
    texts += ["".join(rng.choices("aein .\né日𝄞", k=30)) for _ in range(30)]
    encoded_df = encode(make_df(spark, enumerate(texts)), model_path, n)
    paths = F.array_compact(F.array(*(segmentation(rank) for rank in range(1, n + 2))))
    scores = Vocabulary(Path(model_path).read_bytes()).scores.tolist()

    for row in encoded_df.withColumn("paths", paths).collect():
        expected = compute_n_best_scores(row.text or "", library, scores, n)
        actual_scores = [
            row.score,
            *(alternative.score for alternative in row.alternatives),
        ]
        assert [score / SCORE_UNIT for score in actual_scores] == expected
        assert [
            sum(scores[piece_id] for piece_id in path) for path in row.paths
        ] == expected
        assert len(set(map(tuple, row.paths))) == len(expected)
        assert {library.decode(path) for path in row.paths} == {row.text or ""}
        assert row.round_trips


def test_paths_are_independent_of_batching(model_path):
    vocabulary = Vocabulary(Path(model_path).read_bytes())
    rng = random.Random(0)
    texts = pa.array(
        ["".join(rng.choices("aeinx -é日𝄞", k=1 + n % 40)) for n in range(200)]
    )
    batch_lattice = Lattice(texts, vocabulary)
    for index, best_path in enumerate(batch_lattice.best_paths()):
        single_lattice = Lattice(texts[index : index + 1], vocabulary)
        assert single_lattice.best_paths()[0] == best_path
        assert single_lattice.n_best(0, 5) == batch_lattice.n_best(index, 5)


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    # Serialize a tiny model with synthetic scores in the SentencePiece protobuf format.
    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(token: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, token.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(0)
    normal_type = 1
    unknown_type = 2
    byte_type = 6
    tokens = "▁ a b c ▁a ab bc ca abc ▁b cab aa ▁ab c▁a".split()
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{n:02X}>", 0, byte_type) for n in range(256)),
    ]
    pieces += [encode_piece(token, -rng.uniform(1, 6), normal_type) for token in tokens]
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    path = tmp_path / "unigram.model"
    path.write_bytes(b"".join(pieces) + unigram_with_byte_fallback)

    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = ["abc", "abc abca", "cabbc aab", "bca cab abc"]
    encoded_df = encode(make_df(spark, enumerate(texts)), str(path), n_best=5)
    for body, *paths in encoded_df.select(
        "text", *map(segmentation, range(1, 6))
    ).collect():
        expected = tokenizer.nbest_encode_as_ids(body, 5)
        assert list(map(sorted, paths)) == list(map(sorted, expected))


def test_long_and_duplicate_rows_round_trip_without_shuffle(spark, model_path):
    rows = [
        (1, text(1, 900_000)),
        (2, "ab" * 10_000),
        (None, "twice"),
        (None, "twice"),
        (3, ""),
    ]
    rows += [(4, "x" * 500_000)]
    encoded_df = encode(
        make_df(spark, rows).withColumn("ids", F.lit("clash")), model_path
    )
    decoded_df = decode(encoded_df.withColumn("text", F.lit(0)), model_path)
    assert_same_rows(decoded_df.select("doc_id", "text"), rows)
    assert "Exchange" not in get_executed_plan(decoded_df)


def test_decode_handles_edge_case_token_ids(spark, model_path, library):
    world_id = library.piece_to_id("▁world")
    lead_byte_id = library.piece_to_id("<0xC3>")
    expected = [
        (None, ""),
        ([], ""),
        ([library.bos_id(), world_id, None, -1, 10**6, library.eos_id()], "world"),
        ([world_id, lead_byte_id], "world\ufffd"),
        (library.encode("  Grüße,\n世界"), "  Grüße,\n世界"),
    ]
    ids_df = make_df(spark, [(ids,) for ids, _ in expected], "ids array<int>")
    assert_same_rows(decode(ids_df, model_path), expected)


def test_handles_empty_input_and_null_text(spark, model_path):
    assert decode(encode(make_df(spark, []), model_path), model_path).collect() == []
    assert encode(make_df(spark, [(1, None)]), model_path).first()[2:] == (
        [],
        0.0,
        [],
        True,
    )


def test_query_round_trips_with_token_count_comparable_to_bpe(
    spark, sample_dir, library
):
    rows = queries.piece_segmentations(spark, sample_dir).orderBy("doc_id").collect()
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    texts = [doc.text for doc in docs]
    assert library.decode([row.ids for row in rows]) == texts
    assert sum(row.n_tokens for row in rows) <= 1.02 * sum(
        map(len, library.encode(texts))
    )

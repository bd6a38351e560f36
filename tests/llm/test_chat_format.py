"""Tests for conversation formatting and round-trip parsing. All turns are synthetic."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gapwatch.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    summarize_formatted,
)
from gapwatch.workspace import stored
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, text

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = ["<", "[", "\\", "s>", "/s>", "sep>", "INST]", "/INST]", "</s>", "é", "\n"]


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    def sha256(content: str) -> str:
        return hashlib.sha256(content.encode()).hexdigest()

    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_rows = [row for row in rows if row[0] == conv_id]
        turns = sorted(
            (-1 if n is None else n, role or "", body or "")
            for _, n, role, body in conv_rows
        )
        transcript = "".join(f"{role}\n{body}\n" for _, role, body in turns)
        loss_text = "".join(body for _, role, body in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return expected


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
@settings(deadline=None, max_examples=300)
def test_escaping_removes_control_tokens_and_is_reversible(content):
    template = ChatTemplate()
    (escaped,) = template.escape(pa.array([content])).to_pylist()
    assert not any(token in escaped for token in template.controls)
    assert template.unescape(escaped) == content


def test_rejects_template_with_overlapping_markers():
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="<<s>")


def test_loss_mask_covers_assistant_text_using_code_point_offsets(spark):
    rows = [(1, 1, "assistant", "ja</s>"), (1, 0, "user", "𝄞?")]
    row = format_conversations(make_df(spark, rows, TURNS_SCHEMA)).first()
    assert row.text == "<s>user<sep>𝄞?</s><s>assistant<sep>ja<\\/s></s>"
    assert [row.text[start:end] for start, end in row.loss] == ["ja<\\/s>"]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|say|>", "<|end|>", ())]
)
def test_edge_case_conversations_round_trip(spark, template):
    roles = ["user", "assistant", None, "a<sep>\nrole<|say|>"]
    bodies = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]<|end|>", "<\\/s>", "ends with <"]
    rows = [(n % 5, n, roles[n % 4], bodies[n % 11]) for n in range(200)]
    rows += [
        (None, None, "assistant", "b"),
        (None, None, "assistant", "a"),
        (None, 0, "user", "c"),
    ]
    rows += [(7, 0, "assistant", text(1, 300_000))] * 2
    turns_df = make_df(spark, rows, TURNS_SCHEMA).withColumns(
        {"part": F.lit("x"), "loss": F.lit("y")}
    )
    formatted_df = format_conversations(
        turns_df, template, turns_per_part=16, piece_bytes=50
    )
    assert_same_rows(
        summarize_formatted(formatted_df, template).drop("formatted_chars"),
        compute_expected_digests(rows),
    )


def test_long_conversation_is_split_into_parts_without_data_loss(spark):
    turns_df = make_df(
        spark, [(1, n, "user", str(n)) for n in range(3000)], TURNS_SCHEMA
    )
    parts = [
        row.text for row in format_conversations(turns_df).orderBy("part").collect()
    ]
    assert len(parts) == 3
    assert "".join(parts) == "".join(f"<s>user<sep>{n}</s>" for n in range(3000))


def test_skewed_turn_number_is_split_into_size_bounded_chunks(spark):
    rows = [(None, None, "assistant", text(n % 50, 100)) for n in range(6000)] + [
        (1, -1, "a", "b")
    ]
    formatted_df = format_conversations(
        make_df(spark, rows, TURNS_SCHEMA), piece_bytes=700_000
    )
    byte_lengths = [len(row.text.encode()) for row in formatted_df.collect()]
    assert len(byte_lengths) > 4 and max(byte_lengths) < 750_000
    assert_same_rows(
        summarize_formatted(formatted_df).drop("formatted_chars"),
        compute_expected_digests(rows),
    )


def test_whole_flag_marks_only_unsplit_conversations_and_summary_ignores_partitioning(
    spark,
):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b")]
    rows += [
        (conv_id, turn, "assistant", "c") for conv_id in (2, None) for turn in (0, 16)
    ]
    rows += [(3, turn, "assistant", str(turn) * 60) for turn in range(3)]
    formatted_df = format_conversations(
        make_df(spark, rows, TURNS_SCHEMA), turns_per_part=16, piece_bytes=50
    )
    expected = [(1, True), *[(2, False), (None, False)] * 2, *[(3, False)] * 3]
    assert_same_rows(formatted_df.select("conv_id", "whole"), expected)
    repartitioned_df = stored(formatted_df.repartition(5))
    assert_same_rows(
        summarize_formatted(repartitioned_df).drop("formatted_chars"),
        compute_expected_digests(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        summarize_formatted(
            format_conversations(make_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )

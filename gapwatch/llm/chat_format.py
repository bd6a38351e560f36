"""Render conversations as training text with a loss mask, and parse them back.

Rendering is vectorized per batch: segment offsets are computed from the lengths of all markers,
roles and contents, and each column's bytes are scattered into one preallocated Arrow buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm import arrays, frames
from gapwatch.llm.columns import alias_columns, text_or_empty
from gapwatch.operators.relational import skew_safe_join
from gapwatch.workspace import stored

_SUMMARIES_PER_BATCH = 5000


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, role, `role_end`, text and `turn_end`.

    Within roles and texts, these markers and the `reserved` strings are escaped with a backslash
    after the first character. Already escaped forms get another, which keeps escaping reversible.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        suffixes = "".join(control[1:] for control in self.controls)
        if any(len(c) < 2 or "\\" in c or c[0] in suffixes for c in self.controls):
            raise ValueError(
                "control strings need two or more characters and no backslash,"
                " and their first characters may occur nowhere else in them"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(texts, "".join(self._halves), r"\1\\\2")

    def unescape(self, text: str) -> str:
        return re.sub(r"\\".join(self._halves), r"\1\2", text) if "\\" in text else text

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a rendered conversation."""
        for turn in formatted.split(self.turn_end)[:-1]:
            role, text = turn.removeprefix(self.turn_start).split(self.role_end)
            yield self.unescape(role), self.unescape(text)

    @cached_property
    def _halves(self) -> tuple[str, str]:
        """Regex capture groups for the text before and after the escape backslash."""
        prefixes = "|".join(re.escape(control[0]) for control in self.controls)
        suffixes = "|".join(re.escape(control[1:]) for control in self.controls)
        return f"({prefixes})", rf"(\\*(?:{suffixes}))"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
    piece_bytes: int = 4 << 20,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training `text` with a `loss` mask.

    `loss` lists the `start` and `end` of each trained role's text, in code points, end exclusive.
    A typical conversation produces one row, flagged as `whole`. A long one is distributed across
    tasks with one `part` per `turns_per_part` turn numbers, and each part is split at turn
    boundaries into one `piece` per roughly `piece_bytes`. Concatenating the rows in part and piece
    order reconstructs the conversation.

    Null roles and texts are treated as empty. Null turn numbers sort first in part 0, and null IDs
    form a single conversation. Turns with duplicate numbers are all kept, ordered by role and text.
    Other columns are ignored, and empty input produces empty output.
    """
    part = F.greatest(F.floor(F.col("turn") / turns_per_part), F.lit(0))
    content_cols = {name: text_or_empty(name) for name in ("role", "text")}
    # Wrap the key in a struct for a null-safe join: structs with null fields still compare equal.
    join_key = F.struct("conv_id")
    keyed_df = turns_df.select(
        "conv_id", "turn", *alias_columns(key=join_key, part=part, **content_cols)
    )
    long_convs_df = (
        keyed_df.filter(F.col("turn") >= turns_per_part).select("key").distinct()
    )
    sorted_df = (
        skew_safe_join(
            keyed_df,
            stored(long_convs_df).withColumn("endless", F.lit(True)),
            ["key"],
            "left",
        )
        .drop("key")
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", "turn", "role", "text")
    )
    return frames.map_batches(
        sorted_df,
        lambda batches: (
            _render_batch(*piece_batch, template)
            for piece_batch in _pieces(batches, piece_bytes)
        ),
        f"conv_id {dict(sorted_df.dtypes)['conv_id']}, part bigint, piece bigint, text string,"
        " loss array<struct<start: bigint, end: bigint>>, whole boolean",
    )


def summarize_formatted(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered conversations and compute checksums for validating turns and loss masks.

    Returns per `conv_id`: `n_turns`, `turns_sha256` (over each turn's role, LF, text and LF),
    `loss_chars` and `loss_sha256` (over the unescaped loss spans) and `formatted_chars`. Rows
    flagged as `whole` are hashed without a shuffle. The rest are repartitioned by conversation and
    hashed incrementally, one row at a time.
    """
    id_type = dict(formatted_df.dtypes)["conv_id"]
    pieces_df = formatted_df.select("conv_id", "part", "piece", "text", "loss", "whole")
    split_convs_df = pieces_df.filter(~F.col("whole")).repartition("conv_id")
    return frames.map_batches(
        pieces_df.filter("whole").union(
            split_convs_df.sortWithinPartitions("conv_id", "part", "piece")
        ),
        partial(_summarize_batches, template=template),
        f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint,"
        " loss_sha256 string, formatted_chars bigint",
    )


def _pieces(
    batches: frames.Batches, piece_bytes: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rebatch sorted turns into complete pieces, yielding their turns, offsets and piece numbers.

    The piece numbers include a trailing entry for the next piece, which is 0 at the end of a part.
    """
    carryover: list[pa.RecordBatch] = []
    carryover_offset = 0
    for batch in frames.slice_text_batches(batches):
        turns = pa.concat_batches([*carryover, batch])
        conv_indices = (
            turns["conv_id"].dictionary_encode(null_encoding="encode").indices
        )
        part_offsets = arrays.run_offsets(
            conv_indices.to_numpy(), turns["part"].to_numpy()
        )
        part_indices = arrays.segment_ids(part_offsets)
        turn_sizes = 1 + sum(
            pc.binary_length(turns[name]).to_numpy() for name in ("role", "text")
        )
        byte_offsets = arrays.lengths_to_offsets(turn_sizes)
        offsets_in_part = (
            byte_offsets[:-1]
            - byte_offsets[part_offsets[part_indices]]
            + carryover_offset * (part_indices == 0)
        )
        piece_offsets = arrays.run_offsets(part_indices, offsets_in_part // piece_bytes)
        if last_start := piece_offsets[-2]:
            yield turns[:last_start], piece_offsets[:-1], offsets_in_part[
                piece_offsets[:-1]
            ] // piece_bytes
        carryover = [turns[last_start:]]
        carryover_offset = offsets_in_part[last_start]
    for turns in carryover:
        yield turns, np.array([0, len(turns)]), np.array(
            [carryover_offset // piece_bytes, 0]
        )


def _render_batch(
    turns: pa.RecordBatch,
    piece_offsets: np.ndarray,
    piece_numbers: np.ndarray,
    template: ChatTemplate,
) -> pa.RecordBatch:
    roles, texts = turns["role"], turns["text"]
    header_segments = [
        pa.repeat(template.turn_start, len(turns)),
        template.escape(roles),
        pa.repeat(template.role_end, len(turns)),
    ]
    segments = [
        *header_segments,
        template.escape(texts),
        pa.repeat(template.turn_end, len(turns)),
    ]
    stride = len(segments)

    byte_lengths = np.column_stack([pc.binary_length(segment) for segment in segments])
    byte_offsets = arrays.lengths_to_offsets(byte_lengths.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, dtype=np.uint8)
    for col_idx, segment in enumerate(segments):
        scatter_indices = arrays.concat_ranges(
            byte_offsets[col_idx:-1:stride], byte_lengths[:, col_idx]
        )
        output[scatter_indices] = arrays.strings_to_bytes(segment)[0]

    char_lengths = np.column_stack([pc.utf8_length(segment) for segment in segments])
    char_offsets = arrays.lengths_to_offsets(char_lengths.ravel())
    trained_turns = np.flatnonzero(
        pc.is_in(roles, pa.array(template.trained_roles, roles.type))
    )
    piece_starts = char_offsets[
        stride * piece_offsets[arrays.segment_ids(piece_offsets)[trained_turns]]
    ]
    text_indices = stride * trained_turns + len(header_segments)
    loss_spans = arrays.make_struct_array(
        start=char_offsets[text_indices] - piece_starts,
        end=char_offsets[text_indices + 1] - piece_starts,
    )
    first_turns = turns.select(["conv_id", "part", "endless"]).take(piece_offsets[:-1])
    return pa.record_batch(
        {
            "conv_id": first_turns["conv_id"],
            "part": first_turns["part"],
            "piece": piece_numbers[:-1],
            "text": arrays.bytes_to_strings(
                buffer, byte_offsets[stride * piece_offsets]
            ),
            "loss": arrays.make_list_array(
                loss_spans, trained_turns.searchsorted(piece_offsets)
            ),
            "whole": pc.and_(
                first_turns["endless"].is_null(),
                piece_numbers[:-1] + piece_numbers[1:] == 0,
            ),
        }
    )


def _summarize_batches(
    batches: frames.Batches, template: ChatTemplate
) -> frames.Batches:
    pieces = (
        piece
        for batch in frames.slice_text_batches(batches)
        for piece in batch.to_pylist()
    )
    summaries = (
        {"conv_id": conv_id, **_summarize_conversation(conv_pieces, template)}
        for conv_id, conv_pieces in groupby(pieces, itemgetter("conv_id"))
    )
    while rows := list(islice(summaries, _SUMMARIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)


def _summarize_conversation(
    pieces: Iterable[dict], template: ChatTemplate
) -> dict[str, int | str]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for piece in pieces:
        formatted_chars += len(piece["text"])
        for role, text in template.parse(piece["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in piece["loss"]:
            loss_text = template.unescape(piece["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }

"""Encode texts as their n-best SentencePiece segmentations, and decode token ids back to text.

If two adjacent bytes never occur together in a piece, every segmentation has a boundary between
them. Texts are split at these boundaries into *units*, mostly words, and each distinct unit is
segmented once per batch. A text's n-best segmentations differ from the best one only in the n - 1
units with the smallest score gap to their second-best path, so A* runs only on those units.
Alternatives are stored as patches to the best ids.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.llm import arrays, frames
from gapwatch.llm.columns import text_or_empty
from gapwatch.llm.piece_lattice import NO_ALTERNATIVE, SCORE_UNIT, Lattice, Vocabulary
from gapwatch.llm.words import prepend_space

# Larger batches deduplicate more units, while smaller lattices fit in the CPU cache.
_BATCH_BYTES = 4 << 20
_LATTICE_BYTES = 1 << 17

_ENCODED_SCHEMA = (
    "ids array<int>, score double, alternatives array<struct<score: double,"
    " patches: array<struct<start: int, length: int, ids: array<int>>>>>, round_trips boolean"
)
_PATCH_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "patches": pa.list_(_PATCH_TYPE)})
)

AlternativePaths = list[tuple[int, list[int]]]


def encode(docs: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Encode the full `text`, adding the best `ids`, their `score`, `alternatives` and `round_trips`.

    `alternatives` holds up to `n_best - 1` next-best segmentations by descending score; use
    `segmentation` to get their ids. Ties are ordered deterministically. `round_trips` is true if
    decoding the ids reproduces the text. Text is not normalised, but the usual leading space is
    added. The model file only needs to be readable on the driver.

    Null or empty text has no ids, a score of 0 and no alternatives. Rows are encoded independently,
    so duplicates are kept and empty input returns an empty DataFrame. Other columns are preserved
    unless an output column has the same name.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    model = Path(model_path).read_bytes()
    return frames.with_computed_columns(
        docs,
        lambda batch: _encode_texts(batch["text"], _vocabulary(model), n_best),
        _ENCODED_SCHEMA,
        _BATCH_BYTES,
        text=text_or_empty("text"),
    )


def segmentation(rank: int) -> Column:
    """Return the ids of an encoded row's segmentation at the 1-based `rank`, or null if absent."""
    if rank == 1:
        return F.col("ids")

    def apply_patch(ids: Column, patch: Column) -> Column:
        suffix = F.slice(ids, patch["start"] + patch["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, patch["start"]), patch["ids"], suffix)

    return F.aggregate(
        F.reverse(F.get("alternatives", rank - 2)["patches"]), "ids", apply_patch
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the `ids` column into `text`, replacing any existing `text` column.

    A null list decodes to an empty string. Null, control and unknown ids are skipped, and invalid
    UTF-8 bytes become U+FFFD. All rows and other columns are preserved.
    """
    model = Path(model_path).read_bytes()

    def decode_batch(batch: pa.RecordBatch) -> pa.StructArray:
        ids = batch["ids"]
        chunks = arrays.bounded_slices(
            np.diff(arrays.flatten_lists(ids)[1]), frames.SLICE_BYTES
        )
        texts = [_vocabulary(model).decode(ids[chunk]) for chunk in chunks]
        return arrays.make_struct_array(text=pa.concat_arrays(texts))

    return frames.with_computed_columns(
        df, decode_batch, "text string", None, ids=F.col("ids")
    )


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, n_best: int
) -> pa.StructArray:
    distinct_units, unit_ids, text_offsets = _split_into_units(texts, vocabulary)
    paths, scores, score_gaps = _best_paths(distinct_units, vocabulary)
    pieces, piece_offsets = arrays.flatten_lists(paths.take(unit_ids))
    ids = arrays.make_list_array(pieces, piece_offsets[text_offsets])
    text_scores = np.diff(arrays.lengths_to_offsets(scores[unit_ids])[text_offsets])

    positions = _lowest_cost_positions(score_gaps[unit_ids], text_offsets, n_best - 1)
    alternatives_by_unit = _alternative_paths(
        distinct_units, paths, np.unique(unit_ids[positions]), vocabulary, n_best
    )
    spans_by_text: list[list[tuple[int, int, AlternativePaths]]] = [
        [] for _ in range(len(texts))
    ]
    text_ids = text_offsets.searchsorted(positions, "right") - 1
    starts = piece_offsets[positions] - piece_offsets[text_offsets[text_ids]]
    lengths = piece_offsets[positions + 1] - piece_offsets[positions]
    for text_id, start, length, unit_id in np.c_[
        text_ids, starts, lengths, unit_ids[positions]
    ].tolist():
        spans_by_text[text_id].append((start, length, alternatives_by_unit[unit_id]))
    alternatives = [
        _combine_alternatives(spans, score, n_best)
        for spans, score in zip(spans_by_text, text_scores.tolist(), strict=True)
    ]
    return arrays.make_struct_array(
        ids=ids,
        score=text_scores * SCORE_UNIT,
        alternatives=pa.array(alternatives, _ALTERNATIVES_TYPE),
        round_trips=pc.equal(vocabulary.decode(ids), texts.cast(pa.large_string())),
    )


def _split_into_units(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into dictionary-encoded units. Return the dictionary, unit ids and text offsets."""
    texts = texts.cast(pa.large_string())
    data, text_offsets = arrays.strings_to_bytes(
        pc.if_else(pc.equal(texts, ""), texts, prepend_space(texts))
    )
    is_boundary = np.ones(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = ~vocabulary.bridged.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[text_offsets] = True
    unit_offsets = np.flatnonzero(is_boundary)
    units = arrays.bytes_to_strings(data, unit_offsets).dictionary_encode()
    return (
        units.dictionary,
        units.indices.to_numpy(),
        unit_offsets.searchsorted(text_offsets),
    )


def _best_paths(
    units: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    if not len(units):
        return (
            pa.array([], pa.list_(pa.int32())),
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
        )
    chunks = arrays.bounded_slices(pc.binary_length(units).to_numpy(), _LATTICE_BYTES)
    results = [Lattice(units[chunk], vocabulary).best_paths() for chunk in chunks]
    paths, scores, score_gaps = pa.concat_arrays(results).flatten()
    return paths, scores.to_numpy(), score_gaps.to_numpy()


def _lowest_cost_positions(
    score_gaps: np.ndarray, offsets: np.ndarray, count: int
) -> np.ndarray:
    """Return the positions of up to `count` units per text with the lowest-cost alternative paths."""
    packed_keys = (score_gaps << 32 | np.arange(len(score_gaps))).view(np.uint64)
    positions = np.unique(
        arrays.pop_smallest(packed_keys, offsets[:-1][np.diff(offsets) > 0], count)
    )
    return positions[score_gaps[positions] < NO_ALTERNATIVE]


def _alternative_paths(
    units: pa.Array,
    paths: pa.Array,
    unit_ids: np.ndarray,
    vocabulary: Vocabulary,
    n_best: int,
) -> dict[int, AlternativePaths]:
    """Map each of `unit_ids` to its next-best paths and their score gaps from the best path."""
    if not len(unit_ids):
        return {}
    lattice = Lattice(units.take(unit_ids), vocabulary)
    alternatives_by_unit = {}
    for index, best_ids in enumerate(paths.take(unit_ids).to_pylist()):
        ranked_paths = lattice.n_best(index, n_best)
        alternatives = [
            (ranked_paths[0][0] - score, ids)
            for score, ids in ranked_paths
            if ids != best_ids
        ]
        alternatives_by_unit[unit_ids.item(index)] = alternatives
    return alternatives_by_unit


def _combine_alternatives(
    spans: list[tuple[int, int, AlternativePaths]], best_score: int, n_best: int
) -> list[tuple]:
    """Return the scores and patches of the lowest-cost combinations of alternatives for `spans`."""
    beam: list[tuple[int, list]] = [(0, [])]
    for start, length, alternatives in spans:
        beam += [
            (total_gap + score_gap, [*patches, (start, length, ids)])
            for total_gap, patches in beam
            for score_gap, ids in alternatives
        ]
        beam = sorted(beam)[:n_best]
    return [
        ((best_score - total_gap) * SCORE_UNIT, patches)
        for total_gap, patches in beam[1:]
    ]

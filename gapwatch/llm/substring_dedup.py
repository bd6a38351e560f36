"""Exact substring deduplication across a corpus, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so text is partitioned by
content, such that identical word windows always land in the same shard:

1. A window's *anchor* is its minimizer: the minimum hash of its word n-grams. Identical windows
   have the same anchor, and adjacent windows usually share one.
2. Each repeated anchor gets a partition key, `home`, derived from one of its locations. Consecutive
   windows with the same key are merged into a passage, and identical passages are deduplicated.
3. A shard is a contiguous range of partition keys. Its passages are indexed and then queried
   against the index, whose matching statistics identify exactly which windows occur elsewhere.

A high-frequency anchor would cause partition skew. Its distinct passages go through a second pass
with the whole window as the anchor, which distributes them across all shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.llm import arrays, frames
from gapwatch.llm.columns import (
    alias_columns,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from gapwatch.llm.fm_index import FMIndex
from gapwatch.llm.words import TokenizedTexts, rolling_hashes
from gapwatch.operators.relational import skew_safe_join, spread_by
from gapwatch.workspace import stored

_ANCHOR_WORDS = 8
_PLACE_WORDS = 2048
_PASSAGE_WINDOWS = 192
_SHARD_BYTES = 2 << 20

# Texts are keyed by two hashes, so document ids may be null or duplicated.
_KEY_COLUMNS = ["owner", "content"]
_RUNS_SCHEMA = "array<struct<first: int, last: int>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, crowd: int = 64
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in `docs`.

    Requires `doc_id` and `text`, and adds `n_words`, `n_removed`, `removed` (word intervals, end
    exclusive) and `kept_text` (the remaining words, joined by single spaces). All occurrences are
    removed, including repeats within a document. `crowd` is the skew threshold: the maximum number
    of occurrences of an anchor routed to one partition key. It bounds shard size and does not
    affect the result.

    A null text has no words, and a text shorter than a window keeps all its words. Each row is a
    separate document regardless of id, so duplicate rows count as repeats of each other. Other
    columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    text = text_or_empty("text")
    join_keys = {"owner": F.xxhash64("doc_id"), "content": F.xxhash64("text")}
    texts = docs.select(
        *alias_columns(**join_keys, text=text, copies=F.lit(1).cast("bigint"))
    )
    runs = _find_repeated_windows(texts, window, min(_ANCHOR_WORDS, window), crowd)
    cleaned = frames.with_computed_columns(
        skew_safe_join(pack_columns(docs, **join_keys), runs, _KEY_COLUMNS, "left"),
        partial(_remove_runs, window=window),
        "n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>,"
        " kept_text string",
        text=text_or_empty("row.text"),
        runs=F.col("runs"),
    )
    return unpack_columns(cleaned, "n_words", "n_removed", "removed", "kept_text")


def _find_repeated_windows(
    texts: DataFrame, window: int, anchor_words: int, crowd: int
) -> DataFrame:
    """Return each text's `runs` of repeated windows, as `first` and `last` start positions."""
    passages = stored(_find_candidate_passages(texts, window, anchor_words, crowd))
    distinct_passages = passages.groupBy(*_KEY_COLUMNS, "home", "crowded", "text").agg(
        F.sum("copies").alias("copies")
    )
    if anchor_words == window:
        matches = _search_shards(distinct_passages, window)
    else:
        matches = _search_shards(distinct_passages.filter(~F.col("crowded")), window)
        skewed = stored(
            distinct_passages.filter("crowded").select(*_KEY_COLUMNS, "text", "copies")
        )
        if not skewed.isEmpty():
            matches = matches.unionByName(
                _find_repeated_windows(skewed, window, window, crowd)
            )
    offset = F.col("offset")
    shifted_runs = F.transform(
        "runs", lambda run: F.struct(run["first"] + offset, run["last"] + offset)
    )
    return stored(
        skew_safe_join(
            passages.select(*_KEY_COLUMNS, "origin", offset),
            stored(matches),
            _KEY_COLUMNS,
        )
        .groupBy("origin.owner", "origin.content")
        .agg(
            F.sort_array(
                F.flatten(F.collect_set(shifted_runs.cast(_RUNS_SCHEMA)))
            ).alias("runs")
        )
        .withColumn("runs", _merge_adjacent_runs(F.col("runs")))
    )


def _merge_adjacent_runs(runs: Column) -> Column:
    """Merge adjacent runs of windows. The input must be sorted."""

    def has_gap_before(index: Column) -> Column:
        return ~(F.get(runs, index - 1)["last"] + 1).eqNullSafe(
            F.get(runs, index)["first"]
        )

    first_runs = F.filter(runs, lambda _, index: has_gap_before(index))
    last_runs = F.filter(runs, lambda _, index: has_gap_before(index + 1))
    return F.arrays_zip(first_runs["first"], last_runs["last"]).cast(_RUNS_SCHEMA)


def _find_candidate_passages(
    texts: DataFrame, window: int, anchor_words: int, crowd: int
) -> DataFrame:
    """Return the passages whose anchors occur more than once, with their partition key `home`."""
    spans = stored(
        frames.map_batches(
            texts,
            partial(_find_anchor_spans, window=window, anchor_words=anchor_words),
            "owner bigint, content bigint, copies bigint, anchor bigint, first int, last int",
        )
    )
    location_hash = F.xxhash64(*_KEY_COLUMNS, F.floor(F.col("first") / _PLACE_WORDS))
    is_skewed = F.count("*") > crowd
    partition_keys = (
        spans.groupBy("anchor")
        .agg(
            F.when(is_skewed, F.col("anchor"))
            .otherwise(F.min(location_hash))
            .alias("home"),
            is_skewed.alias("crowded"),
            F.sum("copies").alias("occurrences"),
        )
        .filter(F.col("occurrences") > 1)
    )
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("first", "last", "home", "crowded"))
    )
    spans_by_text = (
        skew_safe_join(spans, partition_keys, ["anchor"])
        .groupBy(*_KEY_COLUMNS)
        .agg(sorted_spans.alias("spans"))
    )
    passages = frames.map_batches(
        skew_safe_join(texts, stored(spans_by_text), _KEY_COLUMNS),
        partial(_extract_passages, window=window),
        "owner bigint, content bigint, copies bigint, offset int, home bigint, crowded boolean,"
        " text string",
    )
    return passages.withColumn("origin", F.struct(*_KEY_COLUMNS)).withColumns(
        {"owner": F.xxhash64("home", "text"), "content": F.xxhash64("text")}
    )


def _find_anchor_spans(
    batches: frames.Batches, window: int, anchor_words: int
) -> frames.Batches:
    """Yield the spans of consecutive windows that share the same occurrence of an anchor."""
    for batch in frames.slice_text_batches(batches):
        words = TokenizedTexts.split(batch["text"])
        ngram_hashes = rolling_hashes(words.hashes(), anchor_words)
        window_counts = np.maximum(words.counts - window + 1, 0)
        starts = arrays.concat_ranges(words.bounds[:-1], window_counts)
        text_ids = np.repeat(np.arange(len(batch)), window_counts)
        anchors = _sliding_minimum(ngram_hashes, window - anchor_words + 1)[starts]
        # A run ends when its anchor leaves the window, even if the next anchor has the same hash.
        expired_counts = arrays.lengths_to_offsets(ngram_hashes[starts] == anchors)[:-1]
        run_bounds = arrays.run_offsets(text_ids, anchors, expired_counts)
        first, last = run_bounds[:-1], run_bounds[1:] - 1
        text_starts = words.bounds[text_ids[first]]
        yield _build_keyed_batch(
            batch.select([*_KEY_COLUMNS, "copies"]).take(text_ids[first]),
            anchor=anchors[first].view(np.int64),
            first=starts[first] - text_starts,
            last=starts[last] - text_starts,
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_passages(batches: frames.Batches, window: int) -> frames.Batches:
    """Merge adjacent spans with the same partition key, up to a length limit, and extract them."""
    for batch in frames.slice_text_batches(batches):
        spans, bounds = arrays.flatten_lists(batch["spans"])
        first, last, partition_keys, is_skewed = map(np.asarray, spans.flatten())
        text_ids = arrays.segment_ids(bounds)
        skipped_windows = first - arrays.lengths_to_offsets(last - first + 1)[:-1]
        group_bounds = arrays.run_offsets(text_ids, partition_keys, skipped_windows)
        group_ids = arrays.segment_ids(group_bounds)
        passage_bounds = arrays.run_offsets(
            group_ids, (first - first[group_bounds[group_ids]]) // _PASSAGE_WINDOWS
        )
        first_spans = passage_bounds[:-1]
        last_spans = passage_bounds[1:] - 1

        words = TokenizedTexts.split(batch["text"])
        lengths = last[last_spans] - first[first_spans] + window
        word_indices = arrays.concat_ranges(
            words.bounds[text_ids[first_spans]] + first[first_spans], lengths
        )
        yield _build_keyed_batch(
            batch.select([*_KEY_COLUMNS, "copies"]).take(text_ids[first_spans]),
            offset=first[first_spans],
            home=partition_keys[first_spans],
            crowded=is_skewed[first_spans],
            text=words.joined(word_indices, arrays.lengths_to_offsets(lengths)),
        )


def _search_shards(passages: DataFrame, window: int) -> DataFrame:
    partitioned = spread_by(passages, "home").sortWithinPartitions("home")
    return frames.map_batches(
        partitioned,
        lambda batches: (
            _find_long_matches(shard, window) for shard in _group_into_shards(batches)
        ),
        f"owner bigint, content bigint, runs {_RUNS_SCHEMA}",
    )


def _group_into_shards(batches: frames.Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch passages sorted by `home` into size-bounded shards, without splitting a key."""
    buffered: list[pa.RecordBatch] = []
    for batch in frames.slice_text_batches(batches, _SHARD_BYTES // 8):
        if sum(part["text"].nbytes for part in buffered) >= _SHARD_BYTES:
            split_index = (
                batch["home"]
                .to_numpy()
                .searchsorted(buffered[-1]["home"][-1].as_py(), "right")
            )
            if split_index < len(batch):
                yield pa.concat_batches([*buffered, batch[:split_index]])
                buffered, batch = [], batch[split_index:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _find_long_matches(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the runs of positions where a repeated sequence of at least `window` words starts."""
    words = TokenizedTexts.split(shard["text"])
    symbols = (
        words.strings(np.arange(len(words))).dictionary_encode().indices.to_numpy()
    )
    # A passage always matches itself, which only counts as a repeat if it has multiple copies.
    min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)
    match_lengths = FMIndex(symbols, words.bounds).matching_statistics(
        symbols, words.bounds, min_occurrences
    )

    starts = np.flatnonzero(match_lengths >= window)
    passage_ids = arrays.segment_ids(words.bounds)[starts]
    run_bounds = arrays.run_offsets(passage_ids, starts - np.arange(len(starts)))
    local_starts = starts - words.bounds[passage_ids]
    runs = arrays.make_struct_array(
        first=local_starts[run_bounds[:-1]], last=local_starts[run_bounds[1:] - 1]
    )
    passage_bounds = arrays.run_offsets(passage_ids[run_bounds[:-1]])
    keys = shard.select(_KEY_COLUMNS).take(passage_ids[run_bounds[passage_bounds[:-1]]])
    return _build_keyed_batch(keys, runs=arrays.make_list_array(runs, passage_bounds))


def _remove_runs(batch: pa.RecordBatch, window: int) -> pa.StructArray:
    words = TokenizedTexts.split(batch["text"])
    runs, bounds = arrays.flatten_lists(batch["runs"])
    first, last = (
        words.bounds[arrays.segment_ids(bounds)] + endpoint.to_numpy()
        for endpoint in runs.flatten()
    )
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words) + 1)
        for positions in (first, last + window)
    )
    is_duplicate = np.cumsum(start_counts - end_counts)[:-1] > 0

    kept_indices = np.flatnonzero(~is_duplicate)
    removed_indices = np.flatnonzero(is_duplicate)
    text_ids = arrays.segment_ids(removed_indices.searchsorted(words.bounds))
    interval_bounds = arrays.run_offsets(
        text_ids, removed_indices - np.arange(len(removed_indices))
    )
    local_indices = removed_indices - words.bounds[text_ids]
    intervals = arrays.make_struct_array(
        start=local_indices[interval_bounds[:-1]],
        end=local_indices[interval_bounds[1:] - 1] + 1,
    )
    return arrays.make_struct_array(
        n_words=words.counts,
        n_removed=np.bincount(text_ids, minlength=len(batch)),
        removed=arrays.make_list_array(
            intervals, removed_indices[interval_bounds[:-1]].searchsorted(words.bounds)
        ),
        kept_text=words.joined(kept_indices, kept_indices.searchsorted(words.bounds)),
    )


def _build_keyed_batch(
    keys: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {**dict(zip(keys.column_names, keys.columns, strict=True)), **columns}
    )

"""Cluster near-duplicate documents with Order MinHash, verifying every edge by edit distance.

Exact duplicates are first collapsed into one node. Nodes with a matching sketch share a bucket, and
each is compared only with the bucket's leader, its most representative member, so the cost is
linear in the size of a near-duplicate cluster. A bucket is resolved if all its members end up in
the same connected component.

Unresolved buckets, typically unrelated texts that quote the same passage, are neither truncated nor
expanded into all pairs. Exact filters on rare shingles (Xiao, Wang, Lin and Yu, 2008) and on
bitmaps (Sandes, Teodoro and Melo, 2020) find the remaining candidate pairs across components, which
are then verified too.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.llm import arrays, frames
from gapwatch.llm.columns import (
    alias_columns,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from gapwatch.llm.order_minhash import Shingles, is_within_edit_distance
from gapwatch.operators.components import connected_components, relabel_nodes
from gapwatch.operators.relational import skew_safe_join, salted_join
from gapwatch.workspace import stored

_EPSILON = 1e-9
_BITMAP_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Similarity is `1 - edit_distance / max_length` over the two texts' shingle sequences. With the
    defaults, the false negative rate (no shared sketch) is about 1 in 75,000 for a pair exactly at
    the threshold, and below 1 in 10^11 for a pair at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketches: int = 32
    samples_per_sketch: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def allowed_edits(self, length: int) -> int:
        return length - math.ceil(self.threshold * length - _EPSILON)

    def suffices(self, common: Column, length: Column) -> Column:
        """Check whether an overlap of `common` shingles can meet the threshold at this `length`."""
        return common >= self.threshold * length - _EPSILON


def with_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id`, the minimum `doc_id` in the row's near-duplicate cluster, and `class_size`.

    Requires `doc_id` and `text`. Null text is treated as empty. Texts shorter than one shingle match
    only if they have the same words, so all texts without words form one cluster. Duplicate rows
    are kept and counted. Null ids are ignored, so `class_id` is null only if every id in the cluster
    is null. Other columns are preserved unless an output column has the same name. Empty input
    returns an empty DataFrame.
    """
    nodes = _find_text_components(docs, similarity)
    clusters = nodes.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    clusters_by_digest = skew_safe_join(
        nodes.select("digest", "component"), clusters, ["component"]
    )
    rows = skew_safe_join(
        pack_columns(docs, digest=_text_digest()),
        clusters_by_digest,
        ["digest"],
        "left",
    )
    return unpack_columns(rows, "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster (see `with_duplicate_clusters`), with its columns unchanged.

    The row with the lowest id is kept. Null ids sort last, and the text digest breaks ties.
    """
    first_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first")
    representatives = (
        _find_text_components(docs, similarity)
        .groupBy("component")
        .agg(first_row)
        .select(F.struct("first.doc_id", "first.digest").alias("identity"))
    )
    rows = pack_columns(
        docs, identity=F.struct("doc_id", _text_digest().alias("digest"))
    )
    return unpack_columns(
        rows.dropDuplicates(["identity"]).join(representatives, "identity")
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty("text"), 256))


def _find_text_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `digest`, minimum `doc_id`, `copies` and `component` of each distinct text."""
    text = text_or_empty("text")
    texts = docs.select("doc_id", *alias_columns(digest=_text_digest(), text=text))
    nodes = stored(_build_sketch_nodes(texts, similarity))
    members = stored(_bucket_members(nodes))
    member_texts = stored(
        _join_node_texts(nodes.join(members, "node", "left_semi"), texts)
    )

    edges = _verify_pairs(
        _pairs_with_leaders(members, similarity), member_texts, similarity
    )
    components = connected_components(edges)
    unresolved_nodes = stored(
        _find_unresolved_nodes(members, components).join(member_texts, "node")
    )
    rare = stored(_rare_shingles(unresolved_nodes, similarity))
    if not rare.isEmpty():
        new_edges = _verify_pairs(
            _pairs_across_components(rare, similarity), unresolved_nodes, similarity
        )
        existing_edges = components.select(
            *alias_columns(source=F.col("node"), target=F.col("component"))
        )
        components = connected_components(new_edges.unionByName(existing_edges))
    singletons = nodes.select(
        "digest", "doc_id", "copies", F.col("node").alias("component")
    )
    return relabel_nodes(singletons, "component", components)


def _build_sketch_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one sketched node per distinct text. Node ids are stable only once materialised."""

    def compute_sketches(batch: pa.RecordBatch) -> pa.StructArray:
        shingles = Shingles.of(batch["text"], similarity.shingle_words)
        sketches = shingles.sketches(similarity.sketches, similarity.samples_per_sketch)
        offsets = np.arange(len(batch) + 1) * similarity.sketches
        buckets = arrays.make_list_array(sketches.ravel().view(np.int64), offsets)
        return arrays.make_struct_array(
            length=np.diff(shingles.bounds), buckets=buckets
        )

    return (
        frames.with_computed_columns(
            texts,
            compute_sketches,
            "length int, buckets array<bigint>",
            text=F.col("text"),
        )
        .groupBy("digest", "length", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return members of buckets with `size` > 1. `company` is the sum of a node's bucket sizes."""
    entries = nodes.select("node", "length", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    total_bucket_size = F.sum("size").over(Window.partitionBy("node"))
    return skew_safe_join(entries, shared_buckets, ["bucket"]).withColumn(
        "company", total_bucket_size
    )


def _join_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each node's text. The join key includes `doc_id` to avoid skew from duplicate texts."""
    join_key = F.struct("doc_id", "digest").alias("identity")
    joined = skew_safe_join(
        texts.select(join_key, "text"), nodes.select(join_key, "node"), ["identity"]
    )
    return joined.select("node", "text").distinct()


def _pairs_with_leaders(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    leader = F.max(F.struct("company", "length", "node")).alias("leader")
    length_columns = ("length", "leader.length")
    return (
        skew_safe_join(members, members.groupBy("bucket").agg(leader), ["bucket"])
        .filter(F.col("node") != F.col("leader.node"))
        .filter(
            similarity.suffices(F.least(*length_columns), F.greatest(*length_columns))
        )
        .select(F.col("node").alias("source"), F.col("leader.node").alias("target"))
        .distinct()
    )


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return `node` and `component` for buckets where leader comparisons may have missed an edge."""
    candidates = members.filter(F.col("size") > 2).withColumn(
        "component", F.col("node")
    )
    labelled = relabel_nodes(
        candidates.select("bucket", "node", "component"), "component", components
    )
    unresolved_buckets = (
        labelled.groupBy("bucket").agg(_spans_components()).filter("spans_components")
    )
    return (
        skew_safe_join(labelled, unresolved_buckets, ["bucket"])
        .select("node", "component")
        .distinct()
    )


def _spans_components() -> Column:
    return (F.min("component") != F.max("component")).alias("spans_components")


def _rare_shingles(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Prefix-filter each node's shingles to those that could be the rarest shared with a match.

    Only shingles found in multiple components are considered, and `shareable` counts them. Each
    flips one bit of the node's `bitmap`. A shingle's `reach` is its rank by descending frequency,
    which is an upper bound on the overlap of any pair for which it is the rarest shared shingle.
    """

    def explode_shingles(batches: frames.Batches) -> frames.Batches:
        for batch in frames.slice_text_batches(batches):
            shingles = Shingles.of(batch["text"], similarity.shingle_words)
            keys = batch.select(["node", "component"])
            keys = keys.append_column("length", pa.array(np.diff(shingles.bounds)))
            rows = keys.take(arrays.segment_ids(shingles.bounds))
            yield rows.append_column(
                "shingle", pa.array(shingles.labelled.view(np.int64))
            )

    schema = "node bigint, component bigint, length int, shingle bigint"
    shingles = frames.map_batches(nodes, explode_shingles, schema)
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("frequency"), _spans_components())
        .filter("spans_components")
    )
    node_window = Window.partitionBy("node")
    word_index = F.pmod(F.shiftright("shingle", 6), _BITMAP_WORDS)
    bit_mask = F.expr("1L << int(shingle & 63)")
    word_masks = [
        F.when(word_index == n, bit_mask).otherwise(0) for n in range(_BITMAP_WORDS)
    ]
    summary_columns = alias_columns(
        reach=F.row_number().over(node_window.orderBy(F.desc("frequency"), "shingle")),
        shareable=F.count("*").over(node_window),
        bitmap=F.array(*(F.bit_xor(mask).over(node_window) for mask in word_masks)),
    )
    return (
        skew_safe_join(shingles, shared_shingles, ["shingle"])
        .select(*shingles.columns, *summary_columns)
        .filter(similarity.suffices(F.col("reach"), F.col("length")))
    )


def _pairs_across_components(
    rare: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find candidate pairs that share a rare shingle, without self-joining its largest component."""
    largest_components = (
        rare.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    )
    smaller_component_rows = (
        skew_safe_join(rare, largest_components, ["shingle"])
        .filter(F.col("component") != F.col("largest"))
        .select("shingle", "largest", F.struct(*rare.columns).alias("other"))
    )
    component = F.col("component")
    bitmap = F.col("bitmap")
    other_bitmap = F.col("other.bitmap")
    hamming_distance = sum(
        F.bit_count(bitmap[n].bitwiseXOR(other_bitmap[n])) for n in range(_BITMAP_WORDS)
    )
    bitmap_bound = (
        F.col("shareable") + F.col("other.shareable") - hamming_distance
    ) / 2
    max_overlap = F.least("reach", "other.reach", bitmap_bound)
    return (
        salted_join(smaller_component_rows, rare, "shingle")
        .filter(
            (component == F.col("largest")) | (component < F.col("other.component"))
        )
        .filter(similarity.suffices(max_overlap, F.greatest("length", "other.length")))
        .select(
            F.least("node", "other.node").alias("source"),
            F.greatest("node", "other.node").alias("target"),
        )
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    for node_column, text_column in (("source", "text"), ("target", "other_text")):
        lookup = texts.select(
            F.col("node").alias(node_column), F.col("text").alias(text_column)
        )
        pairs = skew_safe_join(pairs, lookup, [node_column])
    filter_pairs = partial(_filter_similar_pairs, similarity=similarity)
    return frames.map_batches(pairs, filter_pairs, "source bigint, target bigint")


def _filter_similar_pairs(
    batches: frames.Batches, similarity: SimilarityConfig
) -> frames.Batches:
    for batch in frames.slice_text_batches(batches):
        left = Shingles.of(batch["text"], similarity.shingle_words)
        right = Shingles.of(batch["other_text"], similarity.shingle_words)
        is_similar = [
            _are_similar(left, right, pair_index, similarity)
            for pair_index in range(len(batch))
        ]
        yield batch.select(["source", "target"]).filter(pa.array(is_similar))


def _are_similar(
    left: Shingles, right: Shingles, pair_index: int, similarity: SimilarityConfig
) -> bool:
    left_span = left.span(pair_index)
    right_span = right.span(pair_index)
    left_hashes = left.hashes[left_span]
    right_hashes = right.hashes[right_span]
    max_length = max(len(left_hashes), len(right_hashes))
    max_edits = similarity.allowed_edits(max_length)
    overlap = np.intersect1d(
        left.labelled[left_span], right.labelled[right_span], assume_unique=True
    )
    return len(overlap) >= max_length - max_edits and is_within_edit_distance(
        left_hashes, right_hashes, max_edits
    )

"""Connected components by randomised contraction.

Each iteration labels every node with the lowest-hash node reachable within one task's batch of
edges, then contracts the graph to those labels. A node is always compared with its direct
neighbours, so reseeding the hash per iteration shrinks any graph, even a long chain, by a constant
fraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). A
component whose edges are all in one task converges in a single iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.operators.relational import skew_safe_join
from gapwatch.session import add_package_to_worker_path
from gapwatch.workspace import stored

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of an undirected `source`-`target` edge list with its `component`.

    The label is one of the component's nodes. A task holds about `edges_per_task` edges at a time,
    regardless of component size or node degree.
    """
    label_stack: list[DataFrame] = []
    while True:
        edges = stored(edges)
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        label_stack.append(
            stored(
                _compute_node_labels(
                    edges, num_partitions, edges_per_task, seed=len(label_stack)
                )
            )
        )
        if num_partitions == 1:
            break
        edges = _contract_edges(edges, label_stack[-1])
    # Resolve labels in reverse iteration order to keep all but the final join small.
    labels = label_stack.pop()
    while label_stack:
        labels = relabel_nodes(label_stack.pop(), "component", labels)
    return labels


def spanning_forest(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce each batch of edges to a spanning forest with one row per node, without a shuffle.

    `edges` has `source`, `target` and a weight for each. An output row links `source` to a `target`
    in the same component. `neighbour_weight` sums the source's neighbour weights within the batch.
    """

    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _rebatch(batches, edges_per_task):
            codes, nodes = pd.factorize(batch[["source", "target"]].to_numpy().ravel())
            roots = nodes[_min_reachable_nodes(codes.reshape(-1, 2), len(nodes))]
            neighbour_weights = (
                batch[["target_weight", "source_weight"]].to_numpy().ravel()
            )
            weight_sums = np.bincount(codes, neighbour_weights).astype(np.int64)
            yield pd.DataFrame(
                {"source": nodes, "target": roots, "neighbour_weight": weight_sums}
            )

    add_package_to_worker_path(edges.sparkSession)
    node_type = dict(edges.dtypes)["source"]
    return edges.mapInPandas(
        reduce_partition,
        f"source {node_type}, target {node_type}, neighbour_weight bigint",
    )


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = skew_safe_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _rebatch(
    batches: Iterator[pd.DataFrame], target_size: int
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_size:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def _compute_node_labels(
    edges: DataFrame, num_partitions: int, edges_per_task: int, seed: int
) -> DataFrame:
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(_compute_local_labels, _rebatch(batches, edges_per_task))

    add_package_to_worker_path(edges.sparkSession)
    node_type = dict(edges.dtypes)["source"]
    ranked_edges = edges.coalesce(num_partitions).withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("source", "target")
        }
    )
    local_labels = ranked_edges.mapInPandas(
        label_partition, f"node {node_type}, rank bigint, component {node_type}"
    )
    if num_partitions == 1:
        return local_labels.drop("rank")
    min_rank_label = F.min(F.struct("rank", "component"))["component"]
    return local_labels.groupBy("node").agg(min_rank_label.alias("component"))


def _compute_local_labels(edges: pd.DataFrame) -> pd.DataFrame:
    codes, nodes = pd.factorize(edges[["source", "target"]].to_numpy().ravel())
    ranks = np.empty(len(nodes), dtype=np.int64)
    ranks[codes] = edges[["source_rank", "target_rank"]].to_numpy().ravel()
    rank_order = np.argsort(ranks)
    roots = rank_order[
        _min_reachable_nodes(np.argsort(rank_order)[codes].reshape(-1, 2), len(nodes))
    ]
    return pd.DataFrame(
        {"node": nodes[rank_order], "rank": ranks[roots], "component": nodes[roots]}
    )


def _min_reachable_nodes(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node reachable from each node, given one edge per row of `endpoints`.

    Nodes are numbered from 0 to `num_nodes` - 1.
    """
    roots = np.arange(num_nodes)
    while (roots[endpoints[:, 0]] != roots[endpoints[:, 1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=1), roots[endpoints].min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = relabel_nodes(relabel_nodes(edges, "source", labels), "target", labels)
    return (
        relabelled.where(F.col("source") != F.col("target"))
        .select(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        .distinct()
    )

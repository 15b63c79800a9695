"""Connected components by repeated contraction (after Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from chartlake.operators.kernels import coalesce_batches, ship_kernels
from chartlake.scratch import materialize_as_table

_EDGES_PER_BATCH = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `a`-`b` with a representative of its `component`.

    In each iteration, tasks find the local components of their partition's edges, and every node
    merges into the node with the smallest freshly seeded hash in its local components. This removes
    at least a constant fraction of the nodes, so even a long chain takes O(log n) iterations.
    `edges` is read several times.
    """
    ship_kernels()
    labels = edges.select("a", "b").toDF("node", "component").limit(0)
    merge_maps = []
    while not edges.isEmpty():
        merge_maps.append(
            materialize_as_table(_find_merge_targets(edges, seed=len(merge_maps)))
        )
        edges = materialize_as_table(_contract_edges(edges, merge_maps[-1]))

    for merge_map in reversed(merge_maps):
        labels = merge_map.join(
            labels.withColumnRenamed("node", "into"), "into", "left"
        ).select("node", coalesce("component", "into").alias("component"))
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    hashes = [
        xxhash64(lit(seed), endpoint).alias(f"{endpoint}_turn") for endpoint in "ab"
    ]
    return (
        edges.hint("rebalance", "a")
        .select("a", "b", *hashes)
        .mapInArrow(
            _find_local_component_roots,
            f"node {node_type}, turn bigint, first {node_type}",
        )
        .groupBy("node")
        .agg(min_by("first", "turn").alias("into"))
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = edges.join(merge_map.toDF(endpoint, f"{endpoint}_into"), endpoint)
    target_cols = ("a_into", "b_into")
    merged = edges.select(
        least(*target_cols).alias("a"), greatest(*target_cols).alias("b")
    )
    return merged.filter(col("a") != col("b")).distinct()


def _find_local_component_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the connected node with the smallest hash (`turn`) in each edge batch."""
    for edges in coalesce_batches(batches, _EDGES_PER_BATCH):
        endpoints = pa.concat_arrays([*edges["a"].chunks, *edges["b"].chunks])
        hashes = np.concatenate([edges["a_turn"], edges["b_turn"]])
        hash_order = np.argsort(hashes)
        # Dictionary encoding indexes nodes by first appearance, so indices follow hash order.
        nodes = endpoints.take(hash_order).dictionary_encode()
        node_indices = np.empty(len(endpoints), np.int64)
        node_indices[hash_order] = nodes.indices
        node_hashes = np.empty(len(nodes.dictionary), np.int64)
        node_hashes[node_indices] = hashes

        roots = find_component_roots(*np.split(node_indices, 2), len(node_hashes))
        columns = [nodes.dictionary, node_hashes[roots], nodes.dictionary.take(roots)]
        yield pa.record_batch(columns, ["node", "turn", "first"])


def find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, given the edges `a`-`b`."""
    roots = np.arange(num_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

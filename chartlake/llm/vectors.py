"""Shared vector search helpers: score query blocks against row shards and merge the results.

Neither side is broadcast, so both can be arbitrarily large. Each task holds one block and one shard.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from chartlake.llm.batches import expand_group_indices
from chartlake.operators.kernels import ship_kernels

# Takes queries and rows, both sorted by id. Yields candidate row indices and scores for each query.
Scorer = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and only finite components."""
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite)
    return valid_vectors.select(col("vec_id").cast("bigint"), "embedding")


def to_dense_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert `lists` to a matrix of doubles.

    Rows are zero-padded or truncated to `width`, which defaults to the length of the longest list.
    """
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(sizes.max(initial=0), width or 0)))
    matrix[expand_group_indices(sizes)] = lists.flatten()
    return matrix[:, :width]


def search_in_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    scorer: Scorer,
    *,
    k: int,
    score_type: str,
    highest_first: bool,
    tile_rows: int,
) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Self-matches are excluded, and ties are broken by the smaller id. Duplicate ids on either side
    count once, with their best score. Blocks and shards hold about `tile_rows` rows each.
    """
    ship_kernels()
    n_blocks, n_shards = (
        max(math.ceil(df.count() / tile_rows), 1) for df in (queries, corpus)
    )
    queries = queries.withColumns({"block": _hash_to_tile(n_blocks)}).withColumn(
        "shard", _explode_tile_ids(n_shards)
    )
    corpus = corpus.withColumns({"shard": _hash_to_tile(n_shards)}).withColumn(
        "block", _explode_tile_ids(n_blocks)
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        matches = {"query_id": [], "vec_id": [], "score": []}
        scored = scorer(block, shard) if len(block) and len(shard) else ()
        for query_id, (row_idx, scores) in zip(block["vec_id"].to_numpy(), scored):
            non_self_idx = np.flatnonzero(ids[row_idx] != query_id)
            costs = -scores[non_self_idx] if highest_first else scores[non_self_idx]
            top_idx = non_self_idx[
                select_k_lowest_cost(ids[row_idx[non_self_idx]], costs, k)
            ]
            matches["query_id"].append(np.full(len(top_idx), query_id))
            matches["vec_id"].append(ids[row_idx[top_idx]])
            matches["score"].append(scores[top_idx])
        return pa.table(
            {name: np.concatenate(chunks) for name, chunks in matches.items() if chunks}
        )

    tiles = queries.groupBy("block", "shard").cogroup(corpus.groupBy("block", "shard"))
    matches = tiles.applyInArrow(
        search_tile, f"query_id bigint, vec_id bigint, score {score_type}"
    )
    score_order = desc("score") if highest_first else asc("score")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(score_order, "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def select_k_lowest_cost(ids: np.ndarray, costs: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` lowest-cost distinct `ids`, using selection, not a full sort."""
    kth = k
    while True:
        includes_all = kth >= len(costs)
        threshold = (
            costs.max(initial=0) if includes_all else np.partition(costs, kth)[kth]
        )
        candidates = np.flatnonzero(costs <= threshold)
        candidates = candidates[np.lexsort((ids[candidates], costs[candidates]))]
        first_idx = np.sort(np.unique(ids[candidates], return_index=True)[1])
        if includes_all or len(first_idx) >= k:
            return candidates[first_idx[:k]]
        kth = 2 * len(candidates)


def _hash_to_tile(n_tiles: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_tiles)).cast("int")


def _explode_tile_ids(n_tiles: int) -> Column:
    return explode(sequence(lit(0), lit(n_tiles - 1)))

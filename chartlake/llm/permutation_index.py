"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Nearby vectors rank a fixed set of pivots in a similar order by distance. Each vector is therefore
represented by its nearest pivots, nearest first, and added to the posting list of each. A query
reads only the posting lists of its own pivots, ranks the candidates by Spearman's footrule, and
computes exact distances for a shortlist. The lists are sharded by vector id to avoid skew: a dense
cluster spreads over all shards instead of filling one list.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, exists, xxhash64

from chartlake.llm.batches import (
    expand_group_indices,
    matrix_to_list_array,
    counts_to_offsets,
)
from chartlake.llm.vectors import (
    select_k_lowest_cost,
    to_dense_matrix,
    search_in_tiles,
    filter_valid_vectors,
)
from chartlake.operators.kernels import ship_kernels
from chartlake.scratch import materialize_as_table

_VECTORS_PER_BATCH = 512


@dataclass(frozen=True)
class PermutationIndex:
    """An index of `pivots` and `entries`: each vector's `vec_id`, `embedding` and `permutation`.

    Rows with a null id are excluded, as are vectors that are null, zero or contain a null or
    non-finite component. Shorter vectors are zero-padded. Other columns are ignored.
    """

    pivots: np.ndarray
    depth: int
    entries: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int = 2048,
        depth: int = 128,
        sample_rows: int = 4096,
    ) -> "PermutationIndex":
        """Index every vector by its `depth` nearest pivots.

        Pivots are selected farthest-first from a hash-based sample of up to `sample_rows` vectors.
        """
        vectors = _filter_searchable_vectors(vectors)
        sample = (
            vectors.orderBy(xxhash64("vec_id", "embedding"))
            .limit(sample_rows)
            .toArrow()
        )
        pivots = _select_farthest_first(to_dense_matrix(sample["embedding"]), n_pivots)
        depth = min(depth, len(pivots))
        return cls(
            pivots,
            depth,
            materialize_as_table(_with_permutations(vectors, pivots, depth)),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        shortlist: int = 400,
        tile_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id`, `score`.

        The score is the exact Euclidean distance, and ties go to the smaller id. A query never
        matches its own id, and returns all other ids if there are fewer than `k`. Rows that share
        an id count once, at their smallest distance. Each shard of about `tile_rows` vectors
        reranks `shortlist` candidates; the ratio of the two trades run time for recall.
        """
        return search_in_tiles(
            _with_permutations(
                _filter_searchable_vectors(queries), self.pivots, self.depth
            ),
            self.entries,
            partial(
                _compute_shortlist_distances, len(self.pivots), max(shortlist, k + 1)
            ),
            k=k,
            score_type="double",
            highest_first=False,
            tile_rows=tile_rows,
        )


class InvertedFiles:
    """An inverted index from each pivot to its vectors and its position in their permutations."""

    def __init__(self, permutations: np.ndarray, n_pivots: int):
        self._n_vectors, self._depth = permutations.shape
        pivots = permutations.ravel().astype(np.min_scalar_type(n_pivots))
        self._vectors, self._places = np.divmod(
            np.argsort(pivots, kind="stable"), self._depth
        )
        self._sizes = np.bincount(pivots, minlength=n_pivots)
        self._starts = counts_to_offsets(self._sizes)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Compute Spearman's footrule distance from `permutation` to every indexed vector.

        A pivot missing from a permutation is ranked just past its end. Disjoint permutations are
        therefore at the maximum distance, and only shared pivots need to be scanned.
        """
        query_ranks, offsets = expand_group_indices(self._sizes[permutation])
        postings = self._starts[permutation][query_ranks] + offsets
        reductions = 2 * (self._depth - np.maximum(query_ranks, self._places[postings]))
        total_reductions = np.bincount(
            self._vectors[postings], reductions, self._n_vectors
        )
        return self._depth * (self._depth + 1) - total_reductions


def _filter_searchable_vectors(vectors: DataFrame) -> DataFrame:
    return (
        filter_valid_vectors(vectors)
        .filter(exists("embedding", lambda x: x != 0))
        .distinct()
    )


def _select_farthest_first(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select up to `n_pivots` distinct rows by farthest-first traversal."""
    selected = []
    min_sq_distances = np.full(len(sample), np.inf)
    sq_norms = np.square(sample).sum(axis=1)
    while len(selected) < n_pivots and min_sq_distances.max(initial=0) > 0:
        selected.append(row := min_sq_distances.argmax())
        min_sq_distances = np.minimum(
            min_sq_distances, sq_norms - 2 * (sample @ sample[row]) + sq_norms[row]
        )
        min_sq_distances[row] = 0
    return sample[selected]


def _with_permutations(vectors: DataFrame, pivots: np.ndarray, depth: int) -> DataFrame:
    ship_kernels()
    half_sq_norms = np.square(pivots).sum(axis=1) / 2

    def find_nearest_pivots(embeddings: pa.Array) -> np.ndarray:
        distance_scores = (
            half_sq_norms - to_dense_matrix(embeddings, pivots.shape[1]) @ pivots.T
        )
        nearest = np.argpartition(distance_scores, depth - 1, axis=1)[:, :depth]
        order = np.take_along_axis(distance_scores, nearest, axis=1).argsort(axis=1)
        return np.take_along_axis(nearest, order, axis=1).astype(np.int32)

    @arrow_udf("array<int>")
    def compute_permutations(embeddings: pa.Array) -> pa.Array:
        starts = range(0, len(embeddings), _VECTORS_PER_BATCH)
        chunks = [
            find_nearest_pivots(embeddings.slice(start, _VECTORS_PER_BATCH))
            for start in starts
        ]
        return matrix_to_list_array(np.concatenate(chunks))

    return vectors.withColumn("permutation", compute_permutations("embedding"))


def _compute_shortlist_distances(
    n_pivots: int, shortlist: int, queries: pa.Table, rows: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    inverted_index = InvertedFiles(_to_permutation_matrix(rows), n_pivots)
    ids, vectors = rows["vec_id"].to_numpy(), to_dense_matrix(rows["embedding"])
    query_vectors = to_dense_matrix(queries["embedding"])
    n_dims = max(vectors.shape[1], query_vectors.shape[1])
    vectors, query_vectors = (
        np.pad(m, [(0, 0), (0, n_dims - m.shape[1])]) for m in (vectors, query_vectors)
    )
    for query, permutation in zip(query_vectors, _to_permutation_matrix(queries)):
        closest = select_k_lowest_cost(
            ids, inverted_index.footrule(permutation), shortlist
        )
        candidate_idx = np.flatnonzero(np.isin(ids, ids[closest]))
        # cumsum adds the components sequentially, so zero-padding cannot change a distance.
        yield candidate_idx, np.sqrt(
            np.square(vectors[candidate_idx] - query).cumsum(axis=1)[:, -1]
        )


def _to_permutation_matrix(entries: pa.Table) -> np.ndarray:
    return (
        entries["permutation"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(entries), -1)
    )

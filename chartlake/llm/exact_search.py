"""Exact top-k inner product search using term-at-a-time scoring.

Vectors are sparse rows of terms and integer weights. Each shard builds an inverted index with one
posting list per term. For each query, the weighted postings of its terms are accumulated into a
dense score array. Each shard selects its local top k, and the results are then merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, struct, transform

from chartlake.llm.vectors import search_in_tiles, filter_valid_vectors

_INT64_MAX = np.iinfo(np.int64).max


def quantize(vectors_df: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize embeddings into sparse rows of `vec_id`, `terms` and `weights`.

    Each weight is floor(`scale` * x), clamped to the int64 range; zero weights are omitted. Rows
    with a null id, a null vector, or a null or non-finite component are dropped. Other columns are
    ignored.
    """
    entries = transform(
        "embedding",
        lambda x, term: struct(
            term.alias("term"), floor(x.cast("double") * scale).alias("w")
        ),
    )
    nonzero = F.filter(entries, lambda entry: entry["w"] != 0).alias("entries")
    sparse_df = filter_valid_vectors(vectors_df).select("vec_id", nonzero)
    return sparse_df.select("vec_id", "entries.term", "entries.w").toDF(
        "vec_id", "terms", "weights"
    )


def find_top_inner_products(
    queries: DataFrame, rows: DataFrame, k: int = 10, tile_rows: int = 16_384
) -> DataFrame:
    """Find the `k` sparse `rows` with the highest inner product for each sparse query.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, with fewer than `k` results if there
    are fewer rows. All rows except those with the query's own id are scored; rows that share no
    term with the query score 0. Ties are broken by ascending id. Rows are deduplicated by id,
    keeping the highest score. Scores that overflow int64 are clamped, preserving their sign.
    `tile_rows` affects performance only.
    """
    queries, rows = (
        df.select("vec_id", "terms", "weights").distinct() for df in (queries, rows)
    )
    return search_in_tiles(
        queries,
        rows,
        _compute_inner_products,
        k=k,
        score_type="bigint",
        highest_first=True,
        tile_rows=tile_rows,
    )


def _compute_inner_products(
    queries: pa.Table, rows: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    postings = _build_posting_lists(rows)
    max_abs_weights = {
        term: max(-int(w.min()), int(w.max())) for term, (_, w) in postings.items()
    }
    all_row_indices = np.arange(len(rows))
    for terms, weights in zip(queries["terms"], queries["weights"]):
        query = [
            entry
            for entry in zip(terms.as_py(), weights.as_py())
            if entry[0] in postings
        ]
        # Fall back to arbitrary-precision Python integers for the rare query that could overflow.
        fits_int64 = (
            sum(abs(weight) * max_abs_weights[term] for term, weight in query)
            <= _INT64_MAX
        )
        scores = np.zeros(len(rows), np.int64 if fits_int64 else object)
        for term, weight in query:
            row_indices, row_weights = postings[term]
            np.add.at(
                scores,
                row_indices,
                row_weights.astype(scores.dtype, copy=False) * weight,
            )
        yield all_row_indices, (
            scores
            if fits_int64
            else scores.clip(-_INT64_MAX, _INT64_MAX).astype(np.int64)
        )


def _build_posting_lists(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Build an inverted index that maps each term to its row indices and weights."""
    terms = pc.list_flatten(rows["terms"]).to_numpy()
    sort_order = np.argsort(terms, kind="stable")
    row_indices = pc.list_parent_indices(rows["terms"].combine_chunks()).to_numpy()[
        sort_order
    ]
    weights = pc.list_flatten(rows["weights"]).to_numpy()[sort_order]
    unique_terms, starts = np.unique(terms[sort_order], return_index=True)
    posting_lists = zip(
        np.split(row_indices, starts[1:]), np.split(weights, starts[1:])
    )
    return dict(zip(unique_terms.tolist(), posting_lists))

"""Find classes of near-duplicate documents with DartMinHash and LSH banding.

1. Compute a signature from each text's count-weighted word shingles and deduplicate exact copies.
2. Texts with a matching band share an LSH bucket. Buckets with the same minimum text hash merge
   into a candidate group (the `circle` column), so each text is shuffled to a few groups rather
   than to all its buckets.
3. Compute exact similarities within each group and emit one edge per text, never all pairs. Large
   groups are split into tiles, each of which is compared with the first tile. This connects large
   sets of near-duplicates in linear time.
4. Flag the texts that remain unmatched (the `is_stray` column). Shingle frequencies prune the
   singletons among them, which have too many unique shingles to reach the threshold with any text.
   This handles large sets of texts that share only boilerplate in linear time. Only the remaining
   unmatched texts are compared with every other tile.
5. The connected components of the similarity graph are the duplicate classes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from chartlake.llm.batches import (
    SLICE_BYTES,
    expand_group_indices,
    map_texts,
    matrix_to_list_array,
    null_to_empty,
    iter_slices,
    make_unique_column_name,
)
from chartlake.llm.darts import WeightedSets, compute_signatures
from chartlake.llm.words import Words, position_weights, mix64
from chartlake.operators.components import connected_components, find_component_roots
from chartlake.operators.kernels import (
    release_memory,
    with_memory_release,
    ship_kernels,
)
from chartlake.scratch import materialize_as_table

_TEXTS_PER_TILE = 512
_SHINGLES_PER_BATCH = 4096
_COUNT_BATCH_BYTES = 1 << 21
_TILE_RESULT_SCHEMA = "circle bigint, digest binary, root binary, is_stray boolean"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with a similarity of s shares no band with probability (1 - s ** band_rows) ** bands: by
    default 5e-5 at the threshold and 2e-10 at 0.9. `tile_bytes` affects only performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    tile_bytes: int = 1 << 20


def find_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the smallest id in its class) and `class_size`.

    Two texts match if the weighted Jaccard similarity of their shingle counts reaches the
    threshold, and a class is a connected component of matches. Texts are compared in full. A text
    shorter than a shingle counts as one shingle, so null, empty and blank texts form one class.
    Duplicate rows each count toward the size. `class_id` is null only if every id in the class is
    null. Sharing an id does not make rows match. Other columns are ignored.
    """
    members = _assign_classes(docs, similarity)
    classes = members.groupBy("class").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("class_size")
    )
    labelled = members.join(materialize_as_table(classes), "class")
    return labelled.select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per class defined by `find_duplicate_classes`.

    The row with the smallest `doc_id` is kept, with nulls last. A content hash breaks ties.
    """
    first_row = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first")
    representatives = _assign_classes(docs, similarity).groupBy("class").agg(first_row)
    key_col = make_unique_column_name(docs, "key")
    rank_col = make_unique_column_name(docs, "turn")
    representatives = representatives.select(
        _row_key(col("first.digest"), col("first.doc_id")).alias(key_col)
    )

    other_columns = to_json(struct(docs["*"]).dropFields("text"))
    dedup_window = Window.partitionBy(key_col).orderBy(xxhash64(other_columns))
    keyed = docs.withColumn(key_col, _row_key(_text_digest(), col("doc_id")))
    deduplicated = keyed.withColumn(rank_col, row_number().over(dedup_window)).filter(
        col(rank_col) == 1
    )
    return deduplicated.join(representatives, key_col, "left_semi").drop(
        key_col, rank_col
    )


def count_shingles(texts: pa.Array, length: int) -> WeightedSets:
    """Count the shingles of `length` words in each text. A shorter text is a single shingle."""
    words = Words(texts)
    starts = np.flatnonzero(words.remaining() >= length)
    short_rows = np.flatnonzero(words.counts < length)
    short_idx, positions = expand_group_indices(words.counts[short_rows])
    short_hashes = np.zeros(len(short_rows), np.uint64)
    weighted_hashes = (
        words.hashes[words.offsets[short_rows][short_idx] + positions]
        * position_weights(length)[positions]
    )
    np.add.at(short_hashes, short_idx, weighted_hashes)

    shingles = np.concatenate(
        [words.window_hashes(starts, length), mix64(short_hashes)]
    )
    text_idx = np.concatenate([words.owners[starts], short_rows])
    keys = shingles + mix64(np.arange(len(texts)))[text_idx]
    order = np.argsort(keys)
    run_starts = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
    counts = np.diff(run_starts, append=len(keys))
    return WeightedSets(
        len(texts), text_idx[order[run_starts]], shingles[order[run_starts]], counts
    )


def weighted_jaccard(sets: WeightedSets) -> np.ndarray:
    """Compute the exact pairwise weighted Jaccard similarities of count-weighted sets."""
    set_idx, tokens = _hash_shingle_occurrences(sets)
    _, token_idx, doc_freqs = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = doc_freqs > 1
    rows = set_idx[is_shared[token_idx]]
    columns = (is_shared.cumsum() - 1)[token_idx[is_shared[token_idx]]]

    intersections = np.zeros((sets.count, sets.count))
    for start in range(0, is_shared.sum(), _SHINGLES_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _SHINGLES_PER_BATCH)
        incidence = np.zeros(
            (sets.count, columns[in_batch].max() - start + 1), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += incidence @ incidence.T
    set_sizes = np.bincount(set_idx, minlength=sets.count)
    np.fill_diagonal(intersections, set_sizes)
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def find_singletons(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `digest` of each of the distinct `texts` that is guaranteed to match no other.

    A match requires an intersection of at least the threshold times either text's size, and a
    shingle that is unique to one text cannot be part of it.
    """
    ship_kernels()
    texts = texts.select("digest", "text", xxhash64("digest").alias("owner"))
    partial_counts = texts.drop("digest").mapInArrow(
        with_memory_release(
            partial(_count_token_frequencies, similarity.shingle_words)
        ),
        "token bigint, holders bigint, owner bigint, size bigint",
    )
    token_counts = partial_counts.groupBy("token").agg(
        F.sum("holders").alias("holders"),
        *[F.min(name).alias(name) for name in ("owner", "size")],
    )
    unique_counts = (
        token_counts.filter(col("holders") == 1).groupBy("owner", "size").count()
    )
    max_similarity = (col("size") - col("count")) / col("size")
    below_threshold = unique_counts.filter(max_similarity < similarity.threshold)
    # A 64-bit hash keeps the shuffle small. Texts with colliding hashes are never pruned.
    hash_counts = texts.groupBy("owner").agg(
        F.min("digest").alias("digest"), count("*").alias("n")
    )
    return (
        hash_counts.filter(col("n") == 1)
        .join(below_threshold, "owner", "left_semi")
        .select("digest")
    )


def _count_token_frequencies(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each token's per-slice document frequency, with one containing text's hash and size."""
    for batch in batches:
        for rows in iter_slices(batch["text"], _COUNT_BATCH_BYTES):
            text_idx, tokens = _hash_shingle_occurrences(
                count_shingles(batch["text"][rows], length)
            )
            distinct_tokens, first_idx, doc_freqs = np.unique(
                tokens, return_index=True, return_counts=True
            )
            first_text_idx = text_idx[first_idx]
            text_columns = (
                batch["owner"][rows].take(first_text_idx),
                np.bincount(text_idx)[first_text_idx],
            )
            columns = [distinct_tokens.view(np.int64), doc_freqs, *text_columns]
            yield pa.record_batch(columns, ["token", "holders", "owner", "size"])


def _hash_shingle_occurrences(sets: WeightedSets) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and hash of each numbered shingle occurrence.

    Numbering the occurrences reduces multiset intersection to plain set intersection.
    """
    entry_idx, occurrence = expand_group_indices(sets.weights)
    return sets.owners[entry_idx], sets.elements[entry_idx] + mix64(occurrence)


def _text_digest() -> Column:
    return unhex(md5(null_to_empty("text")))


def _row_key(digest: Column, doc_id: Column) -> Column:
    return concat(digest, null_to_empty(doc_id.cast("string")).cast("binary"))


def _assign_classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, its text `digest` and a digest that identifies its `class`."""
    texts = docs.select(
        "doc_id", _text_digest().alias("digest"), null_to_empty("text").alias("text")
    )
    bands = map_texts(
        col("text"), partial(_compute_band_keys, similarity), "array<bigint>"
    )
    # Weight texts by byte size, bounded to limit both the texts per tile and the number of tiles.
    tile_fraction = octet_length("text") / similarity.tile_bytes
    load = ceil(least(tile_fraction, lit(1)) * _TEXTS_PER_TILE) + 1
    signatures = materialize_as_table(
        texts.select("doc_id", "digest", load.alias("load"), bands.alias("bands"))
    )
    candidates = _assign_tiles(
        _assign_candidate_groups(signatures.drop("doc_id").distinct()), "tile"
    )
    distinct_texts = texts.drop("doc_id").dropDuplicates(["digest"])
    edges = _build_similarity_edges(
        materialize_as_table(candidates.join(distinct_texts, "digest")), similarity
    )
    classes = materialize_as_table(connected_components(edges).toDF("digest", "class"))
    labelled = signatures.select("doc_id", "digest").join(classes, "digest", "left")
    return labelled.withColumn("class", coalesce("class", "digest"))


def _compute_band_keys(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    signature_size = similarity.bands * similarity.band_rows
    signatures = compute_signatures(
        count_shingles(texts, similarity.shingle_words), signature_size
    )
    weighted_hashes = mix64(signatures.view(np.uint64)) * position_weights(
        signature_size
    )
    keys = weighted_hashes.reshape(len(texts), similarity.bands, -1).sum(axis=2)
    return matrix_to_list_array(keys.view(np.int64))


def _assign_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Assign texts that share a bucket to the candidate group keyed by its minimum text hash."""
    postings = signatures.select("digest", "load", explode("bands").alias("bucket"))
    buckets = postings.groupBy("bucket").agg(
        F.min(xxhash64("digest")).alias("circle"), count("*").alias("texts")
    )
    shared_buckets = materialize_as_table(
        buckets.filter(col("texts") > 1).drop("texts")
    )
    members = (
        postings.join(shared_buckets, "bucket")
        .select("circle", "digest", "load")
        .distinct()
    )
    return materialize_as_table(members)


def _assign_tiles(members: DataFrame, tile_col: str) -> DataFrame:
    """Hash-partition each candidate group into `n_<tile_col>s` tiles of bounded load."""
    n_tiles = ceil(F.sum("load") / _TEXTS_PER_TILE).alias(f"n_{tile_col}s")
    with_counts = members.join(
        materialize_as_table(members.groupBy("circle").agg(n_tiles)), "circle"
    )
    return with_counts.withColumn(
        tile_col, pmod(xxhash64("digest", lit(tile_col)), f"n_{tile_col}s")
    )


def _build_similarity_edges(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build edges `a`-`b` with the same connectivity as all matches within each candidate group."""
    tile = col("tile")
    last_tile = col("n_tiles") - 1
    later_tiles = sequence(least(lit(1), last_tile), last_tile)

    def compare_texts(texts: pa.Table) -> pa.Table:
        result = _link_texts_in_tile(similarity, texts.sort_by("digest"))
        if texts.nbytes > SLICE_BYTES:
            release_memory()
        return result

    target_tiles = explode(when(tile == 0, later_tiles).otherwise(array(tile)))
    tile_pairs = members.withColumn("visit", target_tiles).groupBy("circle", "visit")
    first_pass = materialize_as_table(
        tile_pairs.applyInArrow(compare_texts, _TILE_RESULT_SCHEMA)
    )

    is_edge = col("digest") != col("root")
    edges = first_pass.filter(is_edge)
    unmatched = first_pass.filter("is_stray").select("circle", "digest")
    if not unmatched.isEmpty():
        tile_pairs = _route_unmatched_to_tiles(members, unmatched, similarity).groupBy(
            "circle", "group", "visit"
        )
        extra_edges = tile_pairs.applyInArrow(
            compare_texts, _TILE_RESULT_SCHEMA
        ).filter(is_edge)
        edges = edges.union(materialize_as_table(extra_edges))
    return edges.select("digest", "root").toDF("a", "b")


def _route_unmatched_to_tiles(
    members: DataFrame, unmatched: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each `group` of unmatched texts with every tile (`visit`) of texts left to compare.

    Singletons are pruned from both sides, and the remaining texts are re-tiled.
    """
    pending_groups = materialize_as_table(unmatched.select("circle").distinct())
    remaining = (
        members.filter(col("tile") > 0)
        .join(pending_groups, "circle")
        .drop("tile", "n_tiles")
    )
    texts = materialize_as_table(
        remaining.select("digest", "text").dropDuplicates(["digest"])
    )
    singletons = materialize_as_table(find_singletons(texts, similarity))
    targets = _assign_tiles(
        materialize_as_table(remaining.join(singletons, "digest", "left_anti")), "tile"
    )

    probes = _assign_tiles(
        materialize_as_table(targets.join(unmatched, unmatched.columns)), "group"
    )
    probe_groups = materialize_as_table(probes.select("circle", "group").distinct())
    all_tiles = explode(sequence(lit(0), col("n_tiles") - 1))
    replicated_targets = targets.join(probe_groups, "circle").withColumn(
        "visit", col("tile")
    )
    return (
        probes.drop("n_groups")
        .withColumn("visit", all_tiles)
        .unionByName(replicated_targets)
    )


def _link_texts_in_tile(similarity: SimilarityConfig, texts: pa.Table) -> pa.Table:
    """Link each text to the first text in its local component, and flag unmatched texts.

    The largest component within a candidate group's first tile is the same in every comparison
    with that tile. Texts connected to it are therefore transitively connected, and need not be
    compared with each other.
    """
    shingles = count_shingles(texts["text"].combine_chunks(), similarity.shingle_words)
    src, dst = np.nonzero(
        np.triu(weighted_jaccard(shingles) >= similarity.threshold, 1)
    )
    roots = find_component_roots(src, dst, len(texts))

    in_first_tile = texts["tile"].to_numpy() == 0
    is_unmatched = ~in_first_tile & (texts["n_tiles"].to_numpy() > 2)
    if is_unmatched.any() and in_first_tile.any():
        is_internal = in_first_tile[src] & in_first_tile[dst]
        first_tile_roots = find_component_roots(
            src[is_internal], dst[is_internal], len(texts)
        )[in_first_tile]
        is_unmatched &= roots != roots[np.bincount(first_tile_roots).argmax()]
    columns = [
        texts["circle"],
        texts["digest"],
        texts["digest"].take(roots),
        is_unmatched,
    ]
    result = pa.table(columns, ["circle", "digest", "root", "is_stray"])
    return result.filter(is_unmatched | (roots != np.arange(len(texts))))

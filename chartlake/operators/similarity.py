"""Exact Jaccard similarity between sets, without comparing all sets that share an element.

Each input row has an `owner` (the set ID) and the element columns. Duplicate rows are allowed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    floor,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chartlake.operators.components import connected_components
from chartlake.operators.joins import join_skewed_totals
from chartlake.operators.keys import number_rows
from chartlake.operators.ranking import top_n_per_group
from chartlake.scratch import materialize_as_table

# Maximum number of elements stored per row, regardless of set size.
CHUNK_SIZE = 4096


@dataclass(frozen=True)
class SimilarityThreshold:
    """Two sets are similar if they share at least `min_shared` elements and their Jaccard
    similarity is at least `threshold`."""

    threshold: Fraction
    min_shared: int = 1

    def is_reached(self, overlap: Column, total_size: Column) -> Column:
        """Check the threshold for sets with `overlap` shared elements and summed `total_size`."""
        union_size = total_size - overlap
        return (overlap >= self.min_shared) & (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def find_similarity_groups(
    df: DataFrame,
    element_cols: Sequence[str],
    threshold: SimilarityThreshold,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Group owners by the connected components of the set similarity graph.

    Returns each `owner` with its `group_id` (the group's smallest owner), `group_size` and number
    of direct `links`. Identical sets are deduplicated by a 128-bit fingerprint before comparison,
    so many copies cost no more to compare than a single set.
    """
    chunks = materialize_as_table(build_chunked_sets(df, element_cols, chunk_size))
    # Sets smaller than `min_shared` cannot match even identical sets, so keep them separate.
    singleton_key = when(col("size") < threshold.min_shared, col("owner"))
    owners = chunks.filter(col("onward") == col("size")).select(
        "owner", struct("size", "fingerprint", singleton_key).alias("content")
    )
    distinct_sets = materialize_as_table(
        owners.groupBy("content")
        .agg(F.min("owner").alias("owner"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )

    nodes = chunks.join(distinct_sets.select("owner", "node"), "owner")
    pairs = materialize_as_table(
        _verify_candidate_pairs(
            _generate_candidate_pairs(nodes, threshold), nodes, threshold
        )
    )
    neighbour_counts = (
        pairs.union(pairs.select("b", "a"))
        .join(distinct_sets.select(col("node").alias("b"), "copies"), "b")
        .groupBy(col("a").alias("node"))
        .agg(F.sum("copies").alias("neighbours"))
    )
    clustered = materialize_as_table(
        distinct_sets.join(neighbour_counts, "node", "left")
        .join(connected_components(pairs), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    groups = clustered.groupBy("component").agg(
        F.min("owner").alias("group_id"), F.sum("copies").alias("group_size")
    )
    degree = coalesce("neighbours", lit(0)) + col("copies") - 1
    return owners.join(
        join_skewed_totals(clustered.drop("owner"), groups, "component"), "content"
    ).select("owner", "group_id", "group_size", degree.alias("links"))


def find_most_similar(
    df: DataFrame, element_cols: Sequence[str], k: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """For each owner `a`, return the top `k` other owners `b` by positive Jaccard `similarity`.

    Also returns the rank (`position`, smaller owner first on ties) and intersection size (`shared`).
    """
    chunks = materialize_as_table(build_chunked_sets(df, element_cols, chunk_size))
    return _select_top_k_pairs(generate_top_k_candidates(chunks, k), chunks, k).drop(
        "total"
    )


def generate_top_k_candidates(chunks: DataFrame, k: int) -> DataFrame:
    """Return candidate pairs `a`, `b` and their `total` size, including each owner's top `k`.

    A few likely matches give each owner a lower bound on its k-th best similarity. With elements
    ordered by ascending frequency, a pair is kept only if its remaining elements could still reach
    that bound. Very frequent elements come last, so they generate almost no candidates.
    """
    elements = _explode_elements(chunks).select(
        "chunk", "offset", "owner", "size", "remaining"
    )
    elements = materialize_as_table(elements)
    a, b = (
        elements.toDF("chunk", "offset", side, f"{side}_size", f"{side}_left")
        for side in "ab"
    )
    total_size = (col("a_size") + col("b_size")).alias("total")

    # A shared element raises similarity most for small sets, and rare elements are most selective.
    smallest_sets = top_n_per_group(b, ["chunk", "offset"], ["b_size", "b"], k + 1)
    matches = a.join(materialize_as_table(smallest_sets), ["chunk", "offset"]).filter(
        "a <> b"
    )
    rarity_scores = matches.groupBy("a", "b", total_size).agg(
        F.sum("a_left").alias("rarity")
    )
    seeds = top_n_per_group(
        rarity_scores, ["a"], [-col("rarity") / col("total"), "b"], 2 * k
    )
    kth = _select_top_k_pairs(seeds, chunks, k).filter(col("position") == k)
    bounds = materialize_as_table(
        kth.select("a", "similarity", "b").toDF("a", "bar", "bar_owner")
    )

    lower = coalesce("bar", lit(0.0))
    max_overlap = least("a_left", "b_left")
    probes = a.join(bounds, "a", "left").filter(col("a_left") / col("a_size") >= lower)
    upper = max_overlap / (total_size - max_overlap)
    return (
        probes.join(b, ["chunk", "offset"])
        .filter((upper > lower) | (upper == lower) & (col("b") <= col("bar_owner")))
        .filter("a <> b")
        .select("a", "b", total_size)
        .distinct()
    )


def _select_top_k_pairs(pairs: DataFrame, chunks: DataFrame, k: int) -> DataFrame:
    overlaps = _with_intersection_size(pairs, chunks.withColumnRenamed("owner", "node"))
    scored = overlaps.withColumn(
        "similarity", col("shared") / (col("total") - col("shared"))
    )
    return top_n_per_group(
        scored.filter("shared > 0"), ["a"], [desc("similarity"), "b"], k
    )


def _explode_elements(chunks: DataFrame) -> DataFrame:
    """Explode sets to one row per element; `remaining` counts that element and all later ones."""
    elements = chunks.select("*", posexplode("offsets").alias("place", "offset"))
    return elements.withColumn("remaining", col("onward") - col("place"))


def build_chunked_sets(
    df: DataFrame, element_cols: Sequence[str], chunk_size: int
) -> DataFrame:
    """Assign element IDs by ascending frequency and split each set into chunks by ID range.

    Each row has the sorted `offsets` of a set's elements within one `chunk`, the element count of
    this and later chunks (`onward`), and the whole set's `size` and `fingerprint`. Elements of
    similar frequency keep their natural order, so that a set tends to span few chunks.
    """
    frequencies = df.groupBy(*element_cols).agg(
        floor(log2(count("*"))).alias("commonness")
    )
    element_ids = number_rows(
        frequencies, ["commonness", *element_cols], "number", start=0
    )
    offset = (col("number") % chunk_size).cast("smallint")
    chunks = (
        df.join(element_ids, list(element_cols))
        .groupBy("owner", floor(col("number") / chunk_size).alias("chunk"))
        .agg(sort_array(collect_set(offset)).alias("offsets"))
    )
    owner_window = Window.partitionBy("owner")
    hashes = [bit_xor(xxhash64(lit(seed), "chunk", "offsets")) for seed in (0, 1)]
    return chunks.withColumns(
        {
            "onward": F.sum(F.size("offsets")).over(
                owner_window.orderBy(desc("chunk"))
            ),
            "size": F.sum(F.size("offsets")).over(owner_window),
            "fingerprint": struct(
                *[hash_expr.over(owner_window) for hash_expr in hashes]
            ),
        }
    )


def _generate_candidate_pairs(
    chunks: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Return candidate node pairs `a`, `b` and their `total` size, including all similar pairs.

    Uses prefix filtering (Xiao et al., 2008). A shared element generates a candidate only if both
    sets have enough elements remaining to reach the threshold, which prunes the most frequent ones.
    """
    size = col("size")
    remaining = col("remaining")
    elements = _explode_elements(chunks)

    def select_prefixes(side: str, min_other_size: Column) -> DataFrame:
        prefix_elements = elements.filter(
            threshold.is_reached(remaining, size + min_other_size)
        )
        projected = prefix_elements.select("chunk", "offset", "node", size, remaining)
        return projected.toDF(
            "chunk", "offset", side, f"{side}_size", f"{side}_remaining"
        )

    total_size = col("a_size") + col("b_size")
    # Spark estimates sizes from before the explode, so force a sort-merge join to avoid a broadcast.
    return (
        select_prefixes("a", size)
        .join(select_prefixes("b", remaining).hint("merge"), ["chunk", "offset"])
        .filter(threshold.is_reached(least("a_remaining", "b_remaining"), total_size))
        .filter("a_size < b_size OR a_size = b_size AND a < b")
        .select("a", "b", total_size.alias("total"))
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, chunks: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Return the candidate pairs that reach the threshold, using exact intersection sizes."""
    overlaps = _with_intersection_size(candidates, chunks)
    return overlaps.filter(threshold.is_reached(col("shared"), col("total"))).select(
        "a", "b"
    )


def _with_intersection_size(pairs: DataFrame, chunks: DataFrame) -> DataFrame:
    node_chunks = chunks.select("node", "chunk", "offsets")
    return (
        pairs.join(node_chunks.toDF("a", "chunk", "a_offsets"), "a")
        .join(node_chunks.toDF("b", "chunk", "b_offsets"), ["b", "chunk"])
        .groupBy("a", "b", "total")
        .agg(F.sum(F.size(array_intersect("a_offsets", "b_offsets"))).alias("shared"))
    )

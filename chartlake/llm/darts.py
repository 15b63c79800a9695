"""DartMinHash signatures of weighted sets (based on Christiani, 2020).

Each element seeds a unit-rate Poisson process of points ("darts") in the (weight, rank) plane. A
dart hits a set if its weight is below the element's weight in that set. Each dart is hashed to a
signature bucket, and the signature stores the minimum rank of the hits in each bucket. Two sets
collide in a bucket with probability equal to their weighted Jaccard similarity: the sum of the
element-wise minimum weights divided by the sum of the element-wise maximum weights.

Only low-rank darts are generated, so a signature of k buckets for n elements costs about
n + k log k hashes instead of n * k.
"""

import math
from typing import NamedTuple

import numpy as np

from chartlake.llm.batches import expand_group_indices
from chartlake.llm.words import GOLDEN_GAMMA, mix64

# Inverse CDF lookup table that maps 16 random bits to a cell's Poisson(1) dart count.
_POISSON_COUNT_TABLE = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.int8)


class WeightedSets(NamedTuple):
    """A batch of `count` weighted sets, stored as parallel arrays.

    Each entry has a set index (`owners`), an element hash and a positive weight.
    """

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def compute_signatures(sets: WeightedSets, num_buckets: int) -> np.ndarray:
    """Return the minimum rank of the dart hits for each set and signature bucket.

    Ranks are infinite for an empty set. This is fastest for weights of 1 or more, such as counts.
    """
    _, set_ids, elements, weights = sets
    total_weights = np.bincount(set_ids, weights, sets.count)
    min_ranks = np.full((sets.count, num_buckets), np.inf)
    # This many hits fill every bucket for about 95% of sets. The rest retry with a higher max rank.
    target_hits = num_buckets * (math.log(num_buckets) + 3)
    while len(set_ids):
        entry_idx, ranks, hashes = _generate_dart_hits(
            elements, weights, target_hits / total_weights[set_ids]
        )
        buckets = (hashes * num_buckets) >> 32
        np.minimum.at(
            min_ranks.ravel(), set_ids[entry_idx] * num_buckets + buckets, ranks
        )
        incomplete = np.isinf(min_ranks).any(axis=1)[set_ids]
        set_ids = set_ids[incomplete]
        elements = elements[incomplete]
        weights = weights[incomplete]
        target_hits *= 2
    return min_ranks


def _generate_dart_hits(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entry index, rank and 32-bit hash of each dart within the weight and rank limits.

    The plane is partitioned by weight into regions (0 to 1, 1 to 3, 3 to 7 and so on), and each
    region by rank into unit-area cells. A cell's darts are determined solely by its hash.
    """
    entry_idx, level = expand_group_indices(
        np.ceil(np.log2(1 + weights)).astype(np.int64)
    )
    region_hashes = mix64(elements[entry_idx] + level.view(np.uint64) * GOLDEN_GAMMA)
    widths = (1 << level).astype(float)
    coverage = (weights[entry_idx] + 1) / widths - 1
    max_scaled_ranks = max_ranks[entry_idx] * widths

    region_idx, cell_offset = expand_group_indices(
        np.ceil(max_scaled_ranks).astype(np.int64)
    )
    cell_hashes = mix64(region_hashes[region_idx] + cell_offset.view(np.uint64))
    cell_idx, dart_offset = expand_group_indices(
        _POISSON_COUNT_TABLE[cell_hashes.astype(np.uint16)]
    )
    dart_hashes = mix64(cell_hashes[cell_idx] + dart_offset.view(np.uint64))
    region_idx = region_idx[cell_idx]

    scaled_ranks = (
        cell_offset[cell_idx] + (dart_hashes >> np.uint64(11)).view(np.int64) * 2.0**-53
    )
    in_range = np.flatnonzero(scaled_ranks <= max_scaled_ranks[region_idx])
    region_idx = region_idx[in_range]
    scaled_ranks = scaled_ranks[in_range]
    bits = mix64(dart_hashes[in_range])
    hits = np.flatnonzero(
        (bits >> np.uint64(32)).view(np.int64) * 2.0**-32 < coverage[region_idx]
    )
    region_idx = region_idx[hits]
    return (
        entry_idx[region_idx],
        scaled_ranks[hits] / widths[region_idx],
        bits[hits].view(np.int64) & 0xFFFFFFFF,
    )

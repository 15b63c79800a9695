"""Deterministic k-means for low-dimensional dense vectors."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    from_json,
    lit,
    log,
    max_by,
    nullif,
    shiftrightunsigned,
    transform,
    xxhash64,
    zip_with,
)

from chartlake.operators.convergence import bounded_iterations
from chartlake.operators.kernels import ship_kernels

# Coordinates are quantized to multiples of this step, so totals do not depend on summation order.
_QUANTIZATION_STEP = 2.0**-30


def fit_centres(
    points: DataFrame,
    key_cols: Sequence[str],
    k: int,
    attempts: int,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Fit k-means from `attempts` initializations and return the centres of the best run.

    Values in `vector` must be between -1 and 1. Returns fewer than `k` centres only if there are
    fewer distinct points. Initial centres are sampled using a hash of `key_cols`, and all runs
    share each scan of `points`. Iteration stops when no centre moves by more than `tolerance`.
    """
    ship_kernels()
    centres = _init_centres(points, key_cols, k, attempts)
    if not centres.size:
        return np.empty((0, 0))
    vectors = points.select("vector")
    for _ in bounded_iterations("K-means", limit=1000):
        partial_sums = vectors.mapInArrow(
            partial(_compute_cluster_sums, centres), "cell bigint, total bigint"
        )
        totals = (
            partial_sums.groupBy("cell")
            .sum("total")
            .toArrow()
            .sort_by("cell")[1]
            .to_numpy()
        )
        totals = totals.reshape(*centres.shape[:2], -1)
        sums = totals[..., :-1] * _QUANTIZATION_STEP
        sizes = totals[..., -1:]
        previous = centres
        centres = np.where(sizes > 0, sums / sizes.clip(1), centres)
        if np.abs(centres - previous).max() <= tolerance:
            # Maximizing the centres' size-weighted squared norms minimizes within-cluster variance.
            return centres[(sizes * centres**2).sum(axis=(1, 2)).argmax()]


def nearest_centre(vector: Column | str, centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to `vector`."""
    sq_distances = _squared_distances(vector, centres)
    return (array_position(sq_distances, array_min(sq_distances)) - 1).cast("int")


def exponential_draw(seed: int, *key_cols: Column | str) -> Column:
    """Return an exponential variate derived from a hash of `seed` and `key_cols`.

    For weighted sampling, pick the row with the largest ratio of its weight to this value.
    """
    return -log(
        (shiftrightunsigned(xxhash64(lit(seed), *key_cols), 12) + 0.5) / 2.0**52
    )


def _squared_distances(vector: Column | str, centres: np.ndarray) -> Column:
    centres_col = from_json(lit(str(centres.tolist())), "array<array<double>>")

    def squared_distance(centre: Column) -> Column:
        squared_diffs = zip_with(vector, centre, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(centres_col, squared_distance)


def _init_centres(
    points: DataFrame, key_cols: Sequence[str], k: int, attempts: int
) -> np.ndarray:
    """Sample centres with k-means++, weighting by squared distance to the nearest chosen centre."""
    centres = [[] for _ in range(attempts)]
    for step in range(k):
        sample_exprs = []
        for attempt, chosen in enumerate(centres):
            sq_distance = (
                array_min(_squared_distances("vector", np.array(chosen)))
                if chosen
                else lit(1.0)
            )
            priority = nullif(sq_distance, lit(0.0)) / exponential_draw(
                step * attempts + attempt, *key_cols
            )
            sample_exprs.append(max_by("vector", priority))
        if None in (sampled := points.agg(*sample_exprs).first()[:]):
            break
        centres = [[*chosen, vector] for chosen, vector in zip(centres, sampled)]
    return np.array(centres)


def _compute_cluster_sums(
    centres: np.ndarray, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Yield the quantized vector sum, followed by the point count, for each attempt and cluster."""
    attempts, k, dim = centres.shape
    totals = np.zeros((attempts, k, dim + 1), np.int64)
    for batch in batches:
        vectors = batch[0].flatten().to_numpy().reshape(-1, dim)
        quantized = np.column_stack(
            [np.rint(vectors / _QUANTIZATION_STEP), np.ones(len(vectors))]
        ).astype(np.int64)
        for attempt_totals, attempt_centres in zip(totals, centres):
            nearest = (
                np.square(vectors[:, None] - attempt_centres).sum(axis=2).argmin(axis=1)
            )
            np.add.at(attempt_totals, nearest, quantized)
    yield pa.record_batch([np.arange(totals.size), totals.ravel()], ["cell", "total"])

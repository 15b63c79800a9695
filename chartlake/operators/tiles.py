"""Pairwise aggregation within groups, without a row per pair or a whole group in one task.

Groups are split into *tiles*: short member lists that together cover every pair exactly once.
A typical group fits in one tile. A large group is hashed into slices, with one tile per slice and
one per pair of slices. Tasks then aggregate their tiles with NumPy and emit only the totals.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sign,
    sort_array,
    struct,
    xxhash64,
)

from chartlake.scratch import materialize_as_table

SLICE_WIDTH = 256

_PAIRS_PER_STEP = 1 << 20


def build_tiles(
    df: DataFrame, keys: Sequence[str], member_col: str, width: int = SLICE_WIDTH
) -> DataFrame:
    """Return one row per tile, with the group `keys`, `tile` and `seats`.

    `df` must have one row per group and member, and is read twice. `seats` is an array of structs,
    sorted by member, holding each row's other columns and a `side`. A tile has at most about
    `2 * width` entries.
    """
    sizes = df.groupBy(*keys).count().filter(col("count") > width)
    large_groups = sizes.select(*keys, ceil(col("count") / width).alias("_slices"))
    num_slices = col("_slices")
    own = col("_own")
    other = col("_other")
    value_cols = [name for name in df.columns if name not in (*keys, member_col)]
    entry = struct(
        member_col, *value_cols, sign(own - other).cast("tinyint").alias("side")
    )
    return (
        df.join(materialize_as_table(large_groups), list(keys), "left")
        .fillna({"_slices": 1})
        .withColumn("_own", pmod(xxhash64(member_col), num_slices))
        .withColumn("_other", explode(sequence(lit(0), num_slices - 1)))
        .groupBy(
            *keys, (least(own, other) * num_slices + greatest(own, other)).alias("tile")
        )
        .agg(sort_array(collect_list(entry)).alias("seats"))
    )


def iter_pair_indices(tiles: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices into `tiles.flatten()` for each member pair, in batches of bounded size.

    The smaller member is on the left. A two-slice tile yields only cross-slice pairs.
    """
    sizes = tiles.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    sides = tiles.flatten().field("side").to_numpy()
    has_cross_slice_tiles = sides.any()
    for size in np.unique(sizes[sizes > 1]):
        row_idx, col_idx = np.triu_indices(size, 1)
        same_size_starts = starts[sizes == size]
        tiles_per_batch = max(1, _PAIRS_PER_STEP // len(row_idx))
        for batch_start in range(0, len(same_size_starts), tiles_per_batch):
            offsets = same_size_starts[
                batch_start : batch_start + tiles_per_batch, np.newaxis
            ]
            left = (offsets + row_idx).ravel()
            right = (offsets + col_idx).ravel()
            if has_cross_slice_tiles:
                pair_mask = sides[left] == -sides[right]
                left, right = left[pair_mask], right[pair_mask]
            yield left, right

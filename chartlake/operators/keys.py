"""Consecutive row numbers and surrogate keys, without shuffling to a single partition."""

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from chartlake.operators.ranking import SortOrder
from chartlake.scratch import materialize
from chartlake.session import run_concurrently

# `monotonically_increasing_id` stores the row index within a partition in this many low bits,
# and the partition ID in the upper bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order: SortOrder, name: str, start: int = 1
) -> DataFrame:
    """Add column `name` with consecutive row numbers from `start`, in the given order.

    Rows are numbered within each partition after a distributed sort. The result is checkpointed so
    that the numbering is stable across retries. Each partition is then offset by the total size of
    the preceding partitions; only one count per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    num_partitions = sorted_df.rdd.getNumPartitions()
    sizes = (
        dict(sorted_df.groupBy(partition_id).count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(num_partitions - 1)), initial=start
    )
    offset_array = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    row_index = col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(name, offset_array[partition_id] + row_index)


def largest_key(stored: DataFrame, key: str) -> int:
    """Return the largest `key` in `stored`, or 0 if it is empty."""
    max_row = stored.select(key).orderBy(desc(key)).first()
    return max_row[key] if max_row else 0


def assign_surrogate_keys(
    df: DataFrame, stored: DataFrame, key: str, order: SortOrder, max_used_key: int = 0
) -> DataFrame:
    """Assign `df` consecutive keys after those in `stored`, and after `max_used_key` if set."""
    jobs = [partial(number_rows, df, order, key), partial(largest_key, stored, key)]
    result, offset = run_concurrently(df.sparkSession, jobs)
    return result.withColumn(
        key, col(key) + (max(offset, max_used_key) if max_used_key else offset)
    )

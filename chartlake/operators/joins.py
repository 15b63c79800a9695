"""Helpers for joins that are verbose or error-prone in the DataFrame API."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

# A hash table with this many rows of IDs takes less than 100 MB.
_MOST_BROADCAST_KEYS = 1_000_000


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Broadcast the materialized `keys_df` to avoid shuffling the large side of a join.

    If there are too many keys to fit in memory, omit the hint and fall back to a shuffle join.
    """
    return broadcast(keys_df) if keys_df.count() <= _MOST_BROADCAST_KEYS else keys_df


def join_skewed_totals(rows: DataFrame, totals: DataFrame, *key: str) -> DataFrame:
    """Join `rows` to `totals` aggregated by the same, possibly skewed, `key`.

    By default Spark reuses the aggregation's partitioning, which prevents adaptive query execution
    from broadcasting the totals or splitting skewed partitions. Rebalancing the totals allows both.
    """
    return rows.join(totals.hint("rebalance"), list(key))


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `join_keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )

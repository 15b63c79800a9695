"""Per-group ranking for deduplication and top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, xxhash64

from chartlake.operators.joins import broadcast_if_small
from chartlake.scratch import materialize_as_table
from chartlake.sources.files import COMPRESSED_PARQUET

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Keep each group's first `limit` rows and number them from 1 in `rank_col`.

    Spark pushes limits of up to 1000 below the shuffle, so each task shuffles at most `limit` rows
    per group, however large the group is. Null keys form their own group.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by `keys`. Unlike `dropDuplicates`, `order` determines which row is kept."""
    return top_n_per_group(df, keys, order, 1, "_position").drop("_position")


def deduplicate_wide_rows(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Apply `first_per_group` to wide rows with few duplicates, shuffling only the duplicates.

    `df` is computed once, and the result is cheap to read several times.
    """
    rows = materialize_as_table(df, **COMPRESSED_PARQUET)
    key_hash = xxhash64(*keys)
    counts = rows.groupBy(key_hash.alias("_shared")).count()
    dup_keys = broadcast_if_small(
        materialize_as_table(counts.filter("count > 1").select("_shared"))
    )
    is_duplicate = key_hash == col("_shared")
    deduplicated = first_per_group(
        rows.join(dup_keys, is_duplicate, "left_semi"), keys, order
    )
    unique_rows = rows.join(dup_keys, is_duplicate, "left_anti")
    return unique_rows.unionByName(
        materialize_as_table(deduplicated, **COMPRESSED_PARQUET)
    )

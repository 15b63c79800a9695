"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from chartlake.operators.keys import number_rows


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute `aggregates` and one column per named quantile for each group, excluding nulls.

    For n sorted values, quantile p is the value at index p * (n - 1), interpolated linearly.
    Spark's built-in `percentile` holds a group's values in one task's memory. This instead numbers
    all rows with one distributed sort and looks up the two rows bounding each percentile.
    """
    # Salt the sort key with a row hash so that even one repeated value can span many partitions.
    order = [*keys, value_col, xxhash64(*df.columns)]
    numbered = number_rows(df.filter(col(value_col).isNotNull()), order, "_number")
    groups = numbered.groupBy(*keys).agg(
        *aggregates, F.min("_number").alias("_first"), count("*").alias("_size")
    )
    group_cols = groups.drop("_first", "_size").columns

    lookups = []
    for name, quantile in quantiles.items():
        position = (col("_size") - 1) * quantile
        lookups += [
            struct(
                lit(name).alias("_name"),
                (col("_first") + offset).alias("_number"),
                (position - floor(position)).alias("_between"),
            )
            for offset in (floor(position), ceil(position))
        ]
    bounds = groups.select(*group_cols, inline(array(*lookups))).join(
        numbered.select("_number", col(value_col).cast("double").alias("_value")),
        "_number",
    )
    return bounds.groupBy(*group_cols).agg(
        *[_interpolate_percentile(name) for name in quantiles]
    )


def _interpolate_percentile(name: str) -> Column:
    def for_percentile(column: str) -> Column:
        return when(col("_name") == name, col(column))

    low = F.min(for_percentile("_value"))
    high = F.max(for_percentile("_value"))
    return (low + (high - low) * F.max(for_percentile("_between"))).alias(name)

"""Date filters that support partition pruning.

The number of distinct dates depends on the time span, not the row count, so it is safe to collect.
"""

import datetime
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def get_distinct_dates(df: DataFrame, date_col: str) -> list[datetime.date | None]:
    """Collect the distinct values of `date_col`, including null."""
    return [row[date_col] for row in df.select(date_col).distinct().collect()]


def get_min_date(df: DataFrame, date_col: str) -> datetime.date | None:
    """Return the earliest date in `date_col`, or None if it has no non-null values."""
    return df.agg(F.min(date_col)).first()[0]


def is_in_dates(date_col: str, dates: Collection[datetime.date | None]) -> Column:
    """Build a predicate matching `date_col` against `dates`, where None matches null."""
    matches = col(date_col).isin([date for date in dates if date is not None])
    return matches | col(date_col).isNull() if None in dates else matches


def is_on_or_after(date_col: str, since: datetime.date | None) -> Column:
    """Build a `date_col >= since` predicate. If `since` is None, match all rows, even nulls."""
    return lit(True) if since is None else col(date_col) >= lit(since)

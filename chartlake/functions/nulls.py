"""Null checks across multiple columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*column_names: str) -> Column:
    """Check that all the columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return reduce(and_, [col(name).isNotNull() for name in column_names])

"""Storage-independent DataFrame access to the Gold star schema."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from chartlake import schemas

FACT_TABLE = "fact_video_trending"

DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_category": "category_key",
    "dim_country": "country_key",
    "dim_channel": "channel_key",
    "dim_video": "video_key",
}


class StarSchema:
    """A fact table and five dimensions. `table` loads each one by name, on demand."""

    def __init__(self, table: Callable[[str], DataFrame]):
        self.table = table

    def facts(self, *attributes: str, how: str = "inner") -> DataFrame:
        """Return the fact table joined with the given dimension attributes; see `look_up`."""
        return self.look_up(self.table(FACT_TABLE), *attributes, how=how)

    def look_up(self, df: DataFrame, *attributes: str, how: str = "inner") -> DataFrame:
        """Join dimension attributes onto fact rows, or aggregates that retain their foreign keys.

        Only dimensions with a requested attribute are joined, the small ones first. An inner join
        drops rows with orphaned foreign keys; a left join keeps them with null attributes.
        """
        input_columns = df.columns
        for dimension, join_key in DIMENSION_KEYS.items():
            dim_columns = [
                name for name in attributes if name in schemas.TABLES[dimension].names
            ]
            if dim_columns:
                df = df.join(
                    self.table(dimension).select(join_key, *dim_columns), join_key, how
                )
        return df.select(*input_columns, *attributes)

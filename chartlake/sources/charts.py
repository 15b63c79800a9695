"""Tables that are updated one chart (all rows for a country and date) at a time."""

from collections.abc import Sequence
from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trunc
from pyspark.sql.types import DataType, StructField, StructType

from chartlake import schemas
from chartlake.frames import create_small_df
from chartlake.functions.text import or_empty
from chartlake.operators.joins import broadcast_if_small, join_null_safe
from chartlake.operators.ranking import SortOrder
from chartlake.scratch import materialize_as_table, workspace
from chartlake.sources import files
from chartlake.sources.tables import AppendTable, RowMarker, PartitionedTable

_ADDED_COLUMN = schemas.record(
    name=schemas.TEXT, path=schemas.TEXT, sql_type=schemas.TEXT
)


class Layout(Enum):
    """Partition layout of a chart table. It does not affect the table's contents.

    `BY_CHART` partitions by country and date, so replacing a chart rewrites no other file. However,
    a chart has only about fifty rows, so with hundreds of countries a job spends most of its time
    creating, listing and opening small files. `BY_DAY` stores compressed files partitioned by date,
    and rewrites a whole partition when one of its charts is replaced. It writes without a shuffle,
    because repartitioning the text columns by date would move several times the stored bytes.
    """

    BY_CHART = "chart"
    BY_DAY = "day"

    def unless_stored(
        self, spark: SparkSession, location: str, key: tuple[str, str]
    ) -> "Layout":
        """Detect the layout of the table at `location`, falling back to this one."""
        for layout, top_level_column in zip((Layout.BY_CHART, Layout.BY_DAY), key):
            if files.has_matching_name(spark, location, f"{top_level_column}=*"):
                return layout
        return self

    def folders(self, key: tuple[str, str]) -> tuple[str, ...]:
        """Return the partition columns for a (country, date) key."""
        return key if self is Layout.BY_CHART else key[1:]


class ChartTable(PartitionedTable):
    """A chart table in either layout. `key` names its country and date columns."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: tuple[str, str],
        layout: Layout,
    ):
        super().__init__(spark, location, schema, layout.folders(key))
        self.key = key
        self.layout = layout
        if layout is Layout.BY_DAY:
            is_parquet = self.file_format == "parquet"
            self.compression = (
                files.COMPRESSED_PARQUET if is_parquet else files.COMPRESSED_TEXT
            )

    def replace_charts(self, df: DataFrame, clustered: bool = False) -> int:
        """Overwrite only the charts present in `df` and return the number of new rows.

        Set `clustered` if `df` is already clustered by chart.
        """
        if self.layout is Layout.BY_CHART:
            return self.replace_partitions(df, clustered)
        if not self.exists():
            return self.replace_partitions(df, clustered=True)
        with workspace(self.spark):
            return self.merge_into_days(
                materialize_as_table(df, **files.COMPRESSED_PARQUET)
            )

    def merge_into_days(self, incoming_df: DataFrame) -> int:
        """Replace charts in a `BY_DAY` table. `incoming_df` should be cheap to re-evaluate."""
        with workspace(self.spark):
            keys_df = materialize_as_table(incoming_df.select(*self.key).distinct())
            stored_df = self.read_partitions_of(keys_df)
            retained_df = join_null_safe(
                stored_df, broadcast_if_small(keys_df), self.key, "left_anti"
            )
            merged_df = incoming_df.unionByName(
                retained_df.select(*incoming_df.columns)
            )
            self.replace_partitions(merged_df, clustered=True)
            return incoming_df.count()

    def remove(self, mark_rows: RowMarker, clustered: bool = False) -> None:
        super().remove(mark_rows, clustered or self.layout is Layout.BY_DAY)

    def _gathered(self, df: DataFrame) -> DataFrame:
        if self.layout is Layout.BY_DAY:
            return super()._gathered(df)
        # A rebalance would split large tasks into smaller ones that each write a file per chart.
        # Repartitioning by quarter limits the tasks that create and commit a country's directory.
        country_col, date_col = self.key
        return df.repartition(F.col(country_col), trunc(date_col, "quarter"))


class AddedColumn(NamedTuple):
    """An extra Silver column extracted from a `path` in the raw item, such as `snippet.tags`."""

    name: str
    path: str
    sql_type: str


class SilverTable(ChartTable):
    """The Silver Parquet table. An existing table keeps its layout and its `added` columns.

    Added columns that are missing from the input are written as null.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout = Layout.BY_CHART
    ):
        layout = layout.unless_stored(spark, location, schemas.CHART_KEY)
        super().__init__(spark, location, schemas.SILVER, schemas.CHART_KEY, layout)
        self._declarations = AppendTable(
            spark, self._beside("added_columns"), _ADDED_COLUMN
        )
        self.added: list[AddedColumn] = []
        if self._declarations.exists():
            self._widen(
                [AddedColumn(*row) for row in self._declarations.read().collect()]
            )

    def add_columns(self, columns: Sequence[AddedColumn]) -> None:
        """Add any undeclared `columns` to the schema. They are null in existing rows."""
        new_columns = set(columns) - set(self.added)
        names = [
            name.lower()
            for name in (*self.schema.names, *(col.name for col in new_columns))
        ]
        if len(set(names)) < len(names):
            raise ValueError(
                "An added column needs a name that Silver does not use otherwise."
            )
        if new_columns:
            self._widen(list(new_columns))
            self._declarations.append(
                create_small_df(self.spark, list(new_columns), _ADDED_COLUMN)
            )

    def replace_charts(self, df: DataFrame, clustered: bool = False) -> int:
        return super().replace_charts(self._padded(df), clustered)

    def merge_into_days(self, incoming_df: DataFrame) -> int:
        return super().merge_into_days(self._padded(incoming_df))

    def upsert(self, df: DataFrame, key: Sequence[str], order: SortOrder) -> int:
        return super().upsert(self._padded(df), key, order)

    def read(self) -> DataFrame:
        if self.layout is Layout.BY_DAY:
            return super().read()
        # Partition paths do not distinguish empty from null, and country codes are never null.
        return super().read().withColumn("country_code", or_empty("country_code"))

    def _not_in_all_files(self) -> list[str]:
        return [*self.partition_by, *(col.name for col in self.added)]

    def _widen(self, columns: list[AddedColumn]) -> None:
        added_columns = sorted([*self.added, *columns])
        fields = [
            StructField(col.name, DataType.fromDDL(col.sql_type))
            for col in added_columns
        ]
        self.added, self.schema = added_columns, StructType([*schemas.SILVER, *fields])

    def _padded(self, df: DataFrame) -> DataFrame:
        missing_columns = [col for col in self.added if col.name not in df.columns]
        null_columns = [
            lit(None).cast(col.sql_type).alias(col.name) for col in missing_columns
        ]
        return df.select("*", *null_columns)

"""Data lake tables and their storage locations."""

import datetime
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from chartlake import schemas
from chartlake.scratch import new_scratch_location
from chartlake.session import run_concurrently
from chartlake.sources import catalog, files
from chartlake.sources.bronze import BronzeTable
from chartlake.sources.charts import Layout, SilverTable
from chartlake.sources.marks import HighWaterMark
from chartlake.sources.tables import (
    AppendTable,
    BucketedTable,
    FolderTable,
    PartitionedTable,
)
from chartlake.star import FACT_TABLE, StarSchema

FAILED_RESPONSES = StructType(
    [*schemas.CHART_RESPONSES, StructField("status", schemas.TEXT)]
)
CORRUPT_FILES = schemas.record(
    path=schemas.TEXT, country=schemas.TEXT, date=schemas.DATE
)
REJECTED_ROWS = StructType(
    [
        *schemas.SILVER,
        *schemas.record(
            missing_keys=schemas.TEXT, reason=schemas.TEXT, copies=schemas.BIGINT
        ),
    ]
)


class GoldStore:
    """The six star schema tables, each in its own subdirectory of `location`.

    An auxiliary table, `daily_names`, stores each channel's name per day. Dimension versions omit
    unchanged days, which are needed to merge late-arriving rows into the history. If `database` is
    set, every job that writes the tables also registers them in that catalog database.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        def get_table_args(name: str) -> tuple[SparkSession, str, StructType]:
            return spark, f"{self.location}/{name}", schemas.TABLES[name]

        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database
        self.dim_video = AppendTable(*get_table_args("dim_video"))
        self.dim_video.compression = files.COMPRESSED_PARQUET
        self.dim_channel = BucketedTable(*get_table_args("dim_channel"), "channel_id")
        self.dim_category = AppendTable(*get_table_args("dim_category"))
        self.dim_country = AppendTable(*get_table_args("dim_country"))
        self.dim_date = AppendTable(*get_table_args("dim_date"))
        self.fact = PartitionedTable(*get_table_args(FACT_TABLE), ["ingestion_date"])
        self.tables: dict[str, FolderTable] = {
            "dim_video": self.dim_video,
            "dim_channel": self.dim_channel,
            "dim_category": self.dim_category,
            "dim_country": self.dim_country,
            "dim_date": self.dim_date,
            FACT_TABLE: self.fact,
        }
        self.star = StarSchema(lambda name: self.tables[name].read())
        self.daily_names = PartitionedTable(
            spark, f"{self.location}/_daily_names", schemas.DAILY_NAME, ["valid_from"]
        )

    def publish(self, since: datetime.date | None = None) -> None:
        """Update the tables' catalog entries after a change to dates on or after `since`."""
        _publish(self._tables_since(since), self.database, self.location)

    def verify(self) -> None:
        """Raise if an existing table is unreadable or is missing a column."""
        run_concurrently(self.spark, [table.verify for table in self.tables.values()])

    def row_counts(self, since: datetime.date | None = None) -> dict[str, int]:
        """Return the row count per table, counting only fact rows on or after `since`."""
        tables = self._tables_since(since)
        name_dfs = [
            table.read().select(lit(name)).toDF("of") for name, table in tables.items()
        ]
        counts_df = reduce(DataFrame.union, name_dfs).groupBy("of").count()
        return dict.fromkeys(self.tables, 0) | dict(counts_df.collect())

    def restore(self, star: StarSchema) -> None:
        """Load `star` into this empty store, preserving its keys and any data quality issues."""
        writers = {
            "dim_video": self.dim_video.append,
            "dim_channel": self.dim_channel.replace,
            "dim_category": self.dim_category.append,
            "dim_country": self.dim_country.append,
            "dim_date": self.dim_date.append,
            FACT_TABLE: self.fact.replace_partitions,
        }
        tasks = [partial(write, star.table(name)) for name, write in writers.items()]
        run_concurrently(self.spark, tasks)
        self.publish()

    def _tables_since(self, since: datetime.date | None) -> dict[str, FolderTable]:
        return self.tables | {FACT_TABLE: self.fact.since(since)}


class Lake:
    """The Bronze, Silver and Gold layers and their quarantine tables.

    Each layer is stored under `root` unless its location is overridden. `layout` applies only to
    new Bronze and Silver tables. If `database` is set, jobs register the tables in it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Layout = Layout.BY_CHART,
        *,
        bronze: str | None = None,
        silver: str | None = None,
        gold: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = BronzeTable(spark, bronze or f"{self.root}/bronze", layout)
        self.silver = SilverTable(spark, silver or f"{self.root}/silver", layout)
        self.gold = GoldStore(spark, gold or f"{self.root}/gold", database)
        self.tables: dict[str, FolderTable] = {
            "bronze_charts": self.bronze,
            "silver_videos": self.silver,
            **self.gold.tables,
        }
        quarantine = f"{self.root}/quarantine"
        self.failed_responses = AppendTable(
            spark, f"{quarantine}/responses", FAILED_RESPONSES
        )
        self.corrupt_files = AppendTable(
            spark, f"{quarantine}/bronze_files", CORRUPT_FILES
        )
        self.rejected_rows = AppendTable(
            spark, f"{quarantine}/silver_rows", REJECTED_ROWS
        )
        self.weekly_summary = PartitionedTable(
            spark, f"{self.root}/weekly_summary", schemas.WEEKLY_SUMMARY, ["week_start"]
        )
        # Epoch microseconds. Data that landed before this time has been loaded into all layers.
        self.loaded_until = HighWaterMark(spark, f"{self.root}/_loaded_until")

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        layout: Layout = Layout.BY_CHART,
        database: str | None = None,
    ) -> "Lake":
        """Create an empty lake in the session's shared scratch directory."""
        return cls(
            spark, new_scratch_location(spark, "lake"), layout, database=database
        )

    def publish(self, name: str, since: datetime.date | None = None) -> None:
        """Update the Bronze or Silver catalog entry after a change to dates on or after `since`."""
        _publish({name: self.tables[name].since(since)}, self.gold.database, self.root)


def _publish(
    tables: Mapping[str, FolderTable], database: str | None, base_location: str
) -> None:
    if database is None:
        return
    spark = next(iter(tables.values())).spark
    catalog.create_database(spark, database, base_location)
    stored = {
        name: table
        for name, table in tables.items()
        if files.exists(spark, table.location)
    }
    run_concurrently(
        spark,
        [partial(catalog.publish, stored[name], database, name) for name in stored],
    )

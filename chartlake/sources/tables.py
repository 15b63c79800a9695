"""File-based tables and their write strategies.

A missing table reads as empty. Any other error is raised, because treating an unreadable dimension
as missing would reassign its surrogate keys. Each table supports only one writer at a time.
"""

import copy
import datetime
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from chartlake.frames import create_empty_df
from chartlake.operators.days import get_distinct_dates
from chartlake.operators.joins import join_null_safe
from chartlake.operators.ranking import SortOrder, first_per_group
from chartlake.operators.validation import require_columns
from chartlake.scratch import materialize_as_table
from chartlake.sources import files
from chartlake.sources.marks import HighWaterMark

# A function that marks stored rows for deletion by adding a boolean `is_removed` column.
RowMarker = Callable[[DataFrame], DataFrame]

BUCKETS_SETTING = "spark.chartlake.buckets"

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class FolderTable:
    """A table with a declared schema, stored as files under one location.

    Before deleting dimension rows, a job advances `spent_keys` to their largest surrogate key so
    that keys are never reused.
    """

    file_format = "parquet"
    options: Mapping[str, str] = {}
    compression: Mapping[str, str] = {}
    partition_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.spent_keys = HighWaterMark(spark, self._beside("spent_keys"))

    def exists(self) -> bool:
        """Return whether the table's location exists, even if no write has completed."""
        return files.exists(self.spark, self.location)

    def data_location(self) -> str:
        """Return the directory that holds the table's current data."""
        return self.location

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        return self._load(self.file_format, self.schema, **self.options).select(
            *self.schema.names
        )

    def verify(self) -> None:
        """Raise if the table exists but is unreadable or is missing a declared column."""
        if not self.exists():
            return
        try:
            stored_df = self._load(self.file_format, None, **self.options)
        except AnalysisException as error:
            # A failed initial write leaves a directory with no data files.
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return
            raise
        required = [
            field for field in self.schema if field.name not in self._not_in_all_files()
        ]
        require_columns(StructType(required), stored_df.schema, self.location)

    def as_stored(self) -> "FolderTable":
        """Return a table that reflects the physical file layout."""
        return self

    def _load(
        self, file_format: str, schema: StructType | None, **options: str
    ) -> DataFrame:
        return self.spark.read.load(
            self.data_location(), file_format, schema, **options
        )

    def _not_in_all_files(self) -> Collection[str]:
        return self.partition_by

    def _beside(self, suffix: str) -> str:
        parent, separator, name = self.location.rpartition("/")
        return f"{parent}{separator}_{name}_{suffix}"


class AppendTable(FolderTable):
    """A table with append-only loads, which never rewrite files and so cannot corrupt them."""

    def verify(self) -> None:
        if self._is_half_rewritten():
            raise OSError(
                f"An erasure stopped while rewriting {self.location}; run it again."
            )
        super().verify()

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        writer = df.select(*self.schema.names).write.options(**files.NO_CHECKSUM_FILES)
        writer.options(**self.compression).mode("append").parquet(self.location)

    def append_missing(self, df: DataFrame, key: Sequence[str]) -> int:
        """Append one row per key not yet in the table and return the number appended."""
        new_df = first_per_group(df, key, key)
        if self.exists():
            new_df = join_null_safe(new_df, self.read().select(*key), key, "left_anti")
        observation = Observation()
        self.append(new_df.observe(observation, count("*").alias("rows")))
        return observation.get["rows"]

    def remove(self, mark_rows: RowMarker) -> None:
        """Rewrite the table without the marked rows, if there are any.

        Retained rows are staged in a sibling directory first, so an interrupted delete can resume.
        """
        staging_dir = self._beside("rewrite")

        def overwrite_from_staging() -> None:
            staged_df = self.spark.read.schema(self.schema).parquet(staging_dir)
            staged_df.write.mode("overwrite").parquet(self.location)

        if is_resumed := self._is_half_rewritten():
            overwrite_from_staging()
        marked_df = mark_rows(self.read())
        if is_resumed or not marked_df.filter("is_removed").isEmpty():
            retained_df = marked_df.filter("NOT is_removed").select(*self.schema.names)
            retained_df.write.mode("overwrite").options(
                **_SUCCESS_MARKER_OPTIONS
            ).parquet(staging_dir)
            overwrite_from_staging()
            file_system, path = files.resolve_path(self.spark, staging_dir)
            file_system.delete(path, True)

    def _is_half_rewritten(self) -> bool:
        return files.exists(self.spark, f"{self._beside('rewrite')}/_SUCCESS")


class SnapshotTable(FolderTable):
    """A table that is fully replaced by writing a new numbered snapshot.

    A snapshot becomes visible once it has a `_SUCCESS` marker, so new rows can be derived from the
    old ones and a failed write does not affect readers. Old snapshots are retained for rollback.
    Until the first snapshot, the table is read from Parquet files directly under its location.
    """

    _PREFIX = "snapshot-"

    def data_location(self) -> str:
        for name in reversed(self._snapshots()):
            if files.exists(self.spark, f"{self.location}/{name}/_SUCCESS"):
                return f"{self.location}/{name}"
        return self.location

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`."""
        latest = max(
            (int(name.removeprefix(self._PREFIX)) for name in self._snapshots()),
            default=0,
        )
        writer = df.select(*self.schema.names).write.options(**_SUCCESS_MARKER_OPTIONS)
        writer.parquet(f"{self.location}/{self._PREFIX}{latest + 1:08d}")

    def _snapshots(self) -> list[str]:
        return files.list_matching_names(self.spark, self.location, f"{self._PREFIX}*")


class PartitionedTable(FolderTable):
    """A table with Hive-style `column=value` partitions, each of which is overwritten in full.

    Date-based methods expect the last partition column to be a date.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: Sequence[str],
    ):
        super().__init__(spark, location, schema)
        self.partition_by = tuple(partition_by)
        self.chosen_folders: str | None = None

    def since(self, start_date: datetime.date | None):
        """Return a read view from `start_date` on (all if None). Other partitions aren't listed."""
        return (
            self
            if start_date is None
            else self._choose(files.build_since_date_glob(start_date))
        )

    def on(self, values: Collection):
        """Return a read view pruned to the given values of the last partition column."""
        return self._choose("{" + ",".join(map(files.folder_value, values)) + "}")

    def exists(self) -> bool:
        if self.chosen_folders:
            return files.has_matching_path(
                self.spark, self.location, self.chosen_folders
            )
        return super().exists()

    def dates(self) -> set[datetime.date]:
        """Return the dates that have a partition directory."""
        paths = files.list_matching_paths(
            self.spark, self.location, self.chosen_folders or self._glob("*")
        )
        date_strings = {path.rpartition("=")[2] for path in paths} - {
            files.NULL_PARTITION
        }
        return set(map(datetime.date.fromisoformat, date_strings))

    def replace_partitions(self, df: DataFrame, clustered: bool = False) -> int:
        """Overwrite the partitions present in `df` and return the number of rows written.

        Spark stages the new files and commits them only after every task succeeds, so `df` may be
        read from this table and a failed job leaves it unchanged. Set `clustered` to skip the
        shuffle if `df` is already clustered by the partition columns.
        """
        return self._overwrite(df, clustered)["rows"]

    def replace_values(self, df: DataFrame, values: Collection) -> int:
        """Overwrite the partitions for `values` with `df`. Requires a single partition column.

        Unlike `replace_partitions`, this also truncates listed partitions with no rows in `df`.
        """
        metrics = self._overwrite(df, clustered=False)
        for value in set(values) - set(metrics["values"]):
            self._empty([value])
        return metrics["rows"]

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the stored rows of the partitions present in `df`. Other dates are not scanned."""
        if not self.exists():
            return self.read()
        stored_df = self.on(get_distinct_dates(df, self.partition_by[-1])).read()
        if len(self.partition_by) == 1:
            return stored_df
        partitions_df = df.select(*self.partition_by).distinct()
        return join_null_safe(stored_df, partitions_df, self.partition_by, "left_semi")

    def remove(self, mark_rows: RowMarker, clustered: bool = False) -> None:
        """Delete the marked rows, rewriting only the partitions that contain them.

        With `clustered`, the remaining rows are written without repartitioning after `mark_rows`.
        """
        by_partition = mark_rows(self.read()).groupBy(*self.partition_by)
        removal_flags = F.max("is_removed").alias("in_part"), F.min("is_removed").alias(
            "whole"
        )
        affected_df = materialize_as_table(
            by_partition.agg(*removal_flags).filter("in_part")
        )
        if not affected_df.isEmpty():
            retained_df = mark_rows(self.read_partitions_of(affected_df)).filter(
                "NOT is_removed"
            )
            self.replace_partitions(retained_df, clustered)
            for values in (
                affected_df.filter("whole").select(*self.partition_by).toLocalIterator()
            ):
                self._empty(values)

    def upsert(self, df: DataFrame, key: Sequence[str], order: SortOrder) -> int:
        """Upsert `df` into its partitions, keeping the first row per `key` by `order`.

        `df` is evaluated more than once; materialize it if it is expensive to compute.
        """
        candidates_df = self.read_partitions_of(df).unionByName(
            df.select(*self.schema.names)
        )
        return self.replace_partitions(first_per_group(candidates_df, key, order))

    def _choose(self, pattern: str):
        view = copy.copy(self)
        view.chosen_folders = self._glob(pattern)
        return view

    def _glob(self, pattern: str) -> str:
        *parent_columns, last_column = self.partition_by
        return "/".join(
            [*(f"{name}=*" for name in parent_columns), f"{last_column}={pattern}"]
        )

    def _load(
        self, file_format: str, schema: StructType | None, **options: str
    ) -> DataFrame:
        if not self.chosen_folders:
            return super()._load(file_format, schema, **options)
        glob = f"{self.location}/{self.chosen_folders}"
        return self.spark.read.load(
            glob, file_format, schema, basePath=self.location, **options
        )

    def _empty(self, values: Sequence) -> None:
        path_segments = map(
            "{}={}".format, self.partition_by, map(files.folder_value, values)
        )
        if files.exists(
            self.spark, partition_path := "/".join([self.location, *path_segments])
        ):
            empty_df = create_empty_df(self.spark, self.schema).drop(*self.partition_by)
            empty_df.write.mode("overwrite").parquet(partition_path)

    def _gathered(self, df: DataFrame) -> DataFrame:
        # Rebalance to write one file per typical partition and split skewed ones across tasks.
        return df.hint("rebalance", *self.partition_by)

    def _overwrite(self, df: DataFrame, clustered: bool) -> dict:
        df = df.select(*self.schema.names)
        if not clustered:
            df = self._gathered(df)
        observation = Observation()
        partition_values = collect_set(self.partition_by[-1])
        df = df.observe(
            observation, count("*").alias("rows"), partition_values.alias("values")
        )
        df.write.options(
            **self.options, **self.compression, **files.NO_CHECKSUM_FILES
        ).save(
            self.location,
            self.file_format,
            # The initial write has nothing to replace, so append avoids an extra partition move.
            mode="overwrite" if self.exists() else "append",
            partitionBy=list(self.partition_by),
            partitionOverwriteMode="dynamic",
        )
        return observation.get


class BucketedTable(FolderTable):
    """A table hashed by `entity` into `bucket=N` partitions. Updates replace an entity's rows.

    The location is always readable as plain Parquet, and updates rewrite only the affected buckets.
    Writes use partition overwrite, so a DataFrame read before a write is stale afterwards.
    Existing unbucketed files or snapshots are read as is, and moved to a backup on the first write.

    A new table takes its bucket count from `spark.chartlake.buckets` and keeps it regardless of
    later session settings. Choose a count that makes a single bucket cheap to rewrite.
    """

    BUCKETS = 8

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, entity_col: str
    ):
        super().__init__(spark, location, schema)
        self.entity = entity_col
        self._buckets = self._buckets_at(self.location)
        self._recorded_count = HighWaterMark(spark, self._beside("bucket_count"))

    def bucket_count(self) -> int:
        """Return the table's bucket count, or the configured count if it is not bucketed yet."""
        if recorded_count := self._recorded_count.read():
            return recorded_count
        if files.has_matching_name(self.spark, self.location, "bucket=*"):
            return self.BUCKETS
        configured_count = int(self.spark.conf.get(BUCKETS_SETTING, str(self.BUCKETS)))
        if configured_count < 1:
            raise ValueError(f"{BUCKETS_SETTING} must be at least 1.")
        return configured_count

    def as_stored(self) -> FolderTable:
        if files.has_matching_name(self.spark, self.location, "bucket=*"):
            return self._buckets
        for location in (self.location, self._beside("before_buckets")):
            if files.has_matching_name(self.spark, location, "[!._]*"):
                return SnapshotTable(self.spark, location, self.schema)
        return self._buckets

    def read(self) -> DataFrame:
        return self.as_stored().read().drop("bucket")

    def verify(self) -> None:
        self.as_stored().verify()

    def read_entities(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows for the entities in `keys_df`, scanning only their buckets."""
        table = self.as_stored()
        if table is self._buckets:
            table = table.on(self._buckets_of(keys_df, self.bucket_count()))
        df = table.read().drop("bucket")
        return df.join(keys_df.select(self.entity), self.entity, "left_semi")

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`."""
        num_buckets = self._settle_count()
        df = df.withColumn("bucket", self._bucket(num_buckets))
        if self.as_stored() is self._buckets:
            self._buckets.replace_values(df, range(num_buckets))
            return
        staging_table = self._buckets_at(self._beside("in_buckets"))
        staging_table.replace_values(df, range(num_buckets))
        if self.exists():
            files.rename(self.spark, self.location, self._beside("before_buckets"))
        files.rename(self.spark, staging_table.location, self.location)

    def replace_entities(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Replace all rows for the entities in `keys_df`. `df` must contain no other entities."""
        keys_df = keys_df.select(self.entity)
        df = df.select(*self.schema.names)
        if self.as_stored() is not self._buckets:
            self.replace(
                self.read().join(keys_df, self.entity, "left_anti").unionByName(df)
            )
            return
        num_buckets = self._settle_count()
        bucket_ids = self._buckets_of(keys_df, num_buckets)
        retained_df = (
            self._buckets.on(bucket_ids).read().join(keys_df, self.entity, "left_anti")
        )
        merged_df = retained_df.unionByName(
            df.withColumn("bucket", self._bucket(num_buckets))
        )
        self._buckets.replace_values(merged_df, bucket_ids)

    def remove(self, mark_rows: RowMarker) -> None:
        """Delete the marked rows from the table and its pre-bucketing backups."""
        if self.as_stored() is not self._buckets:
            self.replace(self.read())
        self._buckets.remove(mark_rows)
        backup_dir = self._beside("before_buckets")
        for path in [
            *files.list_matching_paths(self.spark, backup_dir, "snapshot-*"),
            backup_dir,
        ]:
            AppendTable(self.spark, path, self.schema).remove(mark_rows)

    def _buckets_at(self, location: str) -> PartitionedTable:
        schema = StructType([*self.schema, StructField("bucket", IntegerType())])
        return PartitionedTable(self.spark, location, schema, ["bucket"])

    def _settle_count(self) -> int:
        """Return the bucket count, persisting a non-default value before any rows use it."""
        num_buckets = self.bucket_count()
        if num_buckets != self.BUCKETS:
            self._recorded_count.raise_to(num_buckets)
        return num_buckets

    def _buckets_of(self, keys_df: DataFrame, num_buckets: int) -> list[int]:
        return keys_df.agg(collect_set(self._bucket(num_buckets))).first()[0]

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.entity), lit(num_buckets)).cast("int")

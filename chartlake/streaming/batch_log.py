"""A log of compact micro-batch summaries that lets streaming jobs recompute earlier results."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from chartlake import schemas
from chartlake.scratch import materialize_as_table
from chartlake.sources.tables import PartitionedTable

_LOG_METADATA = schemas.record(batch_id=schemas.BIGINT, logged_day=schemas.DATE)


class BatchLog:
    """Stores `schema` rows, each for one entity and `day`, with the first batch ID to contain it.

    Rows are upserted into daily partitions, so replaying a batch is idempotent, the partition count
    does not grow with the batch count, and a job scans only the days it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        entity_col: str,
        day: Column,
    ):
        log_schema = StructType([*schema, *_LOG_METADATA])
        self._table = PartitionedTable(spark, location, log_schema, ["logged_day"])
        self._columns = schema.names
        self._entity = entity_col
        self._day = day

    def record(self, summary_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's summary and return a materialized copy of it."""
        metadata_columns = {"batch_id": lit(batch_id), "logged_day": self._day}
        entries_df = materialize_as_table(summary_df.withColumns(metadata_columns))
        self._table.upsert(entries_df, self._columns, ["batch_id"])
        return entries_df

    def about(self, df: DataFrame, since: datetime.date | None) -> DataFrame:
        """Return log entries, including `batch_id`, for entities in `df` on or after `since`."""
        keys_df = df.select(self._entity).distinct()
        log_df = self._table.since(since).read().drop("logged_day")
        return log_df.join(keys_df, self._entity, "left_semi")

"""SCD Type 2 channel name history from a stream with out-of-order dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from chartlake import schemas
from chartlake.operators.days import get_min_date
from chartlake.operators.intervals import is_valid_on
from chartlake.plans.dimensions import (
    CHANNELS,
    get_daily_channel_names,
    deduplicate_daily_names,
)
from chartlake.sources.tables import BucketedTable
from chartlake.streaming.batch_log import BatchLog
from chartlake.streaming.runner import StreamJob

_VERSION = schemas.record(
    channel_id=schemas.TEXT,
    valid_from=schemas.DATE,
    channel_name=schemas.TEXT,
    valid_to=schemas.DATE,
    is_current=schemas.BOOLEAN,
    observed_days=schemas.BIGINT,
    batch_id=schemas.BIGINT,
)

_STATE_COLUMNS = ("channel_id", "valid_from", "channel_name")


class ChannelHistoryStream(StreamJob):
    """Maintains the SCD Type 2 `history` table of channel names.

    Each micro-batch rebuilds the history of its channels from its earliest date onward. A version
    stores the `batch_id` that last wrote it, which identifies the logged days already counted.
    """

    input_schema = schemas.silver_subschema(
        "channel_id", "channel_name", "ingestion_timestamp", "ingestion_date"
    )

    def __init__(self, spark: SparkSession, location: str):
        self.names = BatchLog(
            spark,
            f"{location}/daily_names",
            schemas.DAILY_NAME,
            "channel_id",
            col("valid_from"),
        )
        self.history = BucketedTable(
            spark, f"{location}/history", _VERSION, "channel_id"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_names = self.names.record(get_daily_channel_names(batch), batch_id)
        start_date = get_min_date(batch_names, "valid_from")
        if start_date is None:
            return
        channel_ids = batch_names.select("channel_id").distinct()
        logged_names = self.names.about(batch_names, start_date)
        prior_versions = self.history.read_entities(channel_ids).filter(
            col("valid_from") < start_date
        )
        version_starts = _with_prior_day_counts(prior_versions, logged_names)
        daily_names = deduplicate_daily_names(logged_names).select(
            *_STATE_COLUMNS, lit(0).alias("unread_days")
        )
        total_days = col("observed_days") + col("unread_days")
        versions = CHANNELS.versions(
            version_starts.unionByName(daily_names)
        ).withColumn("observed_days", total_days)
        self.history.replace_entities(
            versions.withColumn("batch_id", lit(batch_id)), channel_ids
        )


def _with_prior_day_counts(versions: DataFrame, logged_names: DataFrame) -> DataFrame:
    """Return each version's start date and count its other observed days before `logged_names`."""
    logged_days = logged_names.select("channel_id", "valid_from", "batch_id").toDF(
        "of", "day", "logged_by"
    )
    is_already_counted = [
        col("of") == col("channel_id"),
        is_valid_on("day"),
        col("logged_by") <= col("batch_id"),
    ]
    prior_day_count = col("observed_days") - 1 - count_distinct("day")
    return (
        versions.join(logged_days, is_already_counted, "left")
        .groupBy(*_STATE_COLUMNS, "observed_days")
        .agg(prior_day_count.alias("unread_days"))
        .drop("observed_days")
    )

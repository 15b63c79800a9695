"""Sessionize each video's trending observations across all countries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_micros, unix_micros
from pyspark.sql.types import StructField, StructType

from chartlake import schemas
from chartlake.functions.dates import (
    MICROS_PER_HOUR,
    micros_between,
    month_start,
    utc_date,
)
from chartlake.operators.days import is_on_or_after
from chartlake.sources.tables import PartitionedTable
from chartlake.streaming.batch_log import BatchLog
from chartlake.streaming.runner import StreamJob

_SESSION = schemas.record(
    video_id=schemas.TEXT,
    first_seen=schemas.TIMESTAMP,
    last_seen=schemas.TIMESTAMP,
    chart_slots=schemas.BIGINT,
    best_rank=schemas.INT,
    peak_views=schemas.BIGINT,
)


class TrendingSessionStream(StreamJob):
    """Maintains `sessions`, including open ones. A gap longer than `gap_hours` ends a session.

    Spark's built-in session windows either drop late rows or emit every session in every batch.
    Instead, this job aggregates each micro-batch into session fragments, then merges the logged
    fragments of its videos. Sessions are partitioned by end month, and partitions too old to be
    affected by the batch are neither read nor rewritten.
    """

    input_schema = schemas.silver_subschema(
        "video_id", "rank", "view_count", "ingestion_timestamp"
    )

    def __init__(self, spark: SparkSession, location: str, gap_hours: int = 36):
        table_schema = StructType([*_SESSION, StructField("month_start", schemas.DATE)])
        start_date = utc_date("first_seen")
        self.fragments = BatchLog(
            spark, f"{location}/fragments", _SESSION, "video_id", start_date
        )
        self.sessions = PartitionedTable(
            spark, f"{location}/sessions", table_schema, ["month_start"]
        )
        self.gap_micros = gap_hours * MICROS_PER_HOUR

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("video_id").isNotNull())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # All countries in a run share a timestamp, so this yields one row per video and run.
        run_stats = batch.groupBy(
            "video_id", col("ingestion_timestamp").alias("first_seen")
        ).agg(
            F.max("ingestion_timestamp").alias("last_seen"),
            count("*").alias("chart_slots"),
            F.min("rank").alias("best_rank"),
            F.max("view_count").alias("peak_views"),
        )
        batch_fragments = self.fragments.record(self._merged(run_stats), batch_id)
        lookback_start = timestamp_micros(
            unix_micros(F.min("first_seen")) - self.gap_micros
        )
        first_month = batch_fragments.agg(
            month_start(utc_date(lookback_start))
        ).first()[0]
        if first_month is None:
            return

        is_affected = is_on_or_after("month_start", first_month)
        existing = self.sessions.read().filter(is_affected)
        # Rebuilding these partitions requires fragments back to their earliest session start.
        min_start_by_month = dict(
            existing.groupBy("month_start").agg(utc_date(F.min("first_seen"))).collect()
        )
        logged_fragments = self.fragments.about(
            batch_fragments, since=min([first_month, *min_start_by_month.values()])
        )
        merged = self._merged(logged_fragments).withColumn(
            "month_start", month_start(utc_date("last_seen"))
        )
        unchanged = existing.join(
            batch_fragments.select("video_id"), "video_id", "left_anti"
        )
        self.sessions.replace_values(
            unchanged.unionByName(merged.filter(is_affected)), min_start_by_month
        )

    def _merged(self, fragments: DataFrame) -> DataFrame:
        """Merge each video's fragments that overlap or are separated by at most the session gap."""
        video_window = Window.partitionBy("video_id").orderBy("first_seen")
        max_prior_end = F.max("last_seen").over(
            video_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            fragments.withColumn("pause", micros_between(max_prior_end, "first_seen"))
            .withColumn(
                "session_no",
                count_if(col("pause") > self.gap_micros).over(video_window),
            )
            .groupBy("video_id", "session_no")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("chart_slots").alias("chart_slots"),
                F.min("best_rank").alias("best_rank"),
                F.max("peak_views").alias("peak_views"),
            )
            .drop("session_no")
        )

"""Run the streaming jobs against a data directory.

Each query replays a full table in arrival order, restarting the stream between deliveries. It
writes to new tables in the session's shared scratch directory and returns the job's final state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, size, try_element_at

from chartlake import schemas
from chartlake.plans.categories import build_category_maps
from chartlake.plans.ingest import document_run_timestamp
from chartlake.scratch import new_scratch_location
from chartlake.sources.charts import Layout
from chartlake.sources.inputs import read_silver, read_table
from chartlake.sources.lake import Lake
from chartlake.streaming.alerts import FailureAlertStream
from chartlake.streaming.channels import ChannelHistoryStream
from chartlake.streaming.layers import BronzeStream, GoldStream, SilverStream
from chartlake.streaming.runner import StreamJob
from chartlake.streaming.sessions import TrendingSessionStream
from chartlake.streaming.top_ten import TopTenStream
from chartlake.streaming.windows import CategoryWindowStream

_COUNTS = ("view_count", "like_count", "comment_count")


def stream_responses_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses into Bronze and return one summary row per stored document."""
    lake = Lake.scratch(spark, Layout.BY_DAY)
    _replay_responses(BronzeStream(data_dir, lake), spark, data_dir)

    categories = read_table(spark, data_dir, "category_responses")
    documents = lake.bronze.read_all().withColumn(
        "ingestion_timestamp", document_run_timestamp()
    )
    # Repeat the lookup because a real category may itself be named "Unknown".
    unmatched_ids = F.filter(
        "videos.category_id",
        lambda category_id: try_element_at("category_names", category_id).isNull(),
    )
    return documents.join(
        build_category_maps(categories), "ingestion_timestamp", "left"
    ).select(
        col("country").alias("country_code"),
        col("date").alias("ingestion_date"),
        "ingestion_timestamp",
        "metadata.video_count",
        get("videos.video_id", 0).alias("top_video_id"),
        size(unmatched_ids).cast("bigint").alias("unknown_categories"),
    )


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze documents into Silver and return its main columns."""
    value_columns = ("channel_id", "title", *_COUNTS)
    job = SilverStream(Lake.scratch(spark, Layout.BY_DAY), tie_break=value_columns)
    job.replay(
        read_table(spark, data_dir, "bronze_charts", job.input_schema),
        document_run_timestamp(),
    )
    return job.lake.silver.read().select(
        *schemas.SILVER_KEY, "rank", "ingestion_timestamp", *value_columns
    )


def stream_silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Silver rows into the star schema and return the facts with their natural keys."""
    job = GoldStream(Lake.scratch(spark).gold)
    _replay_silver(job, spark, data_dir)
    natural_keys = ("country_code", "video_id")
    surrogate_keys = ("date_key", "video_key")
    return job.gold.star.facts(*natural_keys, "channel_id", "category_id").select(
        "ingestion_date",
        *natural_keys,
        *surrogate_keys,
        "channel_id",
        "category_id",
        "rank",
        *_COUNTS
    )


def stream_channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel name history from a stream with out-of-order dates."""
    job = ChannelHistoryStream(spark, new_scratch_location(spark, "channel-history"))
    _replay_silver(job, spark, data_dir)
    return job.history.read().drop("batch_id")


def stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute seven-day sliding window totals per country and category."""
    job = CategoryWindowStream(spark, new_scratch_location(spark, "category-windows"))
    _replay_silver(job, spark, data_dir)
    return job.totals.read().drop("week_start")


def stream_trending_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each video's trending sessions."""
    job = TrendingSessionStream(spark, new_scratch_location(spark, "sessions"))
    _replay_silver(job, spark, data_dir)
    return job.sessions.read().drop("month_start")


def stream_current_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each country's current top ten. Late-arriving older charts do not overwrite it."""
    job = TopTenStream(spark, new_scratch_location(spark, "top-ten"))
    _replay_silver(job, spark, data_dir)
    return job.top.read().select(
        "country_code",
        "position",
        "ingestion_date",
        "video_id",
        "title",
        "rank",
        "view_count",
    )


def stream_fetch_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one alert per streak of two or more consecutive fetch failures for a country."""
    job = FailureAlertStream(spark, new_scratch_location(spark, "alerts"))
    _replay_responses(job, spark, data_dir)
    return job.alerts.read()


def _replay_silver(job: StreamJob, spark: SparkSession, data_dir: str) -> None:
    job.replay(read_silver(spark, data_dir), col("ingestion_timestamp"))


def _replay_responses(job: StreamJob, spark: SparkSession, data_dir: str) -> None:
    job.replay(read_table(spark, data_dir, "chart_responses"), col("landed_at"))

"""Exports for downstream tools: a denormalized wide table and nested chart documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, sort_array, struct
from pyspark.sql.types import ArrayType, StructType

from chartlake import schemas
from chartlake.functions.nulls import all_not_null
from chartlake.operators.ranking import top_n_per_group
from chartlake.plans.dimensions import CHANNELS
from chartlake.sources import files
from chartlake.sources.tables import PartitionedTable
from chartlake.star import StarSchema

_CHART_METADATA = schemas.record(
    country_code=schemas.TEXT, ingestion_date=schemas.DATE, video_count=schemas.BIGINT
)

_WIDE_ATTRIBUTES = (
    "day_name",
    "week",
    "country_code",
    "country_name",
    "region",
    "video_id",
    "title",
    "published_at",
    "duration_seconds",
)
_WIDE_CHANNEL = ("channel_id", "channel_name", "current_channel_name")
_WIDE_MEASURES = ("rank", "view_count", "like_count", "comment_count")


class ChartDocumentTable(PartitionedTable):
    """Chart documents as gzipped UTF-8 JSON Lines, partitioned by date, with microsecond timestamps.

    To read only a subset of the Silver columns, pass their schema as `video_schema`.
    """

    file_format = "json"
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    compression = files.COMPRESSED_TEXT

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        video_schema: StructType = schemas.SILVER,
    ):
        fields = {
            "metadata": _CHART_METADATA,
            "videos": ArrayType(video_schema),
            "date": schemas.DATE,
        }
        super().__init__(spark, location, schemas.record(**fields), ["date"])


def export_wide_facts(star: StarSchema, location: str) -> DataFrame:
    """Write `build_wide_facts` output as date-partitioned Parquet and return the written table."""
    wide_facts = build_wide_facts(star)
    table = PartitionedTable(
        wide_facts.sparkSession, location, wide_facts.schema, ["ingestion_date"]
    )
    table.replace_partitions(wide_facts)
    return table.read()


def build_wide_facts(star: StarSchema) -> DataFrame:
    """Join facts to their dimension attributes, including point-in-time and current channel names."""
    versions = star.table("dim_channel")
    current_names = CHANNELS.current(versions).select(
        "channel_id", col("channel_name").alias("current_channel_name")
    )
    channels = versions.join(current_names, "channel_id", "left").select(
        "channel_key", *_WIDE_CHANNEL
    )
    facts = star.facts(*_WIDE_ATTRIBUTES, "category_name", how="left")
    return facts.join(channels, "channel_key", "left").select(
        *schemas.FACT_KEY,
        "ingestion_date",
        *_WIDE_ATTRIBUTES,
        *_WIDE_CHANNEL,
        "category_name",
        *_WIDE_MEASURES,
    )


def export_charts(silver: DataFrame, location: str) -> int:
    """Overwrite matching date partitions with chart documents and return the number written.

    Each document is written by the task that builds it, so text columns are shuffled only once.
    """
    table = ChartDocumentTable(silver.sparkSession, location)
    return table.replace_partitions(build_chart_documents(silver), clustered=True)


def build_chart_documents(
    silver: DataFrame, chart_size: int = schemas.CHART_SIZE
) -> DataFrame:
    """Nest each chart's top `chart_size` rows back into a single document, in rank order."""
    valid_rows = silver.filter(all_not_null("video_id", "ingestion_date"))
    top_rows = top_n_per_group(
        valid_rows, schemas.CHART_KEY, ["rank", "video_id"], chart_size
    )
    ranked_video = struct("position", struct(*schemas.SILVER.names).alias("video"))
    charts = top_rows.groupBy(*schemas.CHART_KEY).agg(
        count("*").alias("video_count"),
        sort_array(collect_list(ranked_video))["video"].alias("videos"),
    )
    return charts.select(
        struct(*schemas.CHART_KEY, "video_count").alias("metadata"),
        "videos",
        col("ingestion_date").alias("date"),
    )

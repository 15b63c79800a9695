"""Schema definitions for every table in the lake."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Number of ranks in a full chart.
CHART_SIZE = 50


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


COUNTRIES = record(country_code=TEXT, country_name=TEXT)

CATEGORY_RESPONSES = record(ingestion_timestamp=TIMESTAMP, body=TEXT)

CATEGORY_BODY = record(items=ArrayType(record(id=TEXT, snippet=record(title=TEXT))))

CHART_RESPONSES = record(
    country_code=TEXT,
    ingestion_timestamp=TIMESTAMP,
    landed_at=TIMESTAMP,
    http_status=INT,
    body=TEXT,
)

RESPONSE_KEY = ("country_code", "ingestion_timestamp")

CHART_ITEM = record(
    id=TEXT,
    snippet=record(
        channelId=TEXT,
        channelTitle=TEXT,
        title=TEXT,
        description=TEXT,
        publishedAt=TEXT,
        categoryId=TEXT,
    ),
    contentDetails=record(duration=TEXT, definition=TEXT, caption=TEXT),
    statistics=record(viewCount=TEXT, likeCount=TEXT, commentCount=TEXT),
)

BRONZE_METADATA = record(
    source=TEXT,
    endpoint=TEXT,
    chart=TEXT,
    country_code=TEXT,
    ingestion_timestamp=TEXT,
    ingestion_date=TEXT,
    video_count=BIGINT,
)


def bronze_entry_schema(raw_item: DataType | None) -> StructType:
    """Return the Bronze entry schema, with the raw API item typed as `raw_item` (None omits it)."""
    entry = record(
        ingestion_timestamp=TEXT,
        country_code=TEXT,
        country_name=TEXT,
        chart=TEXT,
        rank=BIGINT,
        video_id=TEXT,
        channel_id=TEXT,
        channel_name=TEXT,
        title=TEXT,
        description=TEXT,
        published_at=TEXT,
        category_id=TEXT,
        category_name=TEXT,
        duration=TEXT,
        definition=TEXT,
        caption=TEXT,
        view_count=TEXT,
        like_count=TEXT,
        comment_count=TEXT,
    )
    return entry if raw_item is None else entry.add("raw_api_response", raw_item)


def bronze_document_schema(raw_item: DataType | None) -> StructType:
    """Return the Bronze document schema, including the country and date partition columns."""
    videos = ArrayType(bronze_entry_schema(raw_item))
    return record(country=TEXT, date=DATE, metadata=BRONZE_METADATA, videos=videos)


BRONZE = bronze_document_schema(CHART_ITEM)

BRONZE_FOLDER = ("country", "date")

SILVER = record(
    video_id=TEXT,
    channel_id=TEXT,
    channel_name=TEXT,
    title=TEXT,
    description=TEXT,
    published_at=TIMESTAMP,
    category_id=TEXT,
    category_name=TEXT,
    duration_seconds=BIGINT,
    definition=TEXT,
    caption=TEXT,
    view_count=BIGINT,
    like_count=BIGINT,
    comment_count=BIGINT,
    country_code=TEXT,
    country_name=TEXT,
    rank=INT,
    ingestion_timestamp=TIMESTAMP,
    ingestion_date=DATE,
)


def silver_subschema(*columns: str) -> StructType:
    """Return a subset of the Silver schema, for readers without automatic column pruning."""
    return StructType([SILVER[name] for name in columns])


CHART_KEY = ("country_code", "ingestion_date")

SILVER_KEY = ("video_id", *CHART_KEY)

DIM_VIDEO = record(
    video_key=BIGINT,
    video_id=TEXT,
    title=TEXT,
    description=TEXT,
    published_at=TIMESTAMP,
    duration_seconds=BIGINT,
    definition=TEXT,
    caption=TEXT,
)

DIM_CHANNEL = record(
    channel_key=BIGINT,
    channel_id=TEXT,
    channel_name=TEXT,
    valid_from=DATE,
    valid_to=DATE,
    is_current=BOOLEAN,
)

DAILY_NAME = record(
    channel_id=TEXT, valid_from=DATE, channel_name=TEXT, ingestion_timestamp=TIMESTAMP
)

DIM_CATEGORY = record(category_key=BIGINT, category_id=TEXT, category_name=TEXT)

DIM_COUNTRY = record(
    country_key=BIGINT, country_code=TEXT, country_name=TEXT, region=TEXT
)

DIM_DATE = record(
    full_date=DATE,
    date_key=BIGINT,
    day=INT,
    day_name=TEXT,
    week=INT,
    month=INT,
    month_name=TEXT,
    quarter=INT,
    year=INT,
)

FACT = record(
    date_key=BIGINT,
    video_key=BIGINT,
    channel_key=BIGINT,
    category_key=BIGINT,
    country_key=BIGINT,
    rank=INT,
    view_count=BIGINT,
    like_count=BIGINT,
    comment_count=BIGINT,
    ingestion_timestamp=TIMESTAMP,
    ingestion_date=DATE,
)

FACT_KEY = ("date_key", "video_key", "country_key")

WEEKLY_SUMMARY = record(
    week_start=DATE,
    country_code=TEXT,
    channel_id=TEXT,
    chart_slots=BIGINT,
    videos=BIGINT,
    days=BIGINT,
    best_rank=INT,
)

TABLES = {
    "countries": COUNTRIES,
    "category_responses": CATEGORY_RESPONSES,
    "chart_responses": CHART_RESPONSES,
    "bronze_charts": BRONZE,
    "silver_videos": SILVER,
    "dim_video": DIM_VIDEO,
    "dim_channel": DIM_CHANNEL,
    "dim_category": DIM_CATEGORY,
    "dim_country": DIM_COUNTRY,
    "dim_date": DIM_DATE,
    "fact_video_trending": FACT,
}

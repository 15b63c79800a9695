"""Sliding seven-day chart totals per country and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc

from chartlake import schemas
from chartlake.functions.dates import utc_date, week_start
from chartlake.scratch import materialize
from chartlake.sources.tables import PartitionedTable
from chartlake.streaming.runner import StreamJob

_KEY = ("window_start", "country_code", "category_id")

_TOTALS = schemas.record(
    window_start=schemas.TIMESTAMP,
    country_code=schemas.TEXT,
    category_id=schemas.TEXT,
    chart_slots=schemas.BIGINT,
    top_ten_slots=schemas.BIGINT,
    mean_rank=schemas.DOUBLE,
    max_views=schemas.BIGINT,
    week_start=schemas.DATE,
)


class CategoryWindowStream(StreamJob):
    """Maintains `totals` for seven-day sliding windows that start at each UTC midnight.

    Spark's state store holds the running aggregates, and each micro-batch emits only the windows
    it updated. There is no watermark, so windows stay open and late rows are never dropped.
    """

    input_schema = schemas.silver_subschema(
        "country_code", "category_id", "rank", "view_count", "ingestion_timestamp"
    )
    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        self.totals = PartitionedTable(spark, location, _TOTALS, ["week_start"])

    def transform(self, stream: DataFrame) -> DataFrame:
        window = F.window("ingestion_timestamp", "7 days", "1 day")
        return (
            stream.groupBy(window, "country_code", "category_id")
            .agg(
                count("*").alias("chart_slots"),
                count_if(col("rank") <= 10).alias("top_ten_slots"),
                avg("rank").alias("mean_rank"),
                F.max("view_count").alias("max_views"),
            )
            .withColumn("window_start", col("window.start"))
            .withColumn("week_start", week_start(utc_date("window_start")))
            .select(*_TOTALS.names)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # A window's row count only increases, so the highest count identifies its latest totals.
        self.totals.upsert(materialize(batch), _KEY, [desc("chart_slots")])

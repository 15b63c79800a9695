"""A live table of each country's current top ten."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructField, StructType

from chartlake import schemas
from chartlake.analytics.base import DATE_COLUMN, filter_valid_video_rows
from chartlake.operators.ranking import top_n_per_group
from chartlake.sources.tables import BucketedTable
from chartlake.streaming.runner import StreamJob


class TopTenStream(StreamJob):
    """Maintains the top `size` entries of each country's latest chart in `top`.

    The output table is the only state needed, because a discarded row can never re-enter the top.
    Late-arriving older charts sort after the stored rows, and a chart split across micro-batches
    is merged as it arrives.
    """

    input_schema = schemas.silver_subschema(
        *schemas.CHART_KEY,
        "video_id",
        "title",
        "rank",
        "view_count",
        "ingestion_timestamp"
    )

    def __init__(self, spark: SparkSession, location: str, size: int = 10):
        schema = StructType([*self.input_schema, StructField("position", schemas.INT)])
        self.top = BucketedTable(spark, location, schema, "country_code")
        self.size = size

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_video_rows(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        candidates = (
            self._leaders(batch)
            .unionByName(self.top.read())
            .drop("position")
            .distinct()
        )
        latest_date = F.max(DATE_COLUMN).over(Window.partitionBy("country_code"))
        top_entries = self._leaders(candidates).withColumn("latest", latest_date)
        self.top.replace(top_entries.filter(col(DATE_COLUMN) == col("latest")))

    def _leaders(self, df: DataFrame) -> DataFrame:
        sort_order = [
            desc(DATE_COLUMN),
            "rank",
            desc("ingestion_timestamp"),
            "video_id",
        ]
        return top_n_per_group(df, ["country_code"], sort_order, self.size)

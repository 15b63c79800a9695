"""Bronze storage: one UTF-8 JSON document per chart.

In the by-chart layout, each document is a compact or pretty-printed file under
`country=CODE/date=yyyy-MM-dd`. In the by-day layout, it is a JSON Lines record under
`date=yyyy-MM-dd` that includes its country.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, isnull, struct, to_json, when
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from chartlake import schemas
from chartlake.frames import create_empty_df
from chartlake.functions.json_text import with_json_object
from chartlake.functions.text import or_empty
from chartlake.sources import files
from chartlake.sources.charts import ChartTable, Layout

_KEEP_NULLS = {"ignoreNullFields": "false"}
_FILE_PER_DOCUMENT = {"multiLine": "true", "maxRecordsPerFile": "1"}

_BINARY_FILE_SCHEMA = schemas.record(
    path=schemas.TEXT,
    modificationTime=schemas.TIMESTAMP,
    length=schemas.BIGINT,
    content=BinaryType(),
    country=schemas.TEXT,
    date=schemas.DATE,
)


class BronzeTable(ChartTable):
    """Table of Bronze documents. An existing table keeps its stored layout."""

    file_format = "json"

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout = Layout.BY_CHART
    ):
        layout = layout.unless_stored(spark, location, schemas.BRONZE_FOLDER)
        super().__init__(spark, location, schemas.BRONZE, schemas.BRONZE_FOLDER, layout)
        self.options = _KEEP_NULLS | (
            _FILE_PER_DOCUMENT if layout is Layout.BY_CHART else {}
        )

    def exists(self) -> bool:
        """Return whether any document was written. Runs with no successful response write none."""
        if self.chosen_folders:
            return super().exists()
        return files.has_matching_name(
            self.spark, self.location, f"{self.partition_by[0]}=*"
        )

    def replace_charts(self, df: DataFrame, clustered: bool = False) -> int:
        if self.layout is Layout.BY_CHART or not self.exists():
            return super().replace_charts(df, clustered)
        json_line = to_json(struct("country", "metadata", "videos"), _KEEP_NULLS).alias(
            "value"
        )
        raw_table = _RawDocumentTable(self.spark, self.location)
        return raw_table.replace_charts(df.select(json_line, *schemas.BRONZE_FOLDER))

    def read(self, raw_item: DataType | None = schemas.CHART_ITEM) -> DataFrame:
        """Read the non-corrupt documents. A variant `raw_item` preserves undeclared item fields."""
        return (
            self.read_all(raw_item)
            .filter(~col("is_corrupt"))
            .select(*self.schema.names)
        )

    def read_all(self, raw_item: DataType | None = None) -> DataFrame:
        """Read every document with its file `path` and the country and date it is stored under.

        Unparseable documents have `is_corrupt` set and null contents. Raw API items are skipped
        unless `raw_item` specifies their type.
        """
        schema = schemas.bronze_document_schema(raw_item)
        content_schema = StructType([schema["metadata"], schema["videos"]])
        is_by_day = self.layout is Layout.BY_DAY and self.exists()
        documents = (
            self._read_lines(content_schema)
            if is_by_day
            else self._read_files(content_schema)
        )
        return documents.select(
            "path",
            *schemas.BRONZE_FOLDER,
            "document.*",
            isnull("document").alias("is_corrupt"),
        )

    def _read_files(self, content_schema: StructType) -> DataFrame:
        """Read whole files and parse them strictly, since other programs may have written them.

        If a file held two documents, Spark's JSON reader would silently drop the second.
        """
        files_df = create_empty_df(self.spark, _BINARY_FILE_SCHEMA)
        if self.exists():
            files_df = self._load("binaryFile", _BINARY_FILE_SCHEMA)
        # Partition paths do not distinguish empty from null, and a country code is never null.
        text_df = files_df.withColumns(
            {"text": col("content").cast("string"), "country": or_empty("country")}
        )
        return with_json_object(text_df, "text", content_schema, "document")

    def _read_lines(self, content_schema: StructType) -> DataFrame:
        key_fields = [self.schema[name] for name in schemas.BRONZE_FOLDER]
        schema = StructType(
            [*key_fields, *content_schema, StructField("unparsed", schemas.TEXT)]
        )
        lines_df = self._load("json", schema, columnNameOfCorruptRecord="unparsed")
        document = when(col("unparsed").isNull(), struct(*content_schema.names))
        return lines_df.withColumns(
            {"path": col("_metadata.file_path"), "document": document}
        )


class _RawDocumentTable(ChartTable):
    """By-day documents as raw text, so rewriting a partition leaves retained documents unchanged."""

    file_format = "text"

    def __init__(self, spark: SparkSession, location: str):
        schema = schemas.record(date=schemas.DATE, value=schemas.TEXT)
        super().__init__(spark, location, schema, schemas.BRONZE_FOLDER, Layout.BY_DAY)

    def read(self) -> DataFrame:
        return (
            super().read().withColumn("country", get_json_object("value", "$.country"))
        )

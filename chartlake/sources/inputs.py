"""Read input tables from a data directory.

A data directory stores each table at `NAME.parquet`, either a Parquet file or a directory of them.
A lake root can also be used as a data directory for its Bronze, Silver and Gold tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, lit
from pyspark.sql.types import StructType

from chartlake import schemas
from chartlake.sources import files
from chartlake.sources.lake import Lake
from chartlake.star import StarSchema

# ISO 3166-1 codes and names of the countries requested when there is no countries table.
DEFAULT_COUNTRIES = {
    "DZ": "Algeria",
    "BH": "Bahrain",
    "EG": "Egypt",
    "IQ": "Iraq",
    "IL": "Israel",
    "JO": "Jordan",
    "KW": "Kuwait",
    "LB": "Lebanon",
    "LY": "Libya",
    "MA": "Morocco",
    "OM": "Oman",
    "QA": "Qatar",
    "SA": "Saudi Arabia",
    "TN": "Tunisia",
    "AE": "United Arab Emirates",
    "YE": "Yemen",
}


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    partial_schema: StructType | None = None,
) -> DataFrame:
    """Read a table with its declared schema, or at least the columns in `partial_schema`."""
    return _read(spark, data_dir, name, partial_schema or schemas.TABLES[name])


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with its actual columns, for jobs that validate the schema."""
    return _read(spark, data_dir, name, schema=None)


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Silver table from the data directory."""
    return read_table(spark, data_dir, "silver_videos")


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Return a star schema over the data directory's six Gold tables."""
    return StarSchema(lambda name: read_table(spark, data_dir, name))


def has_countries_table(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the data directory contains a countries table."""
    return files.exists(spark, _location(data_dir, "countries"))


def read_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the countries that every run requests, falling back to `DEFAULT_COUNTRIES`."""
    if has_countries_table(spark, data_dir):
        return read_table(spark, data_dir, "countries")
    name_map = create_map(
        *[lit(text) for pair in DEFAULT_COUNTRIES.items() for text in pair]
    )
    return spark.range(1).select(explode(name_map).alias(*schemas.COUNTRIES.names))


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None
) -> DataFrame:
    location = _location(data_dir, name)
    if not files.exists(spark, location):
        lake_table = Lake(spark, str(data_dir)).tables.get(name)
        if lake_table and lake_table.exists():
            return lake_table.read()
    return spark.read.load(location, "parquet", schema)


def _location(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"

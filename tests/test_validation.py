"""Tests that schema validation reports every missing column, extra column and type mismatch."""

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from chartlake import schemas
from chartlake.operators.validation import compare_schemas, conform_to_schema
from chartlake.quality.queries import silver_schema_check
from tests.support import assert_results_equal, rows, make_silver_row, create_silver_df


def test_compare_schemas_ignores_column_order_nullability_and_time_zone(spark):
    expected = StructType.fromDDL("a int, b timestamp, c date, d string")
    actual = StructType.fromDDL(
        "b timestamp_ntz NOT NULL, a bigint, D string, c double"
    )
    assert compare_schemas(expected, actual) == [
        ("a", "int", "bigint", "wrong_type"),
        ("b", "timestamp", "timestamp", "ok"),
        ("c", "date", "other", "wrong_type"),
        ("d", "string", None, "missing"),
        ("D", None, "string", "extra"),
    ]


def test_conform_to_schema_casts_compatible_types_and_drops_extra_columns(spark):
    silver_df = create_silver_df(spark, make_silver_row("v", 1))
    retyped_columns = {
        "ingestion_date": lit("2025-01-01"),
        "rank": lit(1).cast("bigint"),
    }
    input_df = silver_df.withColumns({**retyped_columns, "extra": lit(0)})
    assert_results_equal(
        conform_to_schema(input_df, schemas.SILVER, "Silver"), silver_df
    )


def test_schema_check_passes_for_silver_and_fails_for_raw_bronze(spark, data_dir):
    report_df = silver_schema_check(spark, data_dir)
    silver_statuses = rows(
        report_df.filter("candidate = 'silver_videos'"), "column_name", "status"
    )
    assert silver_statuses == [(name, "ok") for name in sorted(schemas.SILVER.names)]
    assert rows(
        report_df.filter("status <> 'ok'"), "status", "column_name", "actual_type"
    ) == [
        ("extra", "chart", "string"),
        ("extra", "duration", "string"),
        ("extra", "raw_api_response", "other"),
        ("missing", "duration_seconds", None),
        ("missing", "ingestion_date", None),
        ("wrong_type", "comment_count", "string"),
        ("wrong_type", "ingestion_timestamp", "string"),
        ("wrong_type", "like_count", "string"),
        ("wrong_type", "published_at", "string"),
        ("wrong_type", "rank", "bigint"),
        ("wrong_type", "view_count", "string"),
    ]

"""Helpers for building test data and comparing results."""

import contextlib
import datetime
import hashlib
import io
import json
import math
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake import schemas


def january_date(day: int) -> datetime.date:
    """Return the given day of January 2025; values below 1 roll back into December."""
    return datetime.date(2024, 12, 31) + datetime.timedelta(days=day)


def make_run_timestamp(day: int, hour: int = 16) -> datetime.datetime:
    return datetime.datetime.combine(
        january_date(day), datetime.time(hour), datetime.timezone.utc
    )


def create_df(
    spark: SparkSession, schema: StructType | str, records: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def make_silver_row(video_id: str | None, day: int, **overrides) -> dict:
    """Build a Silver row with default values for a video on the given day of January."""
    return {
        "video_id": video_id,
        "channel_id": "c",
        "channel_name": "Name",
        "title": "Title",
        "category_id": "7",
        "category_name": "Music",
        "duration_seconds": 60,
        "view_count": 100,
        "country_code": "XA",
        "country_name": "Land",
        "rank": 1,
        "ingestion_timestamp": make_run_timestamp(day),
        "ingestion_date": january_date(day),
        **overrides,
    }


def create_silver_df(spark: SparkSession, *records: dict) -> DataFrame:
    return create_df(spark, schemas.SILVER, records)


def item(video_id: str, **snippet_overrides) -> dict:
    """Build a synthetic chart response item."""
    snippet = {
        "channelId": "c",
        "channelTitle": "Name",
        "categoryId": "7",
        **snippet_overrides,
    }
    return {"id": video_id, "snippet": snippet, "statistics": {"viewCount": "100"}}


def make_chart_response(
    country_code: str, run_timestamp: datetime.datetime, *items: dict, **overrides
) -> dict:
    """Build a synthetic chart response, valid by default; use `overrides` to simulate failures."""
    return {
        "country_code": country_code,
        "ingestion_timestamp": run_timestamp,
        "landed_at": run_timestamp,
        "http_status": 200,
        "body": json.dumps({"items": items}),
        **overrides,
    }


def make_category_response(
    run_timestamp: datetime.datetime, titles: dict[str, str]
) -> dict:
    """Build a synthetic category response."""
    items = [
        {"id": category_id, "snippet": {"title": title}}
        for category_id, title in titles.items()
    ]
    return {"ingestion_timestamp": run_timestamp, "body": json.dumps({"items": items})}


def append_to_table(
    spark: SparkSession, data_dir: Path, table_name: str, *records: dict
) -> str:
    """Append records to a Parquet table in `data_dir` and return the path of `data_dir`."""
    df = create_df(spark, schemas.TABLES[table_name], records).coalesce(1)
    df.write.mode("append").parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return `df` with an injected assertion that fails any task that evaluates its rows."""
    return df.repartition(2).where(assert_true(spark_partition_id() < 0).isNull())


@contextlib.contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the `explain` output, including the final adaptive plan if `df` was collected."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode=mode)
    return stdout.getvalue()


@contextlib.contextmanager
def traffic(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict populated on exit with the bytes `shuffled` and `written` by the block's jobs."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = {}
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Long-running sessions evict skipped stages first; they did no I/O, so it is safe to ignore them.
    stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics["shuffled"] = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics["written"] = sum(stage.outputBytes() for stage in stages)


def generate_incompressible_text(seed: object, length: int) -> str:
    """Generate deterministic pseudorandom text that resists shuffle compression."""
    return hashlib.shake_128(str(seed).encode()).hexdigest(length // 2)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = _as_arrow(result)
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def run_duckdb_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            if file.stem in schemas.TABLES:
                connection.sql(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return connection.sql(statement).to_arrow_table()


def assert_results_equal(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, within a floating-point tolerance."""
    actual = _as_arrow(result)
    expected = _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert all(map(_is_close, actual_row, expected_row)), (actual_row, expected_row)


def list_data_files(location: str) -> set[Path]:
    """Return the relative paths of a table's data files, for detecting which ones a job rewrote."""
    return {file.relative_to(location) for file in Path(location).rglob("part-*")}


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _is_close(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-10)
    return found == expected

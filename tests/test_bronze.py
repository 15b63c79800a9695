"""Tests for Bronze ingestion output and for reading externally produced Bronze files.

All responses and files, including the corrupt ones, are synthetic.
"""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, inline, to_json
from pyspark.sql.types import VariantType

from chartlake import schemas
from chartlake.plans import bronze, exports
from chartlake.plans.daily import load_bronze_to_silver
from chartlake.plans.ingest import ingest
from chartlake.sources.charts import Layout
from chartlake.sources.inputs import read_silver
from chartlake.sources.lake import Lake
from tests.support import (
    assert_results_equal,
    make_category_response,
    january_date,
    create_df,
    item,
    make_chart_response,
    rows,
    make_run_timestamp,
)


def ingest_responses(lake: Lake, *responses: dict) -> int:
    spark = lake.spark
    categories = [make_category_response(make_run_timestamp(1), {"7": "Music"})]
    return ingest(
        create_df(spark, schemas.CHART_RESPONSES, responses),
        create_df(spark, schemas.CATEGORY_RESPONSES, categories),
        create_df(spark, schemas.COUNTRIES, [("XA", "Land"), ("XB", "Shore")]),
        lake.bronze,
        lake.failed_responses,
    ).documents


def collect_original_items(documents) -> list[dict]:
    items = documents.select(explode("videos.raw_api_response").alias("item"))
    return [json.loads(text) for (text,) in rows(items.select(to_json("item")))]


def test_ingest_writes_one_utf8_document_per_partition_with_raw_items(lake):
    items = [item("v", title="مرحبا \U0001f600", tags=["undeclared"]), {"id": "bare"}]
    assert (
        ingest_responses(
            lake, *[make_chart_response("XA", make_run_timestamp(1), *items)] * 2
        )
        == 1
    )

    (file,) = Path(lake.bronze.location, "country=XA", "date=2025-01-01").iterdir()
    text = file.read_text(encoding="utf-8")
    assert file.suffix == ".json"
    assert text.count("مرحبا \U0001f600") == 2
    document = json.loads(text)
    assert document["metadata"] == {
        "source": "video_data_api",
        "endpoint": "videos.list",
        "chart": "mostPopular",
        "country_code": "XA",
        "ingestion_timestamp": "2025-01-01T16:00:00+00:00",
        "ingestion_date": "2025-01-01",
        "video_count": 2,
    }
    videos = document["videos"]
    assert [list(entry) for entry in videos] == [
        schemas.bronze_entry_schema(schemas.TEXT).names
    ] * 2
    assert [entry["category_name"] for entry in videos] == ["Music", "Unknown"]
    assert [entry["raw_api_response"] for entry in videos] == items


def test_failed_responses_are_quarantined_once_without_blocking_ingestion(lake):
    responses = [
        make_chart_response("XA", make_run_timestamp(1), item("v")),
        make_chart_response("XA", make_run_timestamp(1, hour=18), body='{"items": ['),
        make_chart_response("XB", make_run_timestamp(1), http_status=503),
        make_chart_response("XB", make_run_timestamp(2), http_status=None, body=None),
        make_chart_response("XC", make_run_timestamp(1), item("v")),
    ]
    for _ in range(2):
        assert ingest_responses(lake, *responses, *responses) == 1
    assert rows(lake.failed_responses.read(), "country_code", "status") == [
        ("XA", "corrupt"),
        ("XB", "http_error"),
        ("XB", "network_error"),
        ("XC", "unlisted"),
    ]


@pytest.mark.parametrize("layout", Layout)
def test_first_run_without_valid_responses_does_not_break_later_runs(
    spark, tmp_path, layout
):
    lake = Lake(spark, str(tmp_path), layout)
    assert (
        ingest_responses(
            lake, make_chart_response("XA", make_run_timestamp(1), http_status=503)
        )
        == 0
    )
    assert load_bronze_to_silver(lake) == 0
    assert (
        ingest_responses(
            lake, make_chart_response("XA", make_run_timestamp(2), item("v"))
        )
        == 1
    )
    assert load_bronze_to_silver(lake) == 1


def test_item_with_duplicate_json_key_is_ingested(lake):
    body = '{"items": [{"id": "v", "x": 1, "x": 2}, {}]}'
    ingest_responses(lake, make_chart_response("XA", make_run_timestamp(1), body=body))
    entries = bronze.entries(
        lake.bronze.read(), "rank", "video_id", "raw_api_response.id"
    )
    assert rows(entries, "rank", "video_id", "id") == [(1, "v", "v"), (2, None, None)]


@pytest.mark.parametrize("layout", Layout)
def test_rerun_overwrites_only_matching_documents(spark, tmp_path, layout):
    lake = Lake(spark, str(tmp_path), layout)
    unchanged_item = item("kept", tags=[1.5, None])
    new_item = item("new")
    ingest_responses(
        lake,
        make_chart_response("XA", make_run_timestamp(1), item("old")),
        make_chart_response("XB", make_run_timestamp(1), unchanged_item),
    )
    assert (
        ingest_responses(
            lake, make_chart_response("XA", make_run_timestamp(1, hour=18), new_item)
        )
        == 1
    )
    assert collect_original_items(lake.bronze.read(VariantType())) == [
        unchanged_item,
        new_item,
    ]


def test_multiline_json_loads_and_corrupt_files_are_quarantined(lake):
    entry = {"video_id": "v", "rank": 1, "title": "שיר\nשני", "duration": "PT1M"}
    text = json.dumps({"metadata": {"video_count": 1}, "videos": [entry]}, indent=2)
    for country, content in {
        "001": text,
        "cut": text[:-1],
        "twice": text + text,
    }.items():
        partition_dir = Path(
            lake.bronze.location, f"country={country}", "date=2025-01-01"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "chart.json").write_text(content, encoding="utf-8")

    for _ in range(2):
        assert load_bronze_to_silver(lake) == 1
    columns = ("country_code", "ingestion_date", "title", "duration_seconds")
    assert rows(lake.silver.read(), *columns) == [
        ("001", january_date(1), "שיר\nשני", 60)
    ]
    quarantined = rows(lake.corrupt_files.read(), "country", "path")
    assert [country for country, _ in quarantined] == ["cut", "twice"]
    assert all(path.endswith("date=2025-01-01/chart.json") for _, path in quarantined)


def test_corrupt_record_is_reported_and_preserved_on_partition_rewrite(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), Layout.BY_DAY)
    ingest_responses(
        lake, make_chart_response("XA", make_run_timestamp(1), item("old"))
    )
    corrupt_record = '{"country": "XB", "videos": [{"video_id": "half"}, {"vid'
    Path(lake.bronze.location, "date=2025-01-01", "damaged.json").write_text(
        corrupt_record
    )
    ingest_responses(
        lake, make_chart_response("XA", make_run_timestamp(1), item("new"))
    )
    assert load_bronze_to_silver(lake) == 1
    assert rows(lake.silver.read(), "video_id") == [("new",)]
    assert rows(lake.corrupt_files.read(), "date") == [(january_date(1),)]


def test_replay_updates_category_names_and_preserves_other_fields(
    spark, lake, tmp_path
):
    items = [item("a", categoryId="9", tags=["undeclared"]), item("b")]
    ingest_responses(lake, make_chart_response("XA", make_run_timestamp(1), *items))
    category_responses = [
        make_category_response(make_run_timestamp(1), {"7": "Music"}),
        make_category_response(make_run_timestamp(2), {"9": "Sport"}),
    ]
    categories = create_df(spark, schemas.CATEGORY_RESPONSES, category_responses)
    replayed = bronze.replay(
        lake.bronze.read(VariantType()), categories, str(tmp_path / "new")
    )
    columns = ("rank", "video_id", "category_name", "ingestion_timestamp")
    assert rows(bronze.entries(replayed, *columns), *columns) == [
        (1, "a", "Sport", "2025-01-01T16:00:00+00:00"),
        (2, "b", "Unknown", "2025-01-01T16:00:00+00:00"),
    ]
    assert collect_original_items(replayed) == items


def test_compaction_preserves_document_contents_and_rerun_drops_nothing(
    spark, awkward_dir, tmp_path
):
    documents = spark.read.parquet(f"{awkward_dir}/bronze_charts.parquet")
    bronze.compact(documents, str(tmp_path / "once"))
    compacted = spark.read.parquet(str(tmp_path / "once")).select(*documents.columns)
    originals = documents.toArrow().to_pylist()
    assert all(document in originals for document in compacted.toArrow().to_pylist())
    rerun_report = bronze.compact(compacted, str(tmp_path / "twice"))
    assert set(rows(rerun_report, "documents_dropped")) == {(0,)}


def test_chart_export_round_trips_silver_rows(spark, awkward_dir, tmp_path):
    silver = read_silver(spark, awkward_dir)
    exports.export_charts(silver, str(tmp_path))
    flattened = (
        exports.ChartDocumentTable(spark, str(tmp_path)).read().select(inline("videos"))
    )
    assert_results_equal(
        flattened, silver.dropna(subset=["video_id", "ingestion_date"])
    )

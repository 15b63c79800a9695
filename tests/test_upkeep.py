"""Tests for incremental loads, weekly summary refreshes and channel erasure on synthetic data."""

import gzip
import json
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import to_json
from pyspark.sql.types import VariantType

from chartlake.plans import arrivals, summaries
from chartlake.plans.arrivals import ArrivalReport, load_new_arrivals
from chartlake.plans.daily import StageError, run_daily
from chartlake.plans.erasure import erase_channels
from chartlake.plans.gold import load_gold
from chartlake.sources.catalog import generate_database_name
from chartlake.sources.charts import Layout
from chartlake.sources.lake import Lake
from tests import support
from tests.support import (
    list_data_files,
    january_date,
    create_df,
    item,
    append_to_table,
    make_chart_response,
    rows,
    make_run_timestamp,
    make_silver_row,
)


@pytest.fixture
def landing(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    append_to_table(
        spark,
        landing_dir,
        "category_responses",
        support.make_category_response(make_run_timestamp(1), {"7": "Music"}),
    )
    return lambda *responses: append_to_table(
        spark, landing_dir, "chart_responses", *responses
    )


def test_incremental_load_picks_up_late_data_and_reprocesses_failed_batch(
    lake, landing
):
    landing_dir = landing(
        make_chart_response("EG", make_run_timestamp(3), item("v")),
        make_chart_response(
            "EG",
            make_run_timestamp(3, hour=9),
            item("stale"),
            landed_at=make_run_timestamp(5),
        ),
        make_chart_response(
            "EG",
            make_run_timestamp(1),
            item("late", channelTitle="Old"),
            landed_at=make_run_timestamp(5),
        ),
    )
    assert load_new_arrivals(
        landing_dir, lake, make_run_timestamp(5)
    ).changed_dates == (january_date(3),)
    fact_files_before = list_data_files(lake.gold.fact.location)
    with mock.patch.object(arrivals, "backfill_days", side_effect=OSError("disk full")):
        with pytest.raises(StageError, match="gold"):
            load_new_arrivals(landing_dir, lake, make_run_timestamp(6))

    assert load_new_arrivals(
        landing_dir, lake, make_run_timestamp(6)
    ).changed_dates == (january_date(1),)
    facts_df = lake.gold.star.facts("video_id", "channel_name")
    assert rows(facts_df, "video_id", "channel_name") == [
        ("late", "Old"),
        ("v", "Name"),
    ]
    assert fact_files_before < list_data_files(lake.gold.fact.location)
    files_after_retry = list_data_files(lake.root)
    assert (
        load_new_arrivals(landing_dir, lake, make_run_timestamp(7)) == ArrivalReport()
    )
    assert list_data_files(lake.root) == files_after_retry


def test_summary_refresh_rewrites_only_affected_weeks(spark, lake):
    def load_and_refresh(*records: dict) -> None:
        load_gold(support.create_silver_df(spark, *records), lake.gold)
        dates = [record["ingestion_date"] for record in records]
        entries = summaries.get_gold_entries(lake.gold.star)
        summaries.refresh_summary(lake.weekly_summary, entries, dates)

    load_and_refresh(
        make_silver_row("v", 1),
        make_silver_row("v", 6),
        make_silver_row("w", 7, channel_id="gone"),
    )
    files_before = list_data_files(lake.weekly_summary.location)
    load_and_refresh(make_silver_row("x", 7, rank=5))
    expected = [
        (january_date(-1), "XA", "c", 1, 1, 1, 1),
        (january_date(6), "XA", "c", 2, 2, 2, 1),
    ]
    assert rows(lake.weekly_summary.read()) == expected
    unchanged_files = files_before & list_data_files(lake.weekly_summary.location)
    assert [file.parent.name for file in unchanged_files] == ["week_start=2024-12-30"]


@pytest.mark.parametrize("layout", Layout)
def test_erasure_purges_channel_and_preserves_other_data(
    spark, tmp_path, landing, layout
):
    erased_item = item("clip", channelId="z", channelTitle="Unwanted", title="Unwanted")
    reposted_item = item("clip", title="Unwanted", categoryId=None)
    landing_dir = landing(
        make_chart_response(
            "EG", make_run_timestamp(1), erased_item, item("a", novelty=1)
        ),
        make_chart_response("EG", make_run_timestamp(2), reposted_item),
        make_chart_response("EG", make_run_timestamp(3), item("a")),
        make_chart_response("unlisted", make_run_timestamp(3), erased_item),
    )
    run_daily(landing_dir, lake := Lake(spark, str(tmp_path / "lake"), layout))
    last_day_files = {
        file for file in list_data_files(lake.root) if "2025-01-03" in str(file)
    }
    channels_df = create_df(spark, "channel_id string", [("z",)])
    with mock.patch.object(lake.silver, "remove", side_effect=OSError("disk full")):
        with pytest.raises(OSError):
            erase_channels(lake, channels_df)

    report_df = erase_channels(lake, channels_df).filter("rows_removed > 0")
    expected = [
        ("silver_videos", january_date(1), 2, 1, 1),
        ("silver_videos", january_date(2), 1, 1, 0),
    ]
    assert rows(report_df) == expected
    assert last_day_files < list_data_files(lake.root)
    for file in Path(lake.root).rglob("part-*"):
        if file.suffix == ".parquet":
            content = pq.read_table(file).to_pylist()
        elif file.suffix == ".gz":
            content = gzip.decompress(file.read_bytes()).decode()
        else:
            content = file.read_text()
        assert "Unwanted" not in str(content)

    bronze_df = lake.bronze.read(VariantType())
    bronze_rows = rows(bronze_df.select("date", "metadata.video_count", "videos.rank"))
    assert bronze_rows == [
        (january_date(1), 1, [2]),
        (january_date(2), 0, []),
        (january_date(3), 1, [1]),
    ]
    _, items_json = rows(bronze_df.select("date", to_json("videos.raw_api_response")))[
        0
    ]
    assert json.loads(items_json) == [item("a", novelty=1)]
    load_gold(
        support.create_silver_df(spark, make_silver_row("new", 4, channel_id="new")),
        lake.gold,
    )
    assert rows(lake.gold.fact.read(), "video_key", "channel_key") == [
        (1, 1),
        (1, 1),
        (3, 3),
    ]

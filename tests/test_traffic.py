"""Tests that jobs keep shuffle and output bytes low relative to their synthetic text input."""

import gzip
import json
import random

import pytest

from chartlake.models import topics
from chartlake.operators import joins
from chartlake.plans.arrivals import load_new_arrivals
from chartlake.plans.daily import load_responses_to_bronze
from chartlake.plans.erasure import erase_channels
from chartlake.plans.exports import export_charts
from chartlake.sources.charts import Layout
from chartlake.sources.lake import Lake
from tests import support
from tests.support import (
    item,
    append_to_table,
    generate_incompressible_text,
    make_chart_response,
    rows,
    make_run_timestamp,
    make_silver_row,
    create_silver_df,
    traffic,
)

CHARTS = [(country, day) for country in ("EG", "JO") for day in (1, 2)]
TEXT_BYTES = 1_000_000
TEXTS = {
    chart: generate_incompressible_text(chart, TEXT_BYTES // len(CHARTS))
    for chart in CHARTS
}


@pytest.fixture(autouse=True)
def nothing_measures_small(spark):
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), Layout.BY_DAY)


@pytest.fixture
def silver(spark):
    records = [
        make_silver_row(
            country, day, country_code=country, channel_id=country, description=text
        )
        for (country, day), text in TEXTS.items()
    ]
    return create_silver_df(spark, *records)


@pytest.fixture
def landed(spark, tmp_path):
    responses = [
        make_chart_response(
            country, make_run_timestamp(day), item("v", description=text)
        )
        for (country, day), text in TEXTS.items()
    ]
    append_to_table(
        spark,
        tmp_path,
        "category_responses",
        support.make_category_response(make_run_timestamp(1), {"7": "Music"}),
    )
    return append_to_table(spark, tmp_path, "chart_responses", *responses)


def test_daily_partitions_are_written_and_rewritten_without_shuffling_text(
    spark, lake, silver
):
    with traffic(spark) as io_metrics:
        lake.silver.replace_charts(silver)
        lake.silver.replace_charts(
            create_silver_df(spark, make_silver_row("new", 1, country_code="EG"))
        )
    assert rows(lake.silver.read(), "video_id") == [("EG",), ("JO",), ("JO",), ("new",)]
    assert io_metrics["shuffled"] < 0.05 * TEXT_BYTES


def test_replace_charts_gives_same_result_above_broadcast_limit(
    spark, lake, silver, monkeypatch
):
    monkeypatch.setattr(joins, "_MOST_BROADCAST_KEYS", 0)
    lake.silver.replace_charts(silver)
    lake.silver.replace_charts(
        create_silver_df(spark, make_silver_row("new", 1, country_code="EG"))
    )
    assert rows(lake.silver.read(), "video_id") == [("EG",), ("JO",), ("JO",), ("new",)]


def test_bronze_partitioned_by_day_is_compressed(lake, landed):
    for _ in range(2):
        load_responses_to_bronze(landed, lake)
        assert {
            file.suffix for file in support.list_data_files(lake.bronze.location)
        } == {".gz"}
        descriptions = rows(lake.bronze.read().select("videos.description"))
        assert descriptions == sorted(([text],) for text in TEXTS.values())


def test_erasure_does_not_shuffle_retained_silver_text(spark, lake, silver):
    lake.silver.replace_charts(silver)
    with traffic(spark) as io_metrics:
        erase_channels(lake, support.create_df(spark, "channel_id string", [("EG",)]))
    assert rows(lake.silver.read()) == rows(silver.filter("channel_id = 'JO'"))
    assert io_metrics["shuffled"] < 0.05 * TEXT_BYTES


def create_text_heavy_silver_df(spark, videos: int, words: int):
    def generate_description(seed: int) -> str:
        return " ".join(random.Random(seed).sample(vocabulary, words))

    vocabulary = [f"w{generate_incompressible_text(i, 8)}" for i in range(2 * words)]
    return create_silver_df(
        spark,
        *[
            make_silver_row(f"v{n}", 1, description=generate_description(n))
            for n in range(videos)
        ],
    )


def test_topic_iterations_do_not_shuffle_video_terms(spark, monkeypatch):
    original_assign_topics = topics.assign_topics
    recorded_metrics = []

    def assign_topics_with_metrics(*args):
        with traffic(spark) as io_metrics:
            recorded_metrics.append(io_metrics)
            return original_assign_topics(*args, tolerance=1.0)

    monkeypatch.setattr(topics, "assign_topics", assign_topics_with_metrics)
    video_count, words_per_video = 2000, 100
    topics.compute_weekly_topic_shares(
        create_text_heavy_silver_df(spark, video_count, words_per_video), topics=2
    )
    assert recorded_metrics[0]["shuffled"] < 3 * video_count * words_per_video


def test_topics_are_independent_of_broadcast_limit(spark, monkeypatch):
    silver_df = create_text_heavy_silver_df(spark, videos=20, words=10)
    expected = rows(topics.compute_weekly_topic_shares(silver_df, topics=2))
    monkeypatch.setattr(topics, "_BROADCAST_SUMS", 10)
    assert rows(topics.compute_weekly_topic_shares(silver_df, topics=2)) == expected


def test_incremental_load_limits_shuffle_and_write_amplification(spark, lake, landed):
    with traffic(spark) as io_metrics:
        report = load_new_arrivals(landed, lake, make_run_timestamp(3))
    assert report.facts_written == len(CHARTS)
    assert io_metrics["shuffled"] < 4.5 * TEXT_BYTES
    assert io_metrics["written"] < 3 * TEXT_BYTES


def test_exported_charts_are_shuffled_once_and_compressed(spark, silver, tmp_path):
    with traffic(spark) as io_metrics:
        assert export_charts(silver, str(tmp_path)) == len(CHARTS)
    assert io_metrics["shuffled"] < 1.1 * TEXT_BYTES
    assert io_metrics["written"] < 0.7 * TEXT_BYTES
    lines = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("part-*")
    )
    descriptions = [
        json.loads(line)["videos"][0]["description"] for line in lines.splitlines()
    ]
    assert sorted(descriptions) == sorted(TEXTS.values())

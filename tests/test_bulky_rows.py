"""Tests that key-based operations avoid shuffling large text columns. All text is synthetic."""

import pytest

from chartlake import schemas
from chartlake.operators import dimensions
from chartlake.operators.ranking import first_per_group, deduplicate_wide_rows
from chartlake.plans.dimensions import VIDEOS
from chartlake.plans.facts import quarantine_rejected_rows
from tests.support import (
    january_date,
    create_df,
    generate_incompressible_text,
    rows,
    make_silver_row,
    settings,
    create_silver_df,
    traffic,
)

LARGE_TEXT = generate_incompressible_text(1, 200_000)


def test_deduplication_does_not_shuffle_rows_with_unique_keys(spark):
    records = [
        ("a", None, 1, "x"),
        (None, "a", 2, "x"),
        (None, "a", 1, "y"),
        ("b", "b", 1, LARGE_TEXT),
    ]
    df = create_df(
        spark, "one string, other string, rank int, text string", [*records, records[0]]
    )
    with traffic(spark) as metrics:
        actual = rows(deduplicate_wide_rows(df, ["one", "other"], ["rank"]))
    assert actual == rows(first_per_group(df, ["one", "other"], ["rank"]))
    assert metrics["shuffled"] < len(LARGE_TEXT) / 10


@pytest.mark.parametrize("at_once", [1, 100])
def test_selects_only_earliest_record_per_new_video(spark, monkeypatch, at_once):
    monkeypatch.setattr(dimensions, "_BROADCAST_IDS", at_once)
    dim_video = create_df(spark, schemas.DIM_VIDEO, [{"video_id": "known"}])
    dated_rows = [
        make_silver_row(video_id, day)
        for video_id in ("known", "a", "b")
        for day in (2, 1)
    ]
    null_date_rows = [
        make_silver_row(video_id, 1, ingestion_date=None) for video_id in ("a", "c")
    ]
    new_videos = VIDEOS.narrow_down(
        dim_video, create_silver_df(spark, *dated_rows, *null_date_rows)
    )
    expected = [("a", january_date(1)), ("b", january_date(1)), ("c", None)]
    assert rows(new_videos, "video_id", "ingestion_date") == expected


def test_quarantine_does_not_shuffle_valid_rows(spark, lake):
    dim_channel = create_df(
        spark, schemas.DIM_CHANNEL, [(1, "c", "Name", january_date(2), None, True)]
    )
    silver = create_silver_df(
        spark,
        make_silver_row("early", 1),
        make_silver_row(None, 1),
        make_silver_row("v", 2, description=LARGE_TEXT),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), traffic(
        spark
    ) as metrics:
        quarantine_rejected_rows(silver, lake.rejected_rows, dim_channel)
    actual = rows(lake.rejected_rows.read(), "video_id", "reason")
    assert actual == [(None, "missing_key"), ("early", "uncovered")]
    assert metrics["shuffled"] < len(LARGE_TEXT) / 10

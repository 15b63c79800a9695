"""Test that streaming results are unaffected by out-of-order data and mid-batch failures."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds, xxhash64

from chartlake import schemas
from chartlake.plans.dimensions import CHANNELS, get_daily_channel_names
from chartlake.plans.gold import load_gold
from chartlake.quality.gold import audit_integrity
from chartlake.registry import all_queries
from chartlake.sources.inputs import read_silver
from chartlake.sources.lake import GoldStore
from chartlake.statements import get_query_sql
from chartlake.streaming import queries
from chartlake.streaming.alerts import FailureAlertStream
from chartlake.streaming.channels import ChannelHistoryStream
from chartlake.streaming.layers import GoldStream
from chartlake.streaming.runner import StreamJob
from chartlake.streaming.sessions import TrendingSessionStream
from tests.support import (
    assert_results_equal,
    list_data_files,
    january_date,
    create_df,
    append_to_table,
    make_chart_response,
    rows,
    make_run_timestamp,
    run_duckdb_sql,
    make_silver_row,
    create_silver_df,
)

QUERIES_WITH_SQL = [
    query
    for query in all_queries().values()
    if query.__module__ == queries.__name__ and get_query_sql(query)
]

FACTS_SQL = """
    SELECT ingestion_date, country_code, video_id,
           CAST(strftime(ingestion_date, '%Y%m%d') AS BIGINT) AS date_key,
           channel_id, category_id, rank, view_count, like_count, comment_count
    FROM silver_videos
    WHERE video_id IS NOT NULL AND channel_id IS NOT NULL AND category_id IS NOT NULL
      AND ingestion_date IS NOT NULL
"""


@pytest.fixture
def mishaps(monkeypatch):
    """Replay rows out of order and fail the second micro-batch once, after its writes complete."""
    original_replay = StreamJob.replay
    original_catch_up = StreamJob.catch_up
    processed_batch_ids = []

    def replay_out_of_order(job, source_df, arrived_at):
        original_process = job.process

        def fail_once(batch_df, batch_id):
            original_process(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise OSError("made-up power cut")

        job.process = fail_once
        hashed_arrival_time = timestamp_seconds(
            pmod(xxhash64(*source_df.columns), lit(1000))
        )
        original_replay(job, source_df, hashed_arrival_time, deliveries=2)

    def catch_up_with_restart(job, *args):
        try:
            original_catch_up(job, *args)
        except StreamingQueryException as error:
            assert "made-up power cut" in str(error)
            original_catch_up(job, *args)

    monkeypatch.setattr(StreamJob, "replay", replay_out_of_order)
    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_restart)
    yield
    assert processed_batch_ids == [0, 1, 1]


def append_and_process(spark, job: StreamJob, data_dir, *records: dict) -> None:
    append_to_table(spark, data_dir, "silver_videos", *records)
    job.catch_up(spark, f"{data_dir}/silver_videos.parquet", f"{data_dir}/progress")


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_stream_handles_out_of_order_data_and_batch_failure(
    spark, awkward_dir, mishaps, query
):
    assert_results_equal(
        query(spark, awkward_dir), run_duckdb_sql(get_query_sql(query), awkward_dir)
    )


def test_gold_stream_handles_out_of_order_data_and_batch_failure(
    spark, awkward_dir, mishaps, lake
):
    silver_df = read_silver(spark, awkward_dir)
    GoldStream(lake.gold).replay(silver_df, col("ingestion_timestamp"))

    expected = run_duckdb_sql(FACTS_SQL, awkward_dir)
    facts_df = lake.gold.star.facts(
        "country_code", "video_id", "channel_id", "category_id"
    )
    assert_results_equal(facts_df.select(*expected.column_names), expected)
    history_df = lake.gold.dim_channel.read().drop("channel_key")
    assert_results_equal(
        history_df,
        CHANNELS.versions(get_daily_channel_names(silver_df)).select(
            *history_df.columns
        ),
    )
    failed_checks_df = audit_integrity(lake.gold.star).filter(
        "NOT passed AND check_name <> 'unused_video'"
    )
    assert rows(failed_checks_df) == []


def test_gold_stream_assigns_one_surrogate_key_per_video(spark, ordinary_dir):
    result = queries.stream_silver_to_gold(spark, ordinary_dir)
    assert_results_equal(
        result.drop("video_key"), run_duckdb_sql(FACTS_SQL, ordinary_dir)
    )
    keys, ids = zip(*set(rows(result, "video_key", "video_id")))
    assert len(set(keys)) == len(set(ids)) == len(keys)
    assert min(keys) > 0


def test_late_row_merges_sessions_across_month_boundary(spark, tmp_path):
    job = TrendingSessionStream(spark, str(tmp_path / "live"))
    columns = ("first_seen", "last_seen", "chart_slots")
    append_and_process(
        spark, job, tmp_path, make_silver_row("v", -1), make_silver_row("v", 2)
    )
    assert len(rows(job.sessions.read())) == 2
    # The late row is exactly 36 hours from each adjacent session.
    append_and_process(
        spark,
        job,
        tmp_path,
        make_silver_row("v", 1, ingestion_timestamp=make_run_timestamp(1, hour=4)),
    )
    assert rows(job.sessions.read(), *columns) == [
        (make_run_timestamp(-1), make_run_timestamp(2), 3)
    ]


def test_multi_month_session_preserves_start_time(spark, tmp_path):
    job = TrendingSessionStream(spark, str(tmp_path / "live"))
    append_and_process(
        spark,
        job,
        tmp_path,
        make_silver_row("v", -40),
        *[make_silver_row("v", day) for day in range(-5, 40)],
    )
    append_and_process(spark, job, tmp_path, make_silver_row("v", 40))
    actual = rows(job.sessions.read(), "first_seen", "chart_slots")
    assert actual == [(make_run_timestamp(-40), 1), (make_run_timestamp(-5), 46)]


def test_incremental_history_counts_previously_processed_days(spark, tmp_path):
    job = ChannelHistoryStream(spark, str(tmp_path / "live"))
    initial_rows = [make_silver_row("v", day) for day in (-40, -39, -3, 2, 4, 6)]
    late_rows = [
        make_silver_row("w", 2),
        make_silver_row("w", 3),
        make_silver_row("w", 5, channel_name="Briefly"),
    ]
    for batch_id, records in [(0, initial_rows), (1, late_rows), (1, late_rows)]:
        job.process(create_silver_df(spark, *records), batch_id)
    actual = rows(job.history.read(), "valid_from", "channel_name", "observed_days")
    assert actual == [
        (january_date(-40), "Name", 6),
        (january_date(5), "Briefly", 1),
        (january_date(6), "Name", 1),
    ]


@pytest.mark.parametrize("loaded_elsewhere", [False, True])
def test_gold_stream_preserves_history_from_batch_load(spark, lake, loaded_elsewhere):
    daily_names = enumerate(["Old", "Old", "New", "New"], 1)
    backdated_row = make_silver_row("x", 3, channel_id="d")
    renamed_rows = [
        make_silver_row("v", day, channel_name=name) for day, name in daily_names
    ]
    load_gold(create_silver_df(spark, *renamed_rows, backdated_row), lake.gold)
    gold = lake.gold
    if loaded_elsewhere:
        gold = GoldStore(spark, f"{lake.root}/copy")
        gold.restore(lake.gold.star)
    history_before = rows(gold.dim_channel.read())
    facts_before = rows(gold.fact.read())

    late_rows = [
        make_silver_row("w", 2, channel_name="Old"),
        make_silver_row("y", 1, channel_name="Old"),
        backdated_row,
    ]
    GoldStream(gold).process(create_silver_df(spark, *late_rows), 0)
    assert rows(gold.dim_channel.read()) == history_before
    assert set(facts_before) < set(rows(gold.fact.read()))


def test_gold_stream_preserves_unreferenced_dimension_version(spark, lake):
    history = [
        (1, "c", "Name", january_date(1), january_date(4), False),
        (2, "c", "Next", january_date(5), None, True),
    ]
    lake.gold.dim_channel.replace(create_df(spark, schemas.DIM_CHANNEL, history))
    GoldStream(lake.gold).process(create_silver_df(spark, make_silver_row("v", 2)), 0)
    assert rows(lake.gold.dim_channel.read()) == history


def corrupt_files(directory: Path, pattern: str) -> None:
    """Overwrite matching files with invalid Parquet so that any job that reads them fails."""
    assert (matching_files := list(directory.glob(pattern)))
    for file in matching_files:
        file.write_text("this is not Parquet at all")


def test_single_row_batch_rewrites_one_bucket_without_reading_older_days(
    spark, tmp_path
):
    job = ChannelHistoryStream(spark, str(tmp_path))
    job.process(
        create_silver_df(
            spark, *[make_silver_row("v", n % 3, channel_id=f"c{n}") for n in range(60)]
        ),
        0,
    )
    files_before = list_data_files(job.history.location)
    corrupt_files(tmp_path, "daily_names/*/part-*")
    job.process(create_silver_df(spark, make_silver_row("v", 5, channel_id="c1")), 1)
    assert (
        len(files_before) > 1
        and len(files_before - list_data_files(job.history.location)) == 1
    )
    assert rows(job.history.read().filter("observed_days = 2"), "channel_id") == [
        ("c1",)
    ]


def test_alerts_update_without_reading_older_outcomes(spark, tmp_path):
    job = FailureAlertStream(spark, str(tmp_path))

    def process_and_get_alerts(
        batch_id: int, status_by_day: dict[int, int]
    ) -> list[tuple]:
        responses = [
            make_chart_response("XA", make_run_timestamp(day), http_status=status)
            for day, status in status_by_day.items()
        ]
        job.process(
            job.transform(create_df(spark, schemas.CHART_RESPONSES, responses)),
            batch_id,
        )
        return rows(
            job.alerts.read(),
            "first_failure",
            "failures",
            "last_status",
            "recovered_at",
        )

    assert process_and_get_alerts(0, {1: 500}) == []
    corrupt_files(tmp_path, "outcomes/*/part-*")
    first_alert = (make_run_timestamp(1), 2, 503, make_run_timestamp(3))
    assert process_and_get_alerts(1, {2: 503, 3: 200, 4: 500, 6: 500}) == [
        first_alert,
        (make_run_timestamp(4), 2, 500, None),
    ]
    assert process_and_get_alerts(2, {5: 200}) == [first_alert]

"""Tests that sketches and samples match exact results within their stated error bounds."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from chartlake.analytics import queries, sketches
from chartlake.quality.queries import silver_review_sample
from chartlake.quality.silver import sample_for_review
from chartlake.sources.inputs import read_silver
from tests.support import (
    assert_results_equal,
    january_date,
    rows,
    run_duckdb_sql,
    make_silver_row,
    create_silver_df,
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_non_null_silver(data_dir: str, *required_columns: str) -> pd.DataFrame:
    week_expr = "CAST(date_trunc('week', ingestion_date) AS DATE) AS week_start"
    conditions = " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    return run_duckdb_sql(
        f"SELECT *, {week_expr} FROM silver_videos WHERE {conditions}", data_dir
    ).to_pandas()


def about(expected: int):
    return pytest.approx(expected, rel=0.03, abs=1)


def test_distinct_reach(spark, data_dir):
    silver = read_non_null_silver(data_dir, "category_id", "ingestion_date")
    groups = {
        (None, None): silver,
        **{
            (category, None): group for category, group in silver.groupby("category_id")
        },
        **{key: group for key, group in silver.groupby(["category_id", "week_start"])},
    }
    actual = rows(queries.approx_distinct_reach(spark, data_dir))
    assert len(actual) == len(groups)
    for category, week, *counts in actual:
        group = groups[category, week]
        assert counts == [
            len(group),
            about(group.video_id.nunique()),
            about(group.channel_id.nunique()),
        ]


def test_rolling_distinct_videos(spark, data_dir):
    silver = read_non_null_silver(data_dir, "video_id", "category_id", "ingestion_date")
    groups = {category: group for category, group in silver.groupby("category_id")}
    actual = rows(queries.approx_rolling_distinct_videos(spark, data_dir))
    assert len(actual) == silver.groupby(["category_id", "ingestion_date"]).ngroups
    for category, date, slots, *estimates in actual:
        group = groups[category]
        assert slots == (group.ingestion_date == date).sum()
        for window_days, estimate in zip((7, 28), estimates):
            in_window = group.ingestion_date.between(
                date - datetime.timedelta(window_days - 1), date
            )
            assert estimate == about(group.video_id[in_window].nunique())


def test_sketch_update_overwrites_only_matching_dates(spark, tmp_path):
    daily_sketches = sketches.DailyVideoSketches(spark, str(tmp_path / "sketches"))
    daily_sketches.update(
        create_silver_df(
            spark,
            make_silver_row("a", 1),
            make_silver_row("b", 8),
            make_silver_row("gone", 8, category_id="9"),
        )
    )
    daily_sketches.update(
        create_silver_df(spark, make_silver_row("c", 8), make_silver_row("", 8))
    )
    assert rows(daily_sketches.rolling_videos()) == [
        ("7", january_date(1), 1, 1, 1),
        ("7", january_date(8), 2, 2, 3),
    ]


def test_view_quantiles(spark, data_dir):
    silver = read_non_null_silver(data_dir, "view_count").fillna(
        {"category_id": "none"}
    )
    groups = silver.groupby(
        ["category_id", np.where(silver["rank"] <= 10, "top_ten", "rest")]
    )
    actual = rows(
        queries.approx_view_quantiles(spark, data_dir).fillna({"category_id": "none"})
    )
    assert len(actual) == groups.ngroups
    for category, tier, observations, *quantiles in actual:
        views = groups.get_group((category, tier)).view_count
        assert observations == len(views)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert (views == value).any()
            assert (
                (views < value).mean() - 0.002
                <= probability
                <= (views <= value).mean() + 0.002
            )


def test_dominant_channels(spark, data_dir):
    silver = read_non_null_silver(data_dir, "channel_id", "ingestion_date")
    exact_counts = silver.groupby(["week_start", "channel_id"]).size()
    weekly_totals = silver.groupby("week_start").size()
    actual = rows(queries.approx_dominant_channels(spark, data_dir))
    heavy_hitters = {
        key
        for key, slots in exact_counts.items()
        if slots >= 0.01 * weekly_totals[key[0]]
    }
    assert heavy_hitters <= {(week, channel) for week, channel, _, _ in actual}
    for week, channel, estimate, week_slots in actual:
        assert week_slots == weekly_totals[week]
        assert exact_counts[week, channel] >= 0.005 * week_slots
        assert abs(estimate - exact_counts[week, channel]) <= 0.001 * week_slots


def test_dominant_channels_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    channel = when(row_id % 100 == 0, "one percent").when(row_id % 3 == 0, "a third")
    silver = spark.range(200_000).select(
        coalesce(channel, row_id.cast("string")).alias("channel_id"),
        lit(january_date(1)).alias("ingestion_date"),
    )
    actual = dict(
        rows(sketches.find_dominant_channels(silver), "channel_id", "approx_slots")
    )
    assert actual == pytest.approx({"one percent": 2000, "a third": 66_000}, abs=200)


def test_review_sample_is_unbiased_subset_of_silver(spark, data_dir):
    sample = silver_review_sample(spark, data_dir).toArrow()
    columns = ("country_code", "video_id", "ingestion_date", "rank", "title")
    sampled_rows = set(rows(sample, *columns))
    assert len(sampled_rows) == len(sample)
    assert sampled_rows <= set(
        rows(run_duckdb_sql("SELECT * FROM silver_videos", data_dir), *columns)
    )

    ranks_by_country = read_non_null_silver(data_dir, "country_code").groupby(
        "country_code"
    )["rank"]
    group_sizes = ranks_by_country.size().items()
    expected_rows = [
        (code, n + 1, size) for code, size in group_sizes for n in range(min(10, size))
    ]
    assert rows(sample, "country_code", "sample_no", "country_rows") == expected_rows
    expected_rank = ranks_by_country.mean()[sample["country_code"].to_pylist()].mean()
    assert (
        abs(np.mean(sample["rank"].to_numpy()) - expected_rank)
        < 60 / len(sample) ** 0.5
    )


def test_review_sample_depends_on_seed_not_row_order(spark, awkward_dir):
    silver = read_silver(spark, awkward_dir)
    assert_results_equal(
        sample_for_review(silver.repartition(5)), sample_for_review(silver)
    )
    assert rows(sample_for_review(silver, seed=1)) != rows(sample_for_review(silver))

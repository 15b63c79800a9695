"""Test that models return the expected rows, beat baselines on holdout data, and avoid leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from chartlake.models import (
    categories,
    forecasts,
    queries,
    recommendations,
    tastes,
    topics,
)
from chartlake.sources.inputs import read_silver
from tests.support import (
    assert_results_equal,
    january_date,
    rows,
    run_duckdb_sql,
    make_silver_row,
    create_silver_df,
)

VALID_SILVER_SQL = "(SELECT * FROM silver_videos WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL)"

STAY_EXAMPLES_SQL = f"""
    SELECT u.country_code, u.ingestion_date, u.video_id, bool_or(n.video_id = u.video_id) AS stayed
    FROM {VALID_SILVER_SQL} u
    JOIN {VALID_SILVER_SQL} n ON n.country_code = u.country_code AND n.ingestion_date = u.ingestion_date + 1
    GROUP BY ALL
"""

VIEW_EXAMPLES_SQL = f"""
    WITH r AS (SELECT video_id, ingestion_date, max(view_count) AS views
               FROM {VALID_SILVER_SQL} WHERE view_count > 0 GROUP BY ALL)
    SELECT r.*, n.views AS next_views
    FROM r JOIN r n ON n.video_id = r.video_id AND n.ingestion_date = r.ingestion_date + 1
    WHERE r.ingestion_date >= '2025-01-01'
"""

BREAKOUT_EXAMPLES_SQL = f"""
    SELECT video_id, first_date, bool_or(arrival - first_date BETWEEN 1 AND 3) AS broke_out
    FROM (SELECT video_id, min(ingestion_date) AS arrival,
                 min(arrival) OVER (PARTITION BY video_id) AS first_date
          FROM {VALID_SILVER_SQL} GROUP BY video_id, country_code)
    WHERE first_date BETWEEN '2025-01-01' AND (SELECT max(ingestion_date) - 3 FROM {VALID_SILVER_SQL})
    GROUP BY ALL
"""

FIRST_ROWS_SQL = f"""
    SELECT video_id, category_id,
           ingestion_date < '2025-01-01' AND category_id IS NOT NULL AS is_training
    FROM {VALID_SILVER_SQL}
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingestion_date, country_code) = 1
"""

CANDIDATES_SQL = """
    WITH known AS (SELECT DISTINCT country_code, channel_id FROM silver_videos
                   WHERE channel_id IS NOT NULL AND ingestion_date < '2025-01-01')
    SELECT *, EXISTS (SELECT 1 FROM silver_videos s
                      WHERE s.country_code = c.country_code AND s.channel_id = c.channel_id
                        AND ingestion_date >= '2025-01-01') AS charted_later
    FROM (SELECT * FROM (SELECT DISTINCT country_code FROM known),
                        (SELECT DISTINCT channel_id FROM known)
          EXCEPT SELECT * FROM known) c
"""

CATEGORY_SLOTS_SQL = """
    SELECT country_code, CAST(date_trunc('week', ingestion_date) AS DATE) AS week_start,
           category_id, count(*) AS slots
    FROM silver_videos WHERE category_id IS NOT NULL AND ingestion_date IS NOT NULL GROUP BY ALL
"""

FORECAST_QUERIES = [
    forecasts.stay_predictions,
    forecasts.view_forecasts,
    forecasts.breakout_predictions,
]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_stay_prediction(spark, data_dir, ordinary_dir):
    result = queries.next_day_stay_prediction(spark, data_dir)
    expected_sql = (
        f"SELECT * FROM ({STAY_EXAMPLES_SQL}) WHERE ingestion_date >= '2025-01-01'"
    )
    assert_results_equal(
        result.drop("stay_probability"), run_duckdb_sql(expected_sql, data_dir)
    )
    actual = to_pandas(result)
    assert actual.stay_probability.between(0, 1).all()
    if data_dir == ordinary_dir:
        baseline_mse = actual.stayed.astype(float).var(ddof=0)
        assert (
            (actual.stay_probability - actual.stayed) ** 2
        ).mean() < 0.75 * baseline_mse


def test_view_forecast(spark, data_dir, ordinary_dir):
    result = queries.next_day_view_forecast(spark, data_dir)
    assert_results_equal(
        result.drop("predicted_views"), run_duckdb_sql(VIEW_EXAMPLES_SQL, data_dir)
    )
    actual = to_pandas(result)
    assert np.isfinite(np.log(actual.predicted_views)).all()
    if data_dir == ordinary_dir:
        log_mae = np.log(actual.predicted_views / actual.next_views).abs().mean()
        assert log_mae < 0.4 * np.log(actual.views / actual.next_views).abs().mean()


def test_breakout_prediction(spark, data_dir, ordinary_dir):
    result = queries.breakout_prediction(spark, data_dir)
    assert_results_equal(
        result.drop("breakout_probability"),
        run_duckdb_sql(BREAKOUT_EXAMPLES_SQL, data_dir),
    )
    actual = to_pandas(result)
    assert actual.breakout_probability.between(0, 1).all()
    if data_dir == ordinary_dir:
        probabilities = actual.breakout_probability.to_numpy()
        roc_auc = (
            probabilities[actual.broke_out, None] > probabilities[~actual.broke_out]
        ).mean()
        assert roc_auc > 0.75


@pytest.mark.parametrize("forecast", FORECAST_QUERIES)
def test_predictions_ignore_future_data_and_row_order(
    spark, ordinary_dir, tmp_path, forecast
):
    silver_df = read_silver(spark, ordinary_dir)
    truncated_df = silver_df.where(
        col("ingestion_date") <= january_date(6)
    ).repartition(5)
    early_result = forecast(truncated_df, january_date(1), str(tmp_path / "early"))
    full_result = forecast(silver_df, january_date(1), str(tmp_path / "full"))
    assert not early_result.isEmpty()
    assert_results_equal(
        full_result.join(early_result, early_result.columns[:-1], "left_semi"),
        early_result,
    )


@pytest.mark.parametrize(
    "forecast, untrained", list(zip(FORECAST_QUERIES, [0.5, 100.0, 0.5]))
)
def test_predictions_without_training_examples(spark, tmp_path, forecast, untrained):
    silver_df = create_silver_df(
        spark, *[make_silver_row("v", day) for day in range(1, 6)]
    )
    result = forecast(silver_df, january_date(1), str(tmp_path / "model"))
    assert {row[-1] for row in rows(result)} == {untrained}


def test_stay_prediction_with_single_class_training_data(spark, tmp_path):
    silver_df = create_silver_df(
        spark, *[make_silver_row("v", day) for day in range(-5, 4)]
    )
    result = forecasts.stay_predictions(
        silver_df, january_date(1), str(tmp_path / "model")
    )
    assert all(
        0.5 < probability < 1 for (probability,) in rows(result, "stay_probability")
    )


def test_category_from_text(spark, data_dir, ordinary_dir):
    result = queries.category_from_text(spark, data_dir)
    holdout_sql = (
        f"SELECT video_id, category_id FROM ({FIRST_ROWS_SQL}) WHERE NOT is_training"
    )
    assert_results_equal(
        result.drop("predicted_category_id"), run_duckdb_sql(holdout_sql, data_dir)
    )
    actual = to_pandas(result)
    training = run_duckdb_sql(
        f"SELECT * FROM ({FIRST_ROWS_SQL}) WHERE is_training", data_dir
    ).to_pandas()
    assert actual.predicted_category_id.isin(training.category_id).all()
    if data_dir == ordinary_dir:
        labelled = actual.dropna()
        assert (labelled.category_id == labelled.predicted_category_id).mean() > 0.8


def test_category_prediction_uses_non_latin_token_at_end_of_long_text(spark, tmp_path):
    training_rows = [
        make_silver_row(f"{category}-{n}", -3, category_id=category, title=title)
        for category, title, count in [("7", "שיר", 6), ("9", "كرة", 4)]
        for n in range(count)
    ]
    unlabelled_rows = [
        make_silver_row(
            "long",
            2,
            title=None,
            description="filler " * 5000 + "كرة",
            category_id=None,
        ),
        make_silver_row("blank", 2, title=None, category_id=None),
    ]
    silver_df = create_silver_df(spark, *training_rows, *unlabelled_rows)
    result = categories.suggest_categories(silver_df, january_date(1), str(tmp_path))
    assert rows(result) == [("blank", None, "7"), ("long", None, "9")]


def test_category_prediction_tolerates_noisy_token_with_imbalanced_classes(
    spark, tmp_path
):
    titles = {"7": "guitar chord song album", "9": "goal keeper match live"}
    training_rows = [
        make_silver_row(
            f"{category}-{n}", -3, category_id=category, title=titles[category]
        )
        for category, count in [("7", 300), ("9", 100)]
        for n in range(count)
    ]
    holdout_rows = [
        make_silver_row("a", 2, title=titles["7"] + " live"),
        make_silver_row("b", 2, title=titles["9"] + " song"),
    ]
    silver_df = create_silver_df(spark, *training_rows, *holdout_rows)
    result = categories.suggest_categories(silver_df, january_date(1), str(tmp_path))
    assert rows(result, "video_id", "predicted_category_id") == [("a", "7"), ("b", "9")]


def test_predicted_category_is_null_without_training_data(spark, tmp_path):
    result = categories.suggest_categories(
        create_silver_df(spark, make_silver_row("v", 2)), january_date(1), str(tmp_path)
    )
    assert rows(result) == [("v", "7", None)]


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_recommendations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = to_pandas(queries.country_channel_recommendation(spark, data_dir))
    candidates = run_duckdb_sql(CANDIDATES_SQL, data_dir).to_pandas()
    assert not actual.duplicated(["country_code", "channel_id"]).any()
    assert len(actual.merge(candidates)) == len(actual)
    for country, country_candidates in candidates.groupby("country_code"):
        recommended = actual[actual.country_code == country].sort_values("position")
        assert list(recommended.position) == list(
            range(1, min(10, len(country_candidates)) + 1)
        )
        assert recommended.score.is_monotonic_decreasing
    if folder == "large_dir":
        assert actual.charted_later.mean() > 3 * candidates.charted_later.mean()


def test_recommends_channels_of_similar_countries_across_blocks_and_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "_COUNTRIES_PER_BLOCK", 7)
    monkeypatch.setattr(recommendations, "_CHANNELS_PER_SHARD", 9)
    group_members = [(group, n) for group in "abcdef" for n in range(15)]
    history = [
        make_silver_row(
            "v", -1, country_code=f"{group}{n}", channel_id=f"{group}{peer}"
        )
        for group, n in group_members
        for peer in set(range(15)) - {n}
    ]
    result = recommendations.recommend_channels(
        create_silver_df(spark, *history), limit=1
    )
    assert rows(result, "country_code", "channel_id") == sorted(
        (f"{group}{n}",) * 2 for group, n in group_members
    )


def test_taste_clusters(spark, data_dir):
    key_columns = ["country_code", "week_start"]
    slots = run_duckdb_sql(CATEGORY_SLOTS_SQL, data_dir).to_pandas()
    slots = slots.pivot(
        index=key_columns, columns="category_id", values="slots"
    ).fillna(0)
    result = queries.country_taste_clusters(spark, data_dir)
    actual = to_pandas(result).set_index(key_columns).loc[slots.index]
    assert list(actual.chart_slots) == list(slots.sum(axis=1))
    assert set(actual.cluster) == {0, 1, 2, 3}

    shares = slots.div(slots.sum(axis=1), axis=0).to_numpy()
    centroids = np.array(
        [shares[actual.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assert np.allclose(
        actual.distance, distances[np.arange(len(shares)), actual.cluster]
    )
    assert np.allclose(actual.distance, distances.min(axis=1))
    assert (actual.distance**2).sum() < 0.7 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


def test_taste_clusters_ignore_row_order(spark, ordinary_dir):
    silver_df = read_silver(spark, ordinary_dir)
    assert_results_equal(
        tastes.cluster_by_category_mix(silver_df.repartition(7)),
        tastes.cluster_by_category_mix(silver_df),
    )


def test_taste_clusters_with_fewer_distinct_vectors_than_clusters(spark):
    silver_df = create_silver_df(
        spark,
        make_silver_row("v", 1),
        make_silver_row("v", 8),
        make_silver_row("w", 1, category_id=None),
    )
    assert rows(tastes.cluster_by_category_mix(silver_df), "cluster", "distance") == [
        (0, 0.0),
        (0, 0.0),
    ]
    assert tastes.cluster_by_category_mix(silver_df.limit(0)).isEmpty()


def test_taste_clusters_with_few_dense_vectors(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    key_columns = ("country_code", "week_start")
    result = queries.country_taste_clusters(spark, data_dir)
    assert rows(result, *key_columns) == sorted(
        set(rows(run_duckdb_sql(CATEGORY_SLOTS_SQL, data_dir), *key_columns))
    )
    assert to_pandas(result).cluster.between(0, 3).all()


@pytest.mark.parametrize(
    "planted",
    [
        pytest.param(
            {"guitar chord": "7" * 8, "عود مقام": "7" * 8}, id="two in one category"
        ),
        pytest.param(
            {"guitar chord": "7" * 30, "عود مقام": "7" * 30, "goal keeper": "9" * 15},
            id="a dominant category",
        ),
        pytest.param(
            {"election night": "1234" * 3, "guitar chord": "1" * 9, "סל כדור": "2" * 9},
            id="one across four categories",
        ),
    ],
)
def test_topics_group_by_vocabulary_not_category(spark, planted):
    videos = [
        make_silver_row(
            f"{text}{n}", 1, title=f"the {text}", description=f"only{text[0]}{n}", **ids
        )
        for text, category_ids in planted.items()
        for n, category in enumerate(category_ids)
        for ids in [{"category_id": category, "channel_id": f"c{n}"}]
    ]
    silver_df = create_silver_df(
        spark, *videos, make_silver_row("wordless", 1, title=None)
    )
    result = topics.compute_weekly_topic_shares(silver_df, topics=len(planted))
    no_topic_row, *topic_rows = rows(result, "top_terms", "main_category_id", "videos")
    assert no_topic_row == (None, None, 1)
    expected = [
        (sorted(text.split()), category_ids[0], len(category_ids))
        for text, category_ids in planted.items()
    ]
    assert [(terms.split()[:2], *rest) for terms, *rest in topic_rows] == sorted(
        expected
    )


def test_topic_shares_cover_every_chart_slot(spark, data_dir):
    actual = to_pandas(queries.trending_topic_discovery(spark, data_dir))
    assert np.allclose(actual.groupby(["country_code", "week_start"]).share.sum(), 1)
    assert (
        actual.chart_slots.sum()
        == run_duckdb_sql(f"SELECT * FROM {VALID_SILVER_SQL}", data_dir).num_rows
    )

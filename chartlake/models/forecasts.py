"""Forecast a charted video's chart retention, view growth and spread to other countries.

Each function trains on the examples whose outcome was known before `cutoff`, saves the model to
`location`, and scores the examples from `cutoff` on with the saved model. To avoid data leakage,
features never use a row dated after their example.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    exp,
    lag,
    lead,
    lit,
    log,
    log1p,
    row_number,
    sqrt,
    unix_date,
    unix_micros,
    when,
)

from chartlake import schemas
from chartlake.analytics.base import (
    DATE_COLUMN,
    filter_valid_video_rows,
    with_chart_sequence,
)
from chartlake.functions.dates import MICROS_PER_DAY
from chartlake.models.regression import Regression, clip, assemble_features
from chartlake.operators.ranking import first_per_group
from chartlake.scratch import materialize

PROBABILITY_MODEL = Regression("binomial", untrained=0.5)
GROWTH_MODEL = Regression("gaussian", untrained=0.0)

# Daily growth is modelled as a log ratio. Outliers from purged or bought views fall outside this.
_TYPICAL_GROWTH_RANGE = (0.0, 1.5)


def stay_predictions(
    silver: DataFrame, cutoff: datetime.date, location: str
) -> DataFrame:
    """Predict each entry's probability of charting the next day, if its country has that chart."""
    history_window = Window.partitionBy("country_code", "video_id").orderBy(DATE_COLUMN)
    next_day = date_add(DATE_COLUMN, 1)
    scaled_rank = _depth(col("rank"))
    entries = with_chart_sequence(filter_valid_video_rows(silver)).select(
        *schemas.CHART_KEY,
        "video_id",
        "next_date",
        lead(DATE_COLUMN).over(history_window).eqNullSafe(next_day).alias("label"),
        assemble_features(
            scaled_rank,
            scaled_rank**2,
            scaled_rank**4,
            scaled_rank - lag(scaled_rank).over(history_window),
            lag(DATE_COLUMN).over(history_window) == col("previous_date"),
            log(row_number().over(history_window)),
            log1p(_age_in_days()),
        ),
    )
    examples = entries.filter(col("next_date") == next_day)
    scored = _train_and_score(
        PROBABILITY_MODEL, examples, DATE_COLUMN, 1, cutoff, location
    )
    return scored.select(
        *schemas.CHART_KEY, "video_id", "label", "prediction"
    ).withColumnsRenamed({"label": "stayed", "prediction": "stay_probability"})


def view_forecasts(
    silver: DataFrame, cutoff: datetime.date, location: str
) -> DataFrame:
    """Forecast each video's next-day view count, where it has a view count on both days."""
    daily_views = (
        filter_valid_video_rows(silver)
        .filter(col("view_count") > 0)
        .groupBy("video_id", DATE_COLUMN)
        .agg(F.max("view_count").alias("views"), F.max(_age_in_days()).alias("age"))
    )
    video_window = Window.partitionBy("video_id").orderBy(DATE_COLUMN)
    views = col("views")
    days_apart = datediff(DATE_COLUMN, lag(DATE_COLUMN).over(video_window))
    last_growth = log(views / lag(views).over(video_window)) / days_apart
    growth = clip(last_growth, *_TYPICAL_GROWTH_RANGE)
    has_history = last_growth.isNotNull()
    inverse_age = 1 / (col("age") + 0.75)
    next_views = when(
        lead(DATE_COLUMN).over(video_window) == date_add(DATE_COLUMN, 1),
        lead(views).over(video_window),
    )
    examples = daily_views.select(
        "video_id",
        DATE_COLUMN,
        views,
        next_views.alias("next_views"),
        clip(log(next_views / views), *_TYPICAL_GROWTH_RANGE).alias("label"),
        assemble_features(
            has_history,
            growth,
            sqrt(growth),
            inverse_age,
            when(has_history, inverse_age),
            1 / row_number().over(video_window),
        ),
    ).filter(col("next_views").isNotNull())
    scored = _train_and_score(GROWTH_MODEL, examples, DATE_COLUMN, 1, cutoff, location)
    predicted = views * exp(clip(col("prediction"), *_TYPICAL_GROWTH_RANGE))
    return scored.select(
        "video_id", DATE_COLUMN, views, "next_views", predicted.alias("predicted_views")
    )


def breakout_predictions(
    silver: DataFrame, cutoff: datetime.date, location: str, horizon_days: int = 3
) -> DataFrame:
    """Predict each video's probability of reaching a new country within `horizon_days` of debut."""
    entries = filter_valid_video_rows(silver).withColumn("age", _age_in_days())
    daily_debuts = (
        first_per_group(entries, ["video_id", "country_code"], [DATE_COLUMN])
        .groupBy("video_id", DATE_COLUMN)
        .agg(
            count("*").alias("countries"),
            F.min("rank").alias("best_rank"),
            F.max("view_count").alias("views"),
            F.max("age").alias("age"),
        )
    )
    video_window = Window.partitionBy("video_id").orderBy(DATE_COLUMN)
    days_to_next_country = datediff(lead(DATE_COLUMN).over(video_window), DATE_COLUMN)
    scaled_rank = _depth(col("best_rank"))
    debut_features = daily_debuts.select(
        "video_id",
        col(DATE_COLUMN).alias("first_date"),
        row_number().over(video_window).alias("arrival_no"),
        coalesce(days_to_next_country <= horizon_days, lit(False)).alias("label"),
        assemble_features(
            log("countries"),
            col("countries") > 1,
            scaled_rank,
            sqrt(scaled_rank),
            # Scale by a typical view count, so a hidden (null) count is imputed as that value.
            log(col("views") / 200_000),
            log1p("age"),
        ),
    )
    last_labelled_date = entries.agg(
        date_sub(F.max(DATE_COLUMN), horizon_days)
    ).scalar()
    examples = debut_features.filter(
        (col("arrival_no") == 1) & (col("first_date") <= last_labelled_date)
    )
    scored = _train_and_score(
        PROBABILITY_MODEL, examples, "first_date", horizon_days, cutoff, location
    )
    return scored.select(
        "video_id", "first_date", "label", "prediction"
    ).withColumnsRenamed({"label": "broke_out", "prediction": "breakout_probability"})


def _train_and_score(
    model: Regression,
    examples: DataFrame,
    date_col: str,
    horizon_days: int,
    cutoff: datetime.date,
    location: str,
) -> DataFrame:
    examples = materialize(examples)
    model.train(
        examples.filter(date_add(date_col, horizon_days) < lit(cutoff)), location
    )
    return model.predict(examples.filter(col(date_col) >= lit(cutoff)), location)


def _depth(rank: Column) -> Column:
    """Scale `rank` by the chart size to [0, 1], where 1 is the bottom of the chart."""
    return clip(rank / schemas.CHART_SIZE, 0, 1)


def _age_in_days() -> Column:
    """Return days from publication to the chart's usual 16:00 run, capped at 30; 2 if unknown."""
    age = (
        unix_date(DATE_COLUMN) + 16 / 24 - unix_micros("published_at") / MICROS_PER_DAY
    )
    return coalesce(clip(age, 0, 30), lit(2.0))

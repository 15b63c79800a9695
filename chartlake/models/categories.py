"""Suggest a video's category from its title and description."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
)

from chartlake import schemas
from chartlake.analytics.base import DATE_COLUMN
from chartlake.models.words import get_first_seen_texts
from chartlake.operators.joins import join_skewed_totals
from chartlake.operators.ranking import first_per_group
from chartlake.scratch import materialize
from chartlake.sources.tables import SnapshotTable

_POINTS_SCHEMA = schemas.record(
    word=schemas.TEXT, category_id=schemas.TEXT, points=schemas.BIGINT
)

# Pseudo-count added to each word, split across categories by their share of all word occurrences.
_SMOOTHING = 2

# Sentinel token appended to every text to carry the category prior, weighted like a stop word.
_PRIOR, _PRIOR_WEIGHT = "", 0.01


class CategoryModel(SnapshotTable):
    """Smoothed multinomial naive Bayes over all words, stored as a score per word and category.

    Scores (`points`) are log-likelihood ratios against a category that never used the word. They
    are weighted by the word's lift over chance, so uninformative words in a long description do not
    outweigh a few discriminative ones. The model is a table, trained by aggregation and applied
    with a join. Scores are integers scaled by 1e6, so totals do not depend on summation order.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, _POINTS_SCHEMA)

    def train(self, videos: DataFrame) -> None:
        """Train on categorized videos from `get_first_seen_texts` and save the model."""
        tokens = videos.select("category_id", explode("words").alias("word"))
        counts = materialize(tokens.groupBy("word", "category_id").count())
        share = F.sum("count") / counts.agg(F.sum("count")).scalar()
        base_rates = counts.groupBy("category_id").agg(share.alias("chance"))

        count = col("count")
        base_rate = col("chance")
        word_window = Window.partitionBy("word")
        total = F.sum("count").over(word_window)
        smoothed = (count + _SMOOTHING * base_rate) / (total + _SMOOTHING)
        lift = try_divide(smoothed - base_rate, 1 - base_rate) * count / total
        with_lift = join_skewed_totals(counts, base_rates, "category_id").withColumn(
            "lift", lift
        )
        weight = greatest(F.sum("lift").over(word_window), lit(0.01)) ** 2
        score = weight * log1p(count / (_SMOOTHING * base_rate))

        priors = videos.groupBy("category_id").count()
        model = with_lift.select("word", "category_id", score.alias("value")).union(
            priors.select(lit(_PRIOR), "category_id", _PRIOR_WEIGHT * log("count"))
        )
        self.replace(model.withColumn("points", floor(col("value") * 1e6)))

    def predict(self, videos: DataFrame) -> DataFrame:
        """Add `predicted_category_id` to videos with `words`; null if the model is empty."""
        category_scores = (
            videos.select(
                "video_id", explode(array_append("words", _PRIOR)).alias("word")
            )
            .join(self.read(), "word")
            .groupBy("video_id", col("category_id").alias("predicted_category_id"))
            .agg(F.sum("points").alias("points"))
        )
        order = [desc("points"), "predicted_category_id"]
        predictions = first_per_group(category_scores, ["video_id"], order).drop(
            "points"
        )
        return videos.join(predictions, "video_id", "left")


def suggest_categories(
    silver: DataFrame, cutoff: datetime.date, location: str
) -> DataFrame:
    """Train on categorized videos first seen before `cutoff`, then classify all other videos."""
    videos = materialize(get_first_seen_texts(silver).drop("title_words"))
    is_training = (col(DATE_COLUMN) < lit(cutoff)) & col("category_id").isNotNull()
    model = CategoryModel(silver.sparkSession, location)
    model.train(videos.filter(is_training))
    predictions = model.predict(videos.filter(~is_training))
    return predictions.select("video_id", "category_id", "predicted_category_id")

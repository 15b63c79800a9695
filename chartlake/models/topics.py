"""Discover topics more granular than categories from titles and descriptions in any language."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from chartlake.analytics.base import DATE_COLUMN, filter_valid_video_rows
from chartlake.functions.dates import week_start
from chartlake.functions.nulls import all_not_null
from chartlake.models.clustering import exponential_draw
from chartlake.models.words import get_first_seen_texts
from chartlake.operators.convergence import bounded_iterations
from chartlake.operators.joins import join_skewed_totals
from chartlake.operators.ranking import first_per_group, top_n_per_group
from chartlake.scratch import materialize, materialize_as_table, materialize_bucketed

# Weight of a title word relative to a description word.
_TITLE_WEIGHT = 3

# L2 norm of a video's vector. Weights are integers, so totals do not depend on summation order.
_VECTOR_NORM = 1000

_NUM_TOP_TERMS = 8

_VIDEOS_PER_BUCKET = 100_000

# Maximum number of (word, topic) centre sums to broadcast, taken from the most frequent words.
_BROADCAST_SUMS = 2_000_000


def compute_weekly_topic_shares(silver: DataFrame, topics: int = 48) -> DataFrame:
    """Return each topic's weekly share of a country's chart slots, top terms and main category.

    Videos with no words have a null `topic`, so that each week's shares sum to 1.
    """
    videos = materialize(get_first_seen_texts(silver))
    parallelism = silver.sparkSession.sparkContext.defaultParallelism
    num_buckets = parallelism * (
        1 + videos.count() // (parallelism * _VIDEOS_PER_BUCKET)
    )
    weights = materialize_bucketed(
        compute_tfidf_weights(videos), "video_id", num_buckets
    )
    assignments = assign_topics(weights, topics)
    centres = _compute_centres(weights, assignments, topics)
    descriptions = describe_topics(assignments.join(videos, "video_id"), centres)
    week_key = ("country_code", "week_start")
    per_video = (
        filter_valid_video_rows(silver)
        .groupBy("video_id", "country_code", week_start(DATE_COLUMN))
        .count()
    )
    week_slots = F.sum("chart_slots").over(Window.partitionBy(*week_key))
    weekly = (
        per_video.join(assignments.select("video_id", "topic"), "video_id", "left")
        .groupBy(*week_key, "topic")
        .agg(F.sum("count").alias("chart_slots"), count("*").alias("videos"))
        .withColumn("share", col("chart_slots") / week_slots)
    )
    # Safe to broadcast: one small row per topic.
    return weekly.join(broadcast(descriptions), "topic", "left").select(
        *week_key,
        "topic",
        "top_terms",
        "main_category_id",
        "chart_slots",
        "videos",
        "share",
    )


def compute_tfidf_weights(videos: DataFrame) -> DataFrame:
    """Return the TF-IDF `weight` of each `word` in each video, L2-normalized to `_VECTOR_NORM`.

    Title words are boosted. Words used by few channels, such as boilerplate, are down-weighted.
    """
    title_boost = when(
        array_contains("title_words", col("word")), _TITLE_WEIGHT
    ).otherwise(1)
    tokens = videos.select(
        "video_id", "channel_id", "title_words", explode("words").alias("word")
    )
    tokens = tokens.withColumn("emphasis", title_boost).drop("title_words")
    doc_frequencies = (
        tokens.groupBy("word", "channel_id")
        .count()
        .groupBy("word")
        .agg(F.sum("count").alias("videos"), count("*").alias("channels"))
    )
    idf = log((videos.count() + 1) / col("videos"))
    channel_diversity = (col("channels") / (col("channels") + 3)) ** 2
    raw_weights = join_skewed_totals(tokens, doc_frequencies, "word").select(
        "video_id",
        "word",
        ceil(col("emphasis") * idf * channel_diversity * 1000).alias("weight"),
    )
    norm = sqrt(
        F.sum(col("weight") * col("weight")).over(Window.partitionBy("video_id"))
    )
    return raw_weights.withColumn("weight", ceil(_VECTOR_NORM * col("weight") / norm))


def assign_topics(
    weights: DataFrame, topics: int, tolerance: float = 0.005
) -> DataFrame:
    """Assign each video a `topic` and cosine similarity (`fit`) using spherical k-means.

    `weights` comes from `compute_tfidf_weights`. Like videos, centres are stored as one row per
    word, so vocabulary size is unbounded. Seed videos are sampled by hash, a quarter at a time,
    favouring those least similar to the existing seeds. Iteration stops when the relative gain in
    total similarity is at most `tolerance`.

    If `weights` is bucketed by video, each iteration shuffles only the weights of rare words.
    """
    word_counts = weights.groupBy("word").count().orderBy(desc("count"), "word")
    common_words = materialize_as_table(
        word_counts.limit(_BROADCAST_SUMS // topics).select("word")
    )
    rare_weights = materialize_as_table(
        weights.join(broadcast(common_words), "word", "left_anti")
    )

    def reassign(members: DataFrame) -> DataFrame:
        centres = _compute_centres(weights, members, topics)
        return _assign_nearest_topic(
            _compute_inner_products(
                weights, common_words, rare_weights, centres, topics
            ),
            centres,
            topics,
        )

    videos = materialize(weights.select("video_id").distinct())
    seeds: list[str] = []
    assignments = videos.withColumns({"topic": lit(0), "fit": lit(0.0)})
    while len(seeds) < topics:
        priority = (1 - col("fit")) ** 8 / exponential_draw(len(seeds), "video_id")
        candidates = assignments.filter(col("fit") < 0.999).orderBy(
            priority.desc(), "video_id"
        )
        batch_size = min(math.ceil(topics / 4), topics - len(seeds))
        if not (
            new_seeds := [
                row.video_id for row in candidates.limit(batch_size).collect()
            ]
        ):
            break
        seeds += new_seeds
        topic = (array_position(lit(seeds), col("video_id")) - 1).cast("int")
        seed_assignments = videos.withColumn("topic", topic).filter(col("topic") >= 0)
        assignments = reassign(seed_assignments)

    total = 0.0
    for _ in bounded_iterations("The topic model", limit=200):
        assignments = reassign(assignments)
        previous = total
        total = assignments.agg(F.sum("fit")).first()[0] or 0.0
        if total - previous <= tolerance * total:
            return assignments


def describe_topics(assignments: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each topic's highest-weighted words as `top_terms`, and its most common category."""
    term_weights = centres.select(
        "word", posexplode("sums").alias("topic", "weight")
    ).filter("weight > 0")
    ranked_words = sort_array(collect_list(struct("position", "word")))["word"]
    terms = (
        top_n_per_group(
            term_weights, ["topic"], [desc("weight"), "word"], _NUM_TOP_TERMS
        )
        .groupBy("topic")
        .agg(array_join(ranked_words, " ").alias("top_terms"))
    )
    category_counts = (
        assignments.filter(all_not_null("category_id"))
        .groupBy("topic", "category_id")
        .count()
    )
    top_counts = first_per_group(
        category_counts, ["topic"], [desc("count"), "category_id"]
    )
    main_categories = top_counts.select(
        "topic", col("category_id").alias("main_category_id")
    )
    return terms.join(main_categories, "topic", "left")


def _compute_centres(
    weights: DataFrame, assignments: DataFrame, topics: int
) -> DataFrame:
    """Sum each word's weights by assigned topic into a `sums` array."""
    sums = _aggregate_per_topic("sum(if(topic = {0}, weight, 0))", topics).alias("sums")
    members = weights.join(assignments.hint("shuffle_hash"), "video_id")
    return materialize_as_table(members.groupBy("word").agg(sums))


def _compute_inner_products(
    weights: DataFrame,
    common_words: DataFrame,
    rare_weights: DataFrame,
    centres: DataFrame,
    topics: int,
) -> DataFrame:
    """Compute each video's inner `products` with the centres, over all of its words.

    Centre sums for `common_words` are broadcast; the remaining `rare_weights` use a shuffle join.
    """
    products = _aggregate_per_topic("zeroifnull(sum(weight * sums[{0}]))", topics)
    broadcast_centres = broadcast(
        centres.join(broadcast(common_words), "word", "left_semi")
    )
    common_products = (
        weights.join(broadcast_centres, "word", "left")
        .groupBy("video_id")
        .agg(products.alias("common"))
    )
    rare_products = (
        rare_weights.join(centres, "word")
        .groupBy("video_id")
        .agg(products.alias("rare"))
    )
    joined = common_products.join(
        rare_products.hint("shuffle_hash"), "video_id", "left"
    )
    total = coalesce(zip_with("common", "rare", lambda a, b: a + b), "common")
    return joined.select("video_id", total.alias("products"))


def _assign_nearest_topic(
    products: DataFrame, centres: DataFrame, topics: int
) -> DataFrame:
    """Return each video's nearest topic and cosine similarity. Ties go to the lowest index."""
    norms = centres.agg(
        _aggregate_per_topic("sqrt(sum(sums[{0}]::decimal(19) * sums[{0}]))", topics)
    )
    with_norms = products.withColumn("lengths", norms.scalar())
    similarities = zip_with(
        "products",
        "lengths",
        lambda dot, norm: zeroifnull(try_divide(dot, norm * _VECTOR_NORM)),
    )
    scored = with_norms.withColumn("fits", similarities).withColumn(
        "fit", array_max("fits")
    )
    topic = (array_position("fits", col("fit")) - 1).cast("int")
    return materialize_as_table(scored.select("video_id", topic.alias("topic"), "fit"))


def _aggregate_per_topic(agg_template: str, topics: int) -> Column:
    return expr(f"array({', '.join(map(agg_template.format, range(topics)))})")

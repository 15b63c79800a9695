"""Tokenize video titles and descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct

from chartlake.analytics.base import DATE_COLUMN, filter_valid_video_rows
from chartlake.functions.text import words
from chartlake.operators.ranking import first_per_group


def get_first_seen_texts(silver: DataFrame) -> DataFrame:
    """Return each video's earliest row, with the distinct `words` of its title and description."""
    first_seen = first_per_group(
        filter_valid_video_rows(silver), ["video_id"], [DATE_COLUMN, "country_code"]
    )
    distinct_words = array_distinct(words("title", "description")).alias("words")
    title_words = words("title").alias("title_words")
    return first_seen.select(
        "video_id",
        DATE_COLUMN,
        "channel_id",
        "category_id",
        distinct_words,
        title_words,
    )

"""Unicode-aware text helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}_]+"


def or_empty(text: Column | str) -> Column:
    """Replace nulls in `text` with empty strings."""
    return coalesce(text, lit(""))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the order given."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def hashtags(*texts: Column | str) -> Column:
    """Extract the distinct hashtags from `texts`, lowercased and without the leading `#`."""
    tags = regexp_extract_all(concat_ws(" ", *texts), lit(f"#({_WORD_PATTERN})"), 1)
    return array_distinct(transform(tags, lambda tag: lower(tag)))


def words(*texts: Column | str) -> Column:
    """Tokenize `texts` into lowercase words, preserving order. Null inputs yield no words."""
    return regexp_extract_all(lower(concat_ws(" ", *texts)), lit(_WORD_PATTERN), 0)

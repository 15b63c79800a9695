"""Detect schema drift by profiling which fields appear in the raw responses and when."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    explode_outer,
    format_string,
    left,
    lit,
    map_entries,
    monotonically_increasing_id,
    parse_json,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    when,
)

from chartlake import schemas
from chartlake.functions.dates import utc_date
from chartlake.plans.ingest import is_successful, with_response_status
from chartlake.scratch import materialize_as_table

_LEVELS_PER_PASS = 6

# Keyed by the first two letters of the variant type name; all other types are numbers.
_JSON_TYPES = {
    "OB": "object",
    "AR": "array",
    "ST": "string",
    "BO": "boolean",
    "VO": "null",
}
_CHILD_TYPE = "struct<key: string, value: variant>"

# Tokenizes JSON into strings, keys (including the colon) and the text between them.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"(?:\s*:)?|[^"]++'
# Unicode noncharacter that delimits the index added to make duplicate keys unique.
_KEY_MARKER = "\ufdd0"


def discover_fields(responses: DataFrame) -> DataFrame:
    """Return each path and JSON type in the successful responses, with counts and date ranges.

    Paths use dot notation, with `[]` for array elements, e.g. `items[].snippet.title`. All values
    of a duplicate key are counted. Each pass flattens several levels map-side and materializes only
    the per-response counts and any deeper objects or arrays. Passes repeat until none remain.
    Responses are deduplicated afterwards, on the smaller aggregated rows.
    """
    nodes = (
        with_response_status(responses)
        .filter(is_successful())
        .select(
            struct(*schemas.RESPONSE_KEY, monotonically_increasing_id()).alias("copy"),
            lit("").alias("path"),
            explode(array(_parse_variant(col("body")))).alias("folded"),
            lit(1).cast("bigint").alias("found"),
        )
    )
    passes = []
    while not passes or not nodes.isEmpty():
        passes.append(materialize_as_table(_flatten_levels(nodes)))
        nested = passes[-1].filter(col("folded").isNotNull())
        nodes = nested.withColumn("folded", parse_json("folded"))

    path = regexp_replace(
        substr("path", lit(2)), f"{_KEY_MARKER}[0-9]+{_KEY_MARKER}", ""
    ).alias("path")
    ingestion_date = utc_date("ingestion_timestamp")
    return (
        reduce(DataFrame.union, passes)
        .groupBy("copy", path, "json_type")
        .agg(F.sum("found").alias("found"))
        .select(
            *[f"copy.{name}" for name in schemas.RESPONSE_KEY],
            "path",
            "json_type",
            "found",
        )
        .distinct()
        .groupBy("path", "json_type")
        .agg(
            F.sum("found").alias("value_count"),
            count("*").alias("response_count"),
            F.min(ingestion_date).alias("first_date"),
            F.max(ingestion_date).alias("last_date"),
        )
    )


def _parse_variant(body: Column) -> Column:
    """Parse `body` as a variant, numbering its keys if needed as variants reject duplicate keys."""

    def make_key_unique(token: Column, index: Column) -> Column:
        unique_key = concat(
            format_string(f'"{_KEY_MARKER}%d{_KEY_MARKER}', index),
            substr(token, lit(2)),
        )
        return when(token.startswith('"') & token.endswith(":"), unique_key).otherwise(
            token
        )

    tokens = transform(
        regexp_extract_all(body, lit(_TOKEN_PATTERN), 0), make_key_unique
    )
    return coalesce(try_parse_json(body), parse_json(array_join(tokens, "")))


def _flatten_levels(nodes: DataFrame) -> DataFrame:
    """Flatten and count up to `_LEVELS_PER_PASS` levels of `folded`; deeper values stay nested."""
    nodes = nodes.withColumn("json_type", lit(None).cast("string"))
    for _ in range(_LEVELS_PER_PASS):
        nodes = _explode_children(nodes)
    descendants = nodes.filter(col("json_type").isNotNull())
    grouped = descendants.groupBy(
        "copy", "path", "json_type", to_json("folded").alias("folded")
    )
    return grouped.agg(F.sum("found").alias("found"))


def _explode_children(nodes: DataFrame) -> DataFrame:
    """Explode `folded` into one row per child, keeping each parent row with `folded` cleared."""
    fields = map_entries(col("folded").try_cast("map<string, variant>"))
    elements = transform(
        col("folded").try_cast("array<variant>"),
        lambda value: struct(
            lit(None).cast("string").alias("key"), value.alias("value")
        ),
    )
    # Append a null placeholder to preserve the parent row.
    children = array_append(coalesce(fields, elements), lit(None).cast(_CHILD_TYPE))
    exploded = nodes.withColumn("it", explode_outer(children))

    value = col("it.value")
    is_parent = col("it").isNull()
    suffix = when(is_parent, "").otherwise(
        coalesce(concat(lit("."), "it.key"), lit("[]"))
    )
    json_type = when(is_parent, col("json_type")).otherwise(_json_type(value))
    typed = exploded.withColumns(
        {"path": concat("path", suffix), "json_type": json_type}
    )
    nested_value = when(col("json_type").isin("object", "array"), value)
    return typed.withColumn("folded", nested_value).drop("it")


def _json_type(value: Column) -> Column:
    type_prefix = left(coalesce(schema_of_variant(value), lit("VOID")), lit(2))
    type_map = create_map(*[lit(text) for pair in _JSON_TYPES.items() for text in pair])
    return coalesce(type_map[type_prefix], lit("number"))

"""Unit tests for column expressions."""

import datetime

from pyspark.sql.functions import coalesce, col, lit, when

from chartlake import schemas
from chartlake.functions import dates, text
from chartlake.functions.json_text import with_json_object
from tests.support import january_date, create_df, rows, make_run_timestamp


def assert_function_outputs(
    spark, function, expected: dict, input_type: str = "string"
) -> None:
    inputs = create_df(spark, f"value {input_type}", [(value,) for value in expected])
    assert (
        dict(rows(inputs.select("value", function(col("value")).alias("result"))))
        == expected
    )


def test_timestamp_converts_to_utc_date_and_iso_string(spark):
    end_of_day = make_run_timestamp(5, hour=23)
    assert_function_outputs(
        spark,
        dates.utc_date,
        {end_of_day: january_date(5), make_run_timestamp(5, hour=0): january_date(5)},
        "timestamp",
    )
    assert_function_outputs(
        spark,
        dates.iso_text,
        {end_of_day: "2025-01-05T23:00:00+00:00", None: None},
        "timestamp",
    )


def test_calendar_columns_use_iso_week_and_calendar_year(spark):
    days = create_df(
        spark,
        "day date",
        [(datetime.date(2021, 1, 3),), (datetime.date(2024, 12, 30),)],
    )
    columns = [expr.alias(name) for name, expr in dates.calendar_columns("day").items()]
    assert rows(days.select(*columns)) == [
        (20210103, 3, "Sunday", 53, 1, "January", 1, 2021),
        (20241230, 30, "Monday", 1, 12, "December", 4, 2024),
    ]


def test_extracts_hashtags_from_unicode_and_long_text(spark):
    expected = {
        "#a#B_2 # #b_2": ["a", "b_2"],
        "#وسم, #שיר! #ÉTÉ": ["وسم", "שיר", "été"],
        "filler " * 5000 + "#last": ["last"],
        None: [],
    }
    assert_function_outputs(spark, text.hashtags, expected)


def test_json_must_be_exactly_one_object(spark):
    # The malformed JSON strings are synthetic.
    valid_cases = {
        '{"a": "x"}': "x",
        ' {\n "a": "\\u00e9", "b": [1]}\n': "é",
        "{}": "absent",
    }
    malformed_cases = [
        '{"a": "x"',
        '{"a": "x"}{"a": "y"}',
        '{"a": "x"},{"a": "y"}',
        '{"a": "x"}]',
    ]
    other_invalid_cases = [
        None,
        "",
        "null",
        "[]",
        '[{"a": "x"}]',
        "{'a': 'x'}",
        "<html>",
    ]
    expected = valid_cases | dict.fromkeys(malformed_cases + other_invalid_cases)
    inputs = create_df(spark, "body string", [(body,) for body in expected])
    parsed = with_json_object(inputs, "body", schemas.record(a=schemas.TEXT), "object")
    parsed_value = when(col("object").isNotNull(), coalesce("object.a", lit("absent")))
    assert dict(rows(parsed.select("body", parsed_value))) == expected

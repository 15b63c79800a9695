"""Tests on small synthetic datasets with hand-calculated expected results."""

from chartlake import schemas
from chartlake.analytics.countries import compute_locality
from chartlake.analytics.videos import compute_title_edit_effects
from chartlake.plans import daily
from chartlake.plans.gold import load_gold
from chartlake.quality.drift import discover_fields
from chartlake.quality.gold import detect_dimension_drift
from chartlake.quality.landing import build_retry_plan
from chartlake.quality.queries import lake_chart_reconciliation
from tests import support
from tests.support import (
    january_date,
    create_df,
    item,
    append_to_table,
    make_chart_response,
    rows,
    make_run_timestamp,
    make_silver_row,
    create_silver_df,
)


def test_retry_plan_distinguishes_quota_exhaustion_from_permanent_errors(spark):
    def make_error_response(country_code: str, status: int, message: str) -> dict:
        body = f'{{"error": {{"message": "{message}"}}}}'
        return make_chart_response(
            country_code, make_run_timestamp(1), http_status=status, body=body
        )

    responses = [
        make_error_response("XA", 403, "daily allowance used up"),
        make_error_response("XB", 403, "key revoked"),
        make_error_response("XC", 400, "region not served"),
        make_error_response("XD", 503, ""),
        make_chart_response("XF", make_run_timestamp(1), item("v")),
    ]
    countries_df = create_df(
        spark, schemas.COUNTRIES, [(f"X{letter}", "Land") for letter in "ABCDEF"]
    )
    retry_plan_df = build_retry_plan(
        create_df(spark, schemas.CHART_RESPONSES, responses), countries_df
    )
    assert rows(
        retry_plan_df,
        "country_code",
        "last_status",
        "last_error",
        "retry",
        "is_retryable",
    ) == [
        ("XA", "http_error", "daily allowance used up", "later", True),
        ("XB", "http_error", "key revoked", "never", False),
        ("XC", "http_error", "region not served", "never", False),
        ("XD", "http_error", None, "now", True),
        ("XE", "missing", None, "now", True),
    ]


def test_reconciliation_reports_pending_stage_for_each_chart(spark, lake):
    append_to_table(
        spark,
        lake.root,
        "category_responses",
        support.make_category_response(make_run_timestamp(1), {"7": "Music"}),
    )
    stages = [
        lambda: daily.load_responses_to_bronze(lake.root, lake),
        lambda: daily.load_bronze_to_silver(lake),
        lambda: daily.load_silver_to_gold(lake),
    ]
    for day in (1, 2, 3, 4):
        response = make_chart_response(
            "EG", make_run_timestamp(day), item("v"), item("w", categoryId=None)
        )
        append_to_table(spark, lake.root, "chart_responses", response)
        for run_stage in stages[: 4 - day]:
            run_stage()
    assert rows(lake_chart_reconciliation(spark, lake.root)) == [
        ("EG", january_date(1), 2, 2, 1, 1, None),
        ("EG", january_date(2), 2, 2, 1, None, "gold"),
        ("EG", january_date(3), 2, 2, None, None, "silver"),
        ("EG", january_date(4), 2, None, None, None, "ingest"),
    ]


def test_dimension_drift_compares_only_against_latest_observation(spark, lake):
    silver_df = create_silver_df(
        spark,
        make_silver_row("v", 1, category_name="Unknown"),
        make_silver_row("v", 2, title="Briefly", definition="hd"),
        make_silver_row("v", 3, definition="hd"),
    )
    load_gold(silver_df, lake.gold)
    assert rows(detect_dimension_drift(silver_df, lake.gold.star)) == [
        ("dim_category", "7", "category_name", "Unknown", "Music"),
        ("dim_video", "v", "definition", None, "hd"),
    ]


def test_title_edit_effects_compare_daily_view_growth_before_and_after(spark):
    observations = [
        (1, "Old", 100),
        (3, "Old", 300),
        (4, "New", 350),
        (5, "New", 950),
        (6, "Last", 951),
    ]
    records = [
        make_silver_row("v", day, title=title, view_count=views)
        for day, title, views in observations
    ]
    silver_df = create_silver_df(spark, *records)
    assert rows(compute_title_edit_effects(silver_df)) == [
        ("v", january_date(4), "Old", "New", 100.0, 600.0),
        ("v", january_date(6), "New", "Last", 600.0, None),
    ]


def test_locality_counts_chart_entries_and_country_reach_per_week(spark):
    other_country_rows = [
        make_silver_row("shared", 2, country_code="XB"),
        make_silver_row("own", 6, country_code="XB"),
    ]
    silver_df = create_silver_df(
        spark,
        *[make_silver_row("own", day) for day in (1, 2, 3)],
        make_silver_row("shared", 1),
        *other_country_rows,
    )
    assert rows(compute_locality(silver_df)) == [
        ("XA", january_date(-1), 4, 2, 1, 0.75, 1.25),
        ("XB", january_date(-1), 1, 1, 0, 0.0, 2.0),
        ("XB", january_date(6), 1, 1, 1, 1.0, 1.0),
    ]


def test_discover_fields_handles_deep_nesting_and_duplicate_keys(spark):
    nested_response = make_chart_response(
        "XA",
        make_run_timestamp(1),
        body='{"deep": ' + "[" * 14 + "[1], [1]" + "]" * 14 + "}",
    )
    duplicate_key_response = make_chart_response(
        "XB",
        make_run_timestamp(2),
        body=r'{"a": {"b": ":", "b" : null}, "a": "x\": ", "": {}}',
    )
    fields_df = discover_fields(
        create_df(
            spark,
            schemas.CHART_RESPONSES,
            [nested_response, nested_response, duplicate_key_response],
        )
    )
    assert rows(fields_df, "path", "json_type", "value_count", "response_count") == [
        ("", "object", 1, 1),
        ("a", "object", 1, 1),
        ("a", "string", 1, 1),
        ("a.b", "null", 1, 1),
        ("a.b", "string", 1, 1),
        *[("deep" + "[]" * level, "array", 1, 1) for level in range(14)],
        ("deep" + "[]" * 14, "array", 2, 1),
        ("deep" + "[]" * 15, "number", 2, 1),
    ]

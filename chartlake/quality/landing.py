"""Completeness and latency checks for landed chart responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    max_by,
    sort_array,
    when,
)

from chartlake import schemas
from chartlake.functions.dates import MICROS_PER_SECOND, micros_between, utc_date
from chartlake.operators.percentiles import exact_percentiles
from chartlake.plans.ingest import attempts, is_failed, is_successful, run_totals

_REQUEST_TIMEOUT, _TOO_MANY_REQUESTS = 408, 429

# Matches quota and rate limit errors, which last only until the limit resets.
_RATE_LIMIT_PATTERN = r"(?i)allowance|quota|rate.?limit|daily.?limit|too many requests"


def get_landing_status(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the status per run of each requested country and any unlisted one that responded."""
    status_cols = ("status", "copies", "http_status", "video_count")
    return attempts(responses, countries).select(
        "ingestion_timestamp", "country_code", *status_cols
    )


def summarize_runs(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """Summarize which requested countries succeeded or failed and the videos collected per run."""
    conditions = {
        "successful_countries": is_successful(),
        "failed_countries": is_failed(),
    }
    country_lists = {
        name: array_join(
            sort_array(collect_list(when(condition, col("country_code")))), ","
        )
        for name, condition in conditions.items()
    }
    return (
        attempts(responses, countries)
        .groupBy(
            "ingestion_timestamp",
            utc_date("ingestion_timestamp").alias("ingestion_date"),
        )
        .agg(*run_totals(), *[expr.alias(name) for name, expr in country_lists.items()])
    )


def build_retry_plan(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the requested charts with no successful run that day, and their last failure.

    `retry` is `later` if a quota or rate limit was reached, `never` for any other 4xx status
    except a request timeout, and `now` for transient failures.
    """
    run_col = "ingestion_timestamp"
    detail_cols = ("status", "http_status", "error")
    undelivered_df = (
        attempts(responses, countries)
        .filter(col("status") != "unlisted")
        .groupBy("country_code", utc_date(run_col).alias("ingestion_date"))
        .agg(
            count("*").alias("attempts"),
            *[max_by(name, run_col).alias(f"last_{name}") for name in detail_cols],
            bool_or(is_successful()).alias("is_delivered"),
        )
        .filter(~col("is_delivered"))
        .drop("is_delivered")
    )
    http_status = col("last_http_status")
    retry = (
        when(
            (http_status == _TOO_MANY_REQUESTS)
            | col("last_error").rlike(_RATE_LIMIT_PATTERN),
            "later",
        )
        .when(
            http_status.between(400, 499) & (http_status != _REQUEST_TIMEOUT), "never"
        )
        .otherwise("now")
    )
    return undelivered_df.withColumns(
        {"retry": retry, "is_retryable": retry != "never"}
    )


def build_delay_report(
    responses: DataFrame, late_after_seconds: int = 3600
) -> DataFrame:
    """Report daily landing delays and how many responses arrived after a later run's response."""
    later_runs_window = (
        Window.partitionBy("country_code")
        .orderBy(desc("ingestion_timestamp"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    delays = (
        responses.select(*schemas.RESPONSE_KEY, "landed_at")
        .distinct()
        .withColumns(
            {
                "ingestion_date": utc_date("ingestion_timestamp"),
                "delay": micros_between("ingestion_timestamp", "landed_at")
                / MICROS_PER_SECOND,
                "is_overtaken": F.min("landed_at").over(later_runs_window)
                < col("landed_at"),
            }
        )
    )
    aggregations = [
        count("*").alias("responses"),
        count_if(col("delay") > late_after_seconds).alias("late_responses"),
        count_if("is_overtaken").alias("overtaken"),
        F.max("delay").alias("max_delay_seconds"),
    ]
    percentiles = {"median_delay_seconds": 0.5}
    return exact_percentiles(
        delays, ["ingestion_date"], "delay", percentiles, aggregations
    ).select(
        "ingestion_date",
        "responses",
        "late_responses",
        "overtaken",
        *percentiles,
        "max_delay_seconds",
    )

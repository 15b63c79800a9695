"""Raw to Bronze: transform landed chart responses into one enriched document per country and date.

Each response remains a single row throughout. Its items are enriched within the array, which avoids
an explode and regroup.
"""

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    from_json,
    lit,
    nullif,
    schema_of_variant,
    size,
    struct,
    to_variant_object,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, VariantType

from chartlake import schemas
from chartlake.functions.dates import iso_text, utc_date
from chartlake.functions.json_text import with_json_object
from chartlake.functions.parsing import iso_instant
from chartlake.operators.days import get_distinct_dates
from chartlake.operators.joins import join_skewed_totals
from chartlake.operators.ranking import first_per_group
from chartlake.plans.categories import build_category_maps, category_name
from chartlake.scratch import materialize
from chartlake.session import run_concurrently
from chartlake.sources.bronze import BronzeTable
from chartlake.sources.tables import AppendTable

log = logging.getLogger(__name__)

# Source metadata recorded in each document.
SOURCE = "video_data_api"
ENDPOINT = "videos.list"
CHART = "mostPopular"

SUCCESS_STATUSES = ("ok", "empty")

# Only the fields needed to count items; the parser skips the rest of the body.
_MINIMAL_BODY_SCHEMA = schemas.record(items=ArrayType(schemas.record(id=schemas.TEXT)))
_ERROR_BODY_SCHEMA = schemas.record(error=VariantType())


@dataclass(frozen=True)
class IngestReport:
    """Counts of Bronze documents written and newly quarantined responses.

    `attempts` holds the outcome for each country and run, and is evaluated lazily.
    `default_countries` is true if no country list was found and the default list was used.
    """

    documents: int
    quarantined: int
    attempts: DataFrame = field(repr=False, compare=False)
    default_countries: bool = False

    def failures(self) -> DataFrame:
        """Return the requested countries that failed in each run, with errors and run totals."""
        outcomes = materialize(self.attempts)
        totals = outcomes.groupBy("ingestion_timestamp").agg(*run_totals())
        return join_skewed_totals(
            _select_failed_attempts(outcomes), totals, "ingestion_timestamp"
        )

    def summary(self) -> dict:
        """Return the counts and the latest run's totals and failed countries as a plain dict."""
        run_ts = col("ingestion_timestamp")
        outcomes = materialize(self.attempts)
        latest_run = outcomes.filter(run_ts == outcomes.agg(F.max(run_ts)).scalar())
        totals = latest_run.agg(
            iso_text(F.max(run_ts)).alias("started"), *run_totals()
        ).first()
        failed = (
            _select_failed_attempts(latest_run)
            .drop(run_ts)
            .orderBy("country_code")
            .collect()
        )
        return {
            "documents": self.documents,
            "quarantined": self.quarantined,
            "default_countries": self.default_countries,
            "latest_run": totals.asDict()
            | {"failed": [row.asDict() for row in failed]},
        }


def ingest(
    responses: DataFrame,
    category_responses: DataFrame,
    countries: DataFrame,
    bronze: BronzeTable,
    quarantine: AppendTable,
) -> IngestReport:
    """Write successful responses to Bronze as documents.

    Failed responses are written to `quarantine` with their reason and do not block the load. Only
    documents for the delivered countries and dates are overwritten, so the job is idempotent.
    """
    classified = classify_responses(responses, countries)
    documents = assemble_documents(
        get_latest_successful_responses(classified), category_responses
    )
    counts = run_concurrently(
        responses.sparkSession,
        [
            lambda: bronze.replace_charts(documents, clustered=True),
            lambda: quarantine_failures(classified, quarantine),
        ],
    )
    log.info("Wrote %d Bronze documents and quarantined %d responses", *counts)
    return IngestReport(*counts, attempts(responses, countries))


def with_response_status(responses: DataFrame) -> DataFrame:
    """Add `status` and, for successful responses, `video_count`.

    The status is the first match among `network_error`, `http_error`, `corrupt` (the body is not
    exactly one JSON object), `empty` (no items) and `ok`.
    """
    item_count = coalesce(array_size("_outline.items"), lit(0)).cast("bigint")
    status = (
        when(col("http_status").isNull(), "network_error")
        .when(col("http_status") != 200, "http_error")
        .when(col("_outline").isNull(), "corrupt")
        .when(item_count == 0, "empty")
        .otherwise("ok")
    )
    return (
        with_json_object(responses, "body", _MINIMAL_BODY_SCHEMA, "_outline")
        .withColumn("status", status)
        .withColumn("video_count", when(is_successful(), item_count))
        .drop("_outline")
    )


def classify_responses(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """Apply `with_response_status`, add `country_name` and mark unrequested codes `unlisted`."""
    is_listed = col("country_name").isNotNull()
    joined = with_response_status(responses).join(countries, "country_code", "left")
    return joined.withColumns(
        {
            "status": when(is_listed, col("status")).otherwise("unlisted"),
            "video_count": when(is_listed, col("video_count")),
        }
    )


def is_successful() -> Column:
    """Return a predicate matching responses whose `status` qualifies them for Bronze."""
    return col("status").isin(*SUCCESS_STATUSES)


def is_failed() -> Column:
    """Return a predicate matching attempts where a requested country returned no chart."""
    return ~is_successful() & (col("status") != "unlisted")


def attempts(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the outcome per run for each requested country and each unlisted one that responded.

    A requested country with no response is `missing`. `error` holds a failed response's message,
    if any. Bodies are classified map-side, so only the results are shuffled.
    """
    failed_body = when(~is_successful(), col("body"))
    classified = classify_responses(responses, countries).withColumn(
        "body", failed_body
    )
    message = try_variant_get("_failure.error", "$.message", "variant")
    error_text = when(schema_of_variant(message) == "STRING", message.cast("string"))
    landed = (
        with_json_object(classified, "body", _ERROR_BODY_SCHEMA, "_failure")
        .withColumn("error", nullif(error_text, lit("")))
        .groupBy(*schemas.RESPONSE_KEY, "status", "http_status", "video_count", "error")
        .agg(count("*").alias("copies"))
    )
    # This array stays small: about one run per day, regardless of the number of countries.
    run_timestamps = responses.agg(collect_set("ingestion_timestamp")).scalar()
    requested = countries.withColumn("runs", run_timestamps).select(
        *countries.columns, explode("runs").alias("ingestion_timestamp")
    )
    joined = requested.join(landed, list(schemas.RESPONSE_KEY), "full")
    return joined.fillna({"status": "missing", "copies": 0})


def run_totals() -> list[Column]:
    """Return the aggregate expressions that summarize a run's `attempts`."""
    return [
        count_if(is_successful() | is_failed()).alias("countries_requested"),
        count_if(is_successful()).alias("countries_successful"),
        count_if(is_failed()).alias("countries_failed"),
        coalesce(F.sum("video_count"), lit(0)).alias("total_videos"),
    ]


def quarantine_failures(classified: DataFrame, quarantine: AppendTable) -> int:
    """Quarantine new failed or unlisted responses with raw body and status; return their count."""
    return quarantine.append_missing(
        classified.filter(~is_successful()), schemas.RESPONSE_KEY
    )


def get_latest_successful_responses(classified: DataFrame) -> DataFrame:
    """Return the latest successful response per Bronze partition, adding `country` and `date`."""
    successful = classified.filter(is_successful()).withColumns(
        {"country": col("country_code"), "date": utc_date("ingestion_timestamp")}
    )
    return first_per_group(
        successful, schemas.BRONZE_FOLDER, [desc("ingestion_timestamp")]
    )


def document_run_timestamp() -> Column:
    """Return the run start timestamp from a document's metadata, or null if unavailable."""
    return iso_instant(col("metadata.ingestion_timestamp"))


def drop_superseded_responses(latest: DataFrame, bronze: BronzeTable) -> DataFrame:
    """Drop the latest successful responses whose partition has a document from a later run."""
    stored_runs = (
        bronze.on(get_distinct_dates(latest, "date"))
        .read_all()
        .groupBy(*schemas.BRONZE_FOLDER)
        .agg(F.max(document_run_timestamp()).alias("stored_run"))
    )
    joined = latest.join(stored_runs, list(schemas.BRONZE_FOLDER), "left")
    return joined.filter("stored_run IS NULL OR stored_run <= ingestion_timestamp")


def assemble_documents(latest: DataFrame, category_responses: DataFrame) -> DataFrame:
    """Build Bronze documents from the latest successful responses and their run's categories."""

    def parse_items(item_type: DataType) -> Column:
        parsed = from_json("body", schemas.record(items=ArrayType(item_type)))
        return coalesce(parsed["items"], array())

    def build_entry(item: Column, index: Column) -> Column:
        fields = {
            "ingestion_timestamp": col("run"),
            "country_code": col("country"),
            "country_name": col("country_name"),
            "chart": lit(CHART),
            "rank": (index + 1).cast("bigint"),
            **item_fields(item["typed"], col("category_names")),
            # A variant preserves undeclared fields but cannot hold an object with duplicate keys.
            "raw_api_response": coalesce(
                item["whole"], to_variant_object(item["typed"])
            ),
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    # Reparse the body only if some items could not be parsed as variants.
    is_complete = size("whole") == col("video_count")
    typed = when(is_complete, col("whole").try_cast(ArrayType(schemas.CHART_ITEM)))
    items = arrays_zip(
        typed.otherwise(parse_items(schemas.CHART_ITEM)).alias("typed"), "whole"
    )
    metadata = struct(
        lit(SOURCE).alias("source"),
        lit(ENDPOINT).alias("endpoint"),
        lit(CHART).alias("chart"),
        col("country").alias("country_code"),
        col("run").alias("ingestion_timestamp"),
        col("date").cast("string").alias("ingestion_date"),
        col("video_count"),
    )
    return (
        latest.join(
            build_category_maps(category_responses), "ingestion_timestamp", "left"
        )
        .withColumns(
            {
                "run": iso_text("ingestion_timestamp"),
                "whole": parse_items(VariantType()),
            }
        )
        .withColumns({"metadata": metadata, "videos": transform(items, build_entry)})
        .select(*schemas.BRONZE.names)
    )


def item_fields(item: Column, category_names: Column) -> dict[str, Column]:
    """Return the Bronze entry fields derived from a chart item. All values remain strings."""
    snippet = item["snippet"]
    details = item["contentDetails"]
    statistics = item["statistics"]
    return {
        "video_id": item["id"],
        "channel_id": snippet["channelId"],
        "channel_name": snippet["channelTitle"],
        "title": snippet["title"],
        "description": snippet["description"],
        "published_at": snippet["publishedAt"],
        "category_id": snippet["categoryId"],
        "category_name": category_name(category_names, snippet["categoryId"]),
        "duration": details["duration"],
        "definition": details["definition"],
        "caption": details["caption"],
        "view_count": statistics["viewCount"],
        "like_count": statistics["likeCount"],
        "comment_count": statistics["commentCount"],
    }


def _select_failed_attempts(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(is_failed()).select(
        "ingestion_timestamp",
        "country_code",
        "country_name",
        col("status").alias("failure"),
        "http_status",
        coalesce("error", "status").alias("error"),
    )

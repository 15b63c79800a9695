"""Incremental load by arrival time: process responses landed since the last load, for any date."""

import datetime
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros

from chartlake import schemas
from chartlake.operators.days import get_distinct_dates
from chartlake.operators.joins import broadcast_if_small
from chartlake.plans import ingest
from chartlake.plans.daily import TIE_BREAK_COLUMNS, stage
from chartlake.plans.facts import quarantine_rejected_rows
from chartlake.plans.restatement import backfill_days
from chartlake.plans.silver import documents_for, load_silver
from chartlake.scratch import materialize_as_table, workspace
from chartlake.session import run_concurrently
from chartlake.sources import files
from chartlake.sources.inputs import read_countries, read_table
from chartlake.sources.lake import Lake

_EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)


@dataclass(frozen=True)
class ArrivalReport:
    """Counts for one load. `changed_dates` lists the dates with changed charts in Silver and Gold."""

    documents: int = 0
    quarantined: int = 0
    silver_rows: int = 0
    facts_written: int = 0
    changed_dates: tuple[datetime.date, ...] = ()


def load_new_arrivals(
    input_dir: str, lake: Lake, until: datetime.datetime
) -> ArrivalReport:
    """Load the responses that landed since the last load and before `until` through to Gold.

    The watermark advances to `until` only after all three layers are written, so the next load
    completes a failed one. All responses landing before `until` must already be in `input_dir`.
    """
    until_micros = (until - _EPOCH) // datetime.timedelta(microseconds=1)
    start, end = (
        timestamp_micros(lit(micros))
        for micros in (lake.loaded_until.read(), until_micros - 1)
    )
    responses = read_table(lake.spark, input_dir, "chart_responses")
    new_responses = responses.filter(col("landed_at").between(start, end))
    with workspace(lake.spark):
        report = (
            ArrivalReport()
            if new_responses.isEmpty()
            else _load(new_responses, input_dir, lake)
        )
    lake.loaded_until.raise_to(until_micros)
    return report


def _load(new_responses: DataFrame, input_dir: str, lake: Lake) -> ArrivalReport:
    spark = lake.spark
    with stage("bronze"):
        classified = ingest.classify_responses(
            new_responses, broadcast_if_small(read_countries(spark, input_dir))
        )
        classified = materialize_as_table(classified, **files.COMPRESSED_PARQUET)
        latest = ingest.drop_superseded_responses(
            ingest.get_latest_successful_responses(classified), lake.bronze
        )
        chart_keys = latest.filter(col("video_count") > 0).select(
            *schemas.BRONZE_FOLDER
        )
        chart_keys = materialize_as_table(chart_keys)
        categories = read_table(spark, input_dir, "category_responses")
        documents = ingest.assemble_documents(latest, categories)
        write_job = partial(lake.bronze.replace_charts, documents, clustered=True)
        quarantine_job = partial(
            ingest.quarantine_failures, classified, lake.failed_responses
        )
        counts = run_concurrently(spark, [write_job, quarantine_job])
        lake.publish("bronze_charts")

    dates = sorted(get_distinct_dates(chart_keys, "date"))
    if not dates:
        return ArrivalReport(*counts)
    with stage("silver"):
        bronze = documents_for(lake.silver, lake.bronze.on(dates))
        row_count = load_silver(
            bronze.join(chart_keys, chart_keys.columns, "left_semi"),
            lake.silver,
            TIE_BREAK_COLUMNS,
        )
        lake.publish("silver_videos", dates[0])
    with stage("gold"):
        gold_report = backfill_days(
            lake.silver.since(dates[0]).read(), dates, lake.gold
        )
        if gold_report.missing_key_rows:
            affected_rows = lake.silver.on(dates).read().select(*schemas.SILVER.names)
            quarantine_rejected_rows(affected_rows, lake.rejected_rows)
    return ArrivalReport(*counts, row_count, gold_report.facts_written, tuple(dates))

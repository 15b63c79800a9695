"""Daily pipeline: responses to Bronze to Silver to Gold. Each stage reads the prior stage's output.

Stages can also run individually. Without `since`, a stage processes all of its input, which clears
any backlog. A scheduled run passes the date of its previous run, to skip charts older than anything
that has landed since. Late-arriving rows may predate a channel's history. Such rows are
quarantined, and the report lists the dates to backfill.
"""

import datetime
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chartlake.functions.dates import utc_date
from chartlake.plans.gold import GoldReport, load_gold
from chartlake.plans.ingest import IngestReport, ingest
from chartlake.plans.silver import load_silver_from_files
from chartlake.scratch import materialize_as_table, workspace
from chartlake.sources.charts import Layout
from chartlake.sources.inputs import has_countries_table, read_countries, read_table
from chartlake.sources.lake import Lake

log = logging.getLogger(__name__)

# Break deduplication ties on the ids that determine whether a row becomes a fact.
TIE_BREAK_COLUMNS = ("channel_id", "category_id")


class StageError(RuntimeError):
    """A stage of the daily run failed; downstream stages were not started."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"Stage {stage!r} failed: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class DailyReport:
    """Load counts for each layer."""

    bronze: IngestReport
    silver_rows: int
    gold: GoldReport


def run_daily(
    input_dir: str, lake: Lake, since: datetime.date | None = None
) -> DailyReport:
    """Load the responses in `input_dir` through all layers.

    If the lake has a database, each layer is queryable by table name before the next stage starts.
    Raises `StageError` at the first stage that fails; rerunning completes the load.
    """
    with stage("bronze"):
        since = get_earliest_affected_date(input_dir, lake, since)
        bronze_report = load_responses_to_bronze(input_dir, lake, since)
    with stage("silver"):
        silver_row_count = load_bronze_to_silver(lake, since)
    with stage("gold"):
        gold_report = load_silver_to_gold(lake, since)

    report = DailyReport(bronze_report, silver_row_count, gold_report)
    log.info("Daily run finished: %s", report)
    return report


def get_earliest_affected_date(
    input_dir: str, lake: Lake, since: datetime.date | None
) -> datetime.date | None:
    """Return the earlier of `since` and the oldest chart date of responses landed on or after it."""
    if since is None:
        return None
    responses = read_table(lake.spark, input_dir, "chart_responses")
    new_responses = responses.filter(col("landed_at") >= _utc_midnight(since))
    return min(
        since,
        new_responses.agg(utc_date(F.min("ingestion_timestamp"))).first()[0] or since,
    )


def load_responses_to_bronze(
    input_dir: str, lake: Lake, since: datetime.date | None = None
) -> IngestReport:
    """Ingest the responses in `input_dir` dated on or after `since` into Bronze."""
    responses = read_table(lake.spark, input_dir, "chart_responses")
    if since is not None:
        responses = responses.filter(col("ingestion_timestamp") >= _utc_midnight(since))
    categories = read_table(lake.spark, input_dir, "category_responses")
    countries = read_countries(lake.spark, input_dir)
    report = ingest(
        responses, categories, countries, lake.bronze, lake.failed_responses
    )
    lake.publish("bronze_charts", since)
    return replace(
        report, default_countries=not has_countries_table(lake.spark, input_dir)
    )


def load_bronze_to_silver(lake: Lake, since: datetime.date | None = None) -> int:
    """Load Bronze into Silver and return the number of rows written."""
    row_count = load_silver_from_files(
        lake.bronze, lake.silver, lake.corrupt_files, since, TIE_BREAK_COLUMNS
    )
    lake.publish("silver_videos", since)
    return row_count


def load_silver_to_gold(lake: Lake, since: datetime.date | None = None) -> GoldReport:
    """Load Silver into Gold and quarantine rejected rows."""
    silver_table = lake.silver.since(since)
    silver_table.verify()
    silver = silver_table.read()
    with workspace(lake.spark):
        if silver_table.layout is Layout.BY_CHART:
            # The load scans Silver several times; materialize it to read its many small files once.
            silver = materialize_as_table(silver.hint("rebalance"))
        return load_gold(silver, lake.gold, lake.rejected_rows, count_since=since)


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Wrap any exception raised in the block in a `StageError` for the named stage."""
    log.info("Stage %r started", name)
    try:
        yield
    except Exception as error:
        raise StageError(name, error) from error


def _utc_midnight(date: datetime.date) -> Column:
    return lit(datetime.datetime.combine(date, datetime.time(), datetime.timezone.utc))

"""Silver to Gold: update the dimensions, then overwrite the facts for the loaded dates.

The load keeps no state outside the tables. It never deletes dimension rows, and fact keys are looked
up in the stored dimensions, so an interrupted load can always be completed by rerunning it.
"""

import datetime
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from chartlake import schemas
from chartlake.functions.nulls import all_not_null
from chartlake.operators.ranking import first_per_group
from chartlake.operators.validation import conform_to_schema
from chartlake.plans import facts
from chartlake.plans.dimensions import (
    get_daily_channel_names,
    build_dimension_jobs,
    merge_channels,
)
from chartlake.scratch import materialize, workspace
from chartlake.session import run_concurrently
from chartlake.sources.lake import GoldStore
from chartlake.sources.tables import AppendTable

log = logging.getLogger(__name__)


class NoDatesError(ValueError):
    """Silver has no rows with a non-null `ingestion_date`."""

    def __init__(self):
        super().__init__(
            "Silver has no row with an ingestion_date; there is nothing to load."
        )


@dataclass(frozen=True)
class SilverBatch:
    """Validated Silver rows ready to load, with their sorted dates.

    `outline` is a summary with the earliest run per date, category id and name. It grows only with
    the number of dates, and avoids rescanning the rows for dates, row counts and categories.
    """

    rows: DataFrame
    outline: DataFrame
    dates: list[datetime.date]
    size: int
    missing_key_rows: int

    @classmethod
    def checked(cls, silver: DataFrame) -> "SilverBatch":
        """Validate `silver` and build a batch. Raises `SchemaError` or `NoDatesError` if invalid."""
        rows = conform_to_schema(silver, schemas.SILVER, "Silver")
        summary = rows.groupBy("ingestion_date", "category_id", "category_name").agg(
            F.min("ingestion_timestamp").alias("ingestion_timestamp"),
            count("*").alias("rows"),
            count_if(~all_not_null(*facts.REQUIRED_IDS)).alias("missing"),
        )
        summary = summary.toArrow()
        dates = sorted(summary["ingestion_date"].drop_null().unique().to_pylist())
        if not dates:
            raise NoDatesError()
        totals = [sum(summary[name].to_pylist()) for name in ("rows", "missing")]
        return cls(
            rows, rows.sparkSession.createDataFrame(summary).coalesce(1), dates, *totals
        )


@dataclass(frozen=True)
class GoldReport:
    """Counts for a Gold load. `facts_written` and `dropped_rows` sum to `silver_rows`.

    Dropped rows are missing a key, uncovered or duplicates. Uncovered rows arrived after later dates
    for their channel were loaded; run `backfill_days` on `backfill_dates` to load them as facts.
    """

    silver_rows: int
    facts_written: int
    dropped_rows: int
    missing_key_rows: int
    uncovered_rows: int
    repeated_rows: int
    backfill_dates: list[datetime.date]
    table_rows: dict[str, int]

    @classmethod
    def after(
        cls,
        batch: SilverBatch,
        facts_written: int,
        gold: GoldStore,
        since: datetime.date | None = None,
    ) -> "GoldReport":
        """Build the report after loading `batch`. Stored facts are counted only from `since` on."""
        dropped = batch.size - facts_written
        missing = batch.missing_key_rows

        def count_uncovered_by_date() -> dict[datetime.date, int]:
            if dropped == missing:
                return {}
            rows = facts.uncovered_rows(batch.rows, gold.dim_channel.read())
            return dict(rows.groupBy("ingestion_date").count().collect())

        uncovered_by_date, row_counts = run_concurrently(
            gold.spark, [count_uncovered_by_date, partial(gold.row_counts, since)]
        )
        uncovered = sum(uncovered_by_date.values())
        duplicates = dropped - missing - uncovered
        return cls(
            batch.size,
            facts_written,
            dropped,
            missing,
            uncovered,
            duplicates,
            sorted(uncovered_by_date),
            row_counts,
        )


def load_gold(
    silver: DataFrame,
    gold: GoldStore,
    quarantine: AppendTable | None = None,
    backdate_channels: bool = True,
    count_since: datetime.date | None = None,
) -> GoldReport:
    """Load `silver` into `gold`, which may be empty. Nothing is written if validation fails.

    Facts are deduplicated per day, video and country. Rows dropped for any other reason are written
    to `quarantine`, if given. Channel renames apply only if they are later than the current version;
    load late-arriving dates with `backfill_days`. With `count_since`, older facts are not read, even
    for the report's row counts.
    """
    batch, _ = run_concurrently(
        gold.spark, [partial(SilverBatch.checked, silver), gold.verify]
    )
    load_dimensions(batch, gold, backdate_channels)
    report = GoldReport.after(batch, load_facts(batch, gold), gold, count_since)
    if quarantine is not None and (report.missing_key_rows or report.uncovered_rows):
        dim_channel = gold.dim_channel.read() if report.uncovered_rows else None
        facts.quarantine_rejected_rows(batch.rows, quarantine, dim_channel)
    gold.publish(batch.dates[0])
    log.info("Loaded %d dates into Gold: %s", len(batch.dates), report)
    return report


def load_dimensions(
    batch: SilverBatch, gold: GoldStore, backdate_channels: bool = True
) -> None:
    """Update the five dimensions concurrently.

    With `backdate_channels`, new channels are valid from the batch's first date rather than their
    first observed date.
    """
    initial_valid_from = batch.dates[0] if backdate_channels else None

    def load_channels() -> None:
        daily_names = materialize(get_daily_channel_names(batch.rows))
        merge_job = partial(
            merge_channels, daily_names, gold.dim_channel, initial_valid_from
        )
        write_names_job = partial(
            gold.daily_names.replace_values, daily_names, batch.dates
        )
        run_concurrently(gold.spark, [merge_job, write_names_job])

    with workspace(gold.spark):
        run_concurrently(
            gold.spark,
            [load_channels, *build_dimension_jobs(batch.rows, batch.outline, gold)],
        )


def load_facts(batch: SilverBatch, gold: GoldStore) -> int:
    """Overwrite facts for the batch's dates and return the row count. Other dates are not read."""
    with workspace(gold.spark):
        fact_rows = facts.build_facts(batch.rows, gold.star)
        deduplicated = first_per_group(
            fact_rows, schemas.FACT_KEY, facts.fact_dedup_order()
        )
        return gold.fact.replace_values(deduplicated, batch.dates)

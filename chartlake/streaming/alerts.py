"""Alerts for countries with consecutive fetch failures."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, least, lit, max_by, stack, when

from chartlake import schemas
from chartlake.functions.dates import utc_date
from chartlake.plans.ingest import is_successful, with_response_status
from chartlake.scratch import materialize_as_table
from chartlake.session import run_concurrently
from chartlake.sources.tables import BucketedTable
from chartlake.streaming.batch_log import BatchLog
from chartlake.streaming.runner import StreamJob

_OUTCOME = schemas.record(
    country_code=schemas.TEXT,
    ingestion_timestamp=schemas.TIMESTAMP,
    http_status=schemas.INT,
    succeeded=schemas.BOOLEAN,
)

_ALERT = schemas.record(
    country_code=schemas.TEXT,
    first_failure=schemas.TIMESTAMP,
    last_failure=schemas.TIMESTAMP,
    failures=schemas.BIGINT,
    last_status=schemas.INT,
    recovered_at=schemas.TIMESTAMP,
)


class FailureAlertStream(StreamJob):
    """Maintains one row in `alerts` per streak of at least `min_failures` failed responses.

    A late response can extend, split or retract an alert, so `spells` stores every streak. Each
    batch recomputes its countries' streaks from their earliest run in the batch, or from the start
    of a streak it overlaps. Older outcomes are not read, even for a country that has always failed.
    """

    input_schema = schemas.CHART_RESPONSES

    def __init__(self, spark: SparkSession, location: str, min_failures: int = 2):
        day = utc_date("ingestion_timestamp")
        self.outcomes = BatchLog(
            spark, f"{location}/outcomes", _OUTCOME, "country_code", day
        )
        self.spells = BucketedTable(spark, f"{location}/spells", _ALERT, "country_code")
        self.alerts = BucketedTable(spark, f"{location}/alerts", _ALERT, "country_code")
        self.min_failures = min_failures

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_response_status(stream_df)
            .withColumn("succeeded", is_successful())
            .select(*_OUTCOME.names)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.outcomes.record(batch_df.distinct(), batch_id)
        first_runs_df = new_df.groupBy("country_code").agg(
            F.min("ingestion_timestamp").alias("first_run")
        )
        streak_start = when(
            col("last_failure") >= col("first_run"), col("first_failure")
        )
        cutoffs_df = materialize_as_table(
            first_runs_df.join(self.spells.read(), "country_code", "left")
            .groupBy("country_code")
            .agg(F.min(least("first_run", streak_start)).alias("cut"))
        )
        if (since := cutoffs_df.agg(utc_date(F.min("cut"))).first()[0]) is None:
            return

        run_ts = col("ingestion_timestamp")
        cutoff = col("cut")
        history_df = (
            _streaks_to_outcomes(self.spells.read())
            .join(cutoffs_df, "country_code")
            .filter(run_ts < cutoff)
        )
        logged_df = (
            self.outcomes.about(cutoffs_df, since)
            .join(cutoffs_df, "country_code")
            .filter(run_ts >= cutoff)
        )
        logged_df = logged_df.withColumns({"first_failure": run_ts, "failures": lit(1)})
        outcomes_df = history_df.unionByName(logged_df.drop("batch_id"))
        streaks_df = materialize_as_table(find_failure_streaks(outcomes_df))
        alerts_df = streaks_df.filter(col("failures") >= self.min_failures)
        updates = [(self.spells, streaks_df), (self.alerts, alerts_df)]
        jobs = [
            partial(table.replace_entities, df, cutoffs_df) for table, df in updates
        ]
        run_concurrently(batch_df.sparkSession, jobs)


def find_failure_streaks(outcomes_df: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failures for each country.

    Each failed input row represents `failures` failures, from `first_failure` to its own timestamp.
    """
    country_window = Window.partitionBy("country_code").orderBy("ingestion_timestamp")
    annotated_df = outcomes_df.withColumns(
        {
            "successes_before": count_if("succeeded").over(country_window),
            "next_run": lead("ingestion_timestamp").over(country_window),
        }
    )
    return (
        annotated_df.filter(~col("succeeded"))
        .groupBy("country_code", "successes_before")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("ingestion_timestamp").alias("last_failure"),
            F.sum("failures").alias("failures"),
            max_by("http_status", "ingestion_timestamp").alias("last_status"),
            max_by("next_run", "ingestion_timestamp").alias("recovered_at"),
        )
        .drop("successes_before")
    )


def _streaks_to_outcomes(streaks_df: DataFrame) -> DataFrame:
    """Unpivot each streak into a last-failure row that summarizes it and a recovery row."""
    stacked_outcomes = stack(
        lit(2), "last_failure", lit(False), "recovered_at", lit(True)
    )
    return streaks_df.withColumnRenamed("last_status", "http_status").select(
        "country_code",
        stacked_outcomes.alias("ingestion_timestamp", "succeeded"),
        "http_status",
        "first_failure",
        "failures",
    )

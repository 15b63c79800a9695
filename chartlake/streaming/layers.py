"""Streaming jobs for Bronze, Silver and Gold. All accept arbitrarily late, out-of-order rows."""

from functools import partial

from pyspark.sql import DataFrame

from chartlake import schemas
from chartlake.operators.days import get_min_date
from chartlake.plans import ingest
from chartlake.plans.dimensions import get_daily_channel_names, build_dimension_jobs
from chartlake.plans.facts import build_facts, fact_dedup_order
from chartlake.plans.restatement import absorb_names, restate_facts
from chartlake.plans.silver import observations, survivor_order
from chartlake.scratch import materialize, materialize_as_table
from chartlake.session import run_concurrently
from chartlake.sources.inputs import read_countries, read_table
from chartlake.sources.lake import GoldStore, Lake
from chartlake.streaming.runner import StreamJob


class BronzeStream(StreamJob):
    """Ingests API responses into Bronze. A late response never overwrites a newer run's document.

    Categories and countries are reloaded from `input_dir` for every micro-batch, so a long-running
    stream picks up each new run's category list.
    """

    input_schema = schemas.CHART_RESPONSES

    def __init__(self, input_dir: str, lake: Lake):
        self.input_dir = input_dir
        self.lake = lake

    def process(self, batch: DataFrame, batch_id: int) -> None:
        countries = read_countries(batch.sparkSession, self.input_dir)
        classified = materialize(ingest.classify_responses(batch, countries))
        quarantine_job = partial(
            ingest.quarantine_failures, classified, self.lake.failed_responses
        )
        run_concurrently(
            batch.sparkSession, [partial(self._store_newer, classified), quarantine_job]
        )

    def _store_newer(self, classified: DataFrame) -> None:
        bronze = self.lake.bronze
        newer_responses = ingest.drop_superseded_responses(
            ingest.get_latest_successful_responses(classified), bronze
        )
        categories = read_table(
            classified.sparkSession, self.input_dir, "category_responses"
        )
        bronze.replace_charts(
            ingest.assemble_documents(newer_responses, categories), clustered=True
        )
        self.lake.publish("bronze_charts")


class SilverStream(StreamJob):
    """Loads Bronze documents into Silver. Unlike the batch job, it upserts individual rows, so a
    video that is missing from a rerun is not deleted."""

    input_schema = schemas.bronze_document_schema(raw_item=None)

    def __init__(self, lake: Lake, tie_break: tuple[str, ...] = ()):
        self.lake = lake
        self.tie_break = tie_break

    def transform(self, stream: DataFrame) -> DataFrame:
        return observations(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        dedup_order = survivor_order(self.tie_break)
        self.lake.silver.upsert(materialize(batch), schemas.SILVER_KEY, dedup_order)
        self.lake.publish("silver_videos")


class GoldStream(StreamJob):
    """Loads Silver rows into the star schema. Video, category and country keys are immutable.

    A late row may change a channel's name for a past date, so channel history is restated from the
    micro-batch's earliest date using the names already recorded in Gold, and facts are restated to
    match. Batch loads also record those names, so the stream can continue from a batch-loaded Gold.
    """

    input_schema = schemas.SILVER

    def __init__(self, gold: GoldStore):
        gold.verify()
        self.gold = gold

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Micro-batches get no column pruning, so most steps use a copy without the text columns.
        pruned_batch = materialize_as_table(batch.drop("title", "description"))
        start_date = get_min_date(pruned_batch, "ingestion_date")
        dimension_jobs = build_dimension_jobs(
            pruned_batch, pruned_batch, self.gold, with_texts=batch
        )
        if start_date is None:
            run_concurrently(batch.sparkSession, dimension_jobs)
        else:
            channel_job = partial(
                absorb_names,
                get_daily_channel_names(pruned_batch),
                start_date,
                self.gold,
            )
            run_concurrently(batch.sparkSession, [channel_job, *dimension_jobs])
            restate_facts(self.gold, start_date)
            facts = materialize(build_facts(pruned_batch, self.gold.star))
            self.gold.fact.upsert(facts, schemas.FACT_KEY, fact_dedup_order())
        self.gold.publish(start_date)

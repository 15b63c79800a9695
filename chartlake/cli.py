"""Command-line interface with one subcommand per job.

Each job prints one line of JSON with its row counts, or with the failed stage and its error, and
exits with 0 or 1. A scheduler can use this to retry the job or send an alert.
"""

import argparse
import dataclasses
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import VariantType

from chartlake import schemas
from chartlake.frames import create_small_df
from chartlake.operators.days import is_on_or_after
from chartlake.plans import (
    arrivals,
    bronze,
    daily,
    erasure,
    exports,
    restatement,
    summaries,
)
from chartlake.plans.gold import load_gold
from chartlake.plans.silver import load_silver, widen_silver
from chartlake.registry import all_queries
from chartlake.scratch import workspace
from chartlake.session import build_session, local_settings
from chartlake.sources.charts import AddedColumn, Layout, SilverTable
from chartlake.sources.inputs import read_table
from chartlake.sources.lake import Lake
from chartlake.streaming.alerts import FailureAlertStream
from chartlake.streaming.channels import ChannelHistoryStream
from chartlake.streaming.layers import BronzeStream, GoldStream, SilverStream
from chartlake.streaming.runner import StreamJob
from chartlake.streaming.sessions import TrendingSessionStream
from chartlake.streaming.top_ten import TopTenStream
from chartlake.streaming.windows import CategoryWindowStream

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], dict]

_LIVE_TABLES = {
    "channel-history": ChannelHistoryStream,
    "category-windows": CategoryWindowStream,
    "sessions": TrendingSessionStream,
    "top-ten": TopTenStream,
    "alerts": FailureAlertStream,
}

_DATE = {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}

_OPTIONS = {
    "--lake": {"required": True, "help": "the root of the lake"},
    "--bronze": {"help": "where Bronze lies, if not in the lake's root"},
    "--silver": {"help": "where Silver lies, if not in the lake's root"},
    "--gold": {"help": "where Gold lies, if not in the lake's root"},
    "--layout": {
        "choices": [layout.value for layout in Layout],
        "default": Layout.BY_CHART.value,
        "help": "whether a new Bronze or Silver gets a folder per chart or per day",
    },
    "--input": {"required": True, "help": "the data folder to read"},
    "--output": {"required": True, "help": "the location to write to"},
    "--table": {
        "help": "read this catalog table or Parquet path instead of the lake's layer"
    },
    "--database": {
        "default": "chartlake",
        "help": "the catalog database that names the tables",
    },
    "--since": {
        **_DATE,
        "help": "leave older dates alone, unless a response landed since",
    },
    "--dates": {**_DATE, "nargs": "+", "required": True, "help": "the days to work on"},
    "--until": {
        "type": datetime.datetime.fromisoformat,
        "required": True,
        "help": "load what landed before this time, in UTC unless it names an offset",
    },
    "--channels": {"nargs": "+", "required": True, "help": "the ids of the channels"},
    "--column": {
        "nargs": 3,
        "action": "append",
        "required": True,
        "metavar": ("NAME", "PATH", "TYPE"),
        "help": "a column to add, such as: tags snippet.tags 'array<string>'",
    },
}

_LAKE_OPTIONS = ("--lake", "--bronze", "--silver", "--gold", "--layout", "--database")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in `argv` and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.job == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"chartlake {options.job}",
        local_settings(options.cores) if options.cores else None,
    )
    try:
        with workspace(spark):
            result = {"status": "completed", **options.command(spark, options)}
    except Exception as error:
        log.exception("Job %r failed", options.job)
        stage = error.stage if isinstance(error, daily.StageError) else options.job
        result = {"status": "failed", "stage": stage, "error": str(error)}
    print(json.dumps({"job": options.job, **result}, default=str))
    return 0 if result["status"] == "completed" else 1


def _daily(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Run ingest, silver and gold in order."""
    report = daily.run_daily(options.input, _build_lake(spark, options), options.since)
    gold_report = dataclasses.asdict(report.gold)
    return {
        "bronze": report.bronze.summary(),
        "silver_rows": report.silver_rows,
        "gold": gold_report,
    }


def _arrivals(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Incrementally load all layers with data that landed since the last run, including late data."""
    until = options.until.replace(tzinfo=options.until.tzinfo or datetime.timezone.utc)
    return dataclasses.asdict(
        arrivals.load_new_arrivals(options.input, _build_lake(spark, options), until)
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Ingest landed responses as Bronze documents."""
    lake = _build_lake(spark, options)
    since = daily.get_earliest_affected_date(options.input, lake, options.since)
    return {
        "since": since,
        **daily.load_responses_to_bronze(options.input, lake, since).summary(),
    }


def _silver(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Flatten, cast and deduplicate Bronze into Silver."""
    lake = _build_lake(spark, options)
    if not options.table:
        return {"silver_rows": daily.load_bronze_to_silver(lake, options.since)}
    documents = _table(spark, options.table).filter(
        is_on_or_after("date", options.since)
    )
    row_count = load_silver(documents, lake.silver)
    lake.publish("silver_videos", options.since)
    return {"silver_rows": row_count}


def _widen(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Add columns to Silver and backfill them for all dates from the raw items in Bronze."""
    lake = _build_lake(spark, options)
    row_count = widen_silver(
        lake.bronze, lake.silver, [AddedColumn(*spec) for spec in options.column]
    )
    lake.publish("silver_videos")
    return {"silver_rows": row_count}


def _gold(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Load Silver into the star schema."""
    lake = _build_lake(spark, options)
    if not options.table:
        return dataclasses.asdict(daily.load_silver_to_gold(lake, options.since))
    silver = _table(spark, options.table).filter(
        is_on_or_after("ingestion_date", options.since)
    )
    report = load_gold(silver, lake.gold, lake.rejected_rows, count_since=options.since)
    return dataclasses.asdict(report)


def _summarize(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Refresh the weekly summary per country and channel for the weeks containing the given dates."""
    lake = _build_lake(spark, options)
    entries = summaries.get_gold_entries(lake.gold.star)
    return {
        "weeks": summaries.refresh_summary(lake.weekly_summary, entries, options.dates)
    }


def _erase(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Erase channels and their videos from all layers."""
    id_rows = [(channel_id,) for channel_id in options.channels]
    channels = create_small_df(spark, id_rows, schemas.silver_subschema("channel_id"))
    counts = erasure.erase_channels(_build_lake(spark, options), channels)
    return {
        "rows_removed": dict(counts.groupBy("table_name").sum("rows_removed").collect())
    }


def _backfill(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Backfill Gold with dates that arrived out of order, correcting channel history."""
    lake = _build_lake(spark, options)
    silver = lake.silver.since(min(options.dates)).read()
    return dataclasses.asdict(
        restatement.backfill_days(silver, options.dates, lake.gold)
    )


def _repair(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Repair broken channel histories and update the fact table's foreign keys."""
    gold = _build_lake(spark, options).gold
    restatement.repair_history(gold)
    return {"table_rows": gold.row_counts()}


def _compact_bronze(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Copy the latest document for each country and date to Parquet."""
    documents = _build_lake(spark, options).bronze.read(VariantType())
    return {"documents": bronze.compact(documents, options.output).count()}


def _replay_bronze(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Copy Bronze to Parquet, re-enriched with the latest category list."""
    documents = _build_lake(spark, options).bronze.read(VariantType())
    categories = read_table(spark, options.input, "category_responses")
    return {"documents": bronze.replay(documents, categories, options.output).count()}


def _compact_silver(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Copy Silver into a table with a few large files per day."""
    silver = _build_lake(spark, options).silver
    target = SilverTable(spark, options.output, Layout.BY_DAY)
    target.add_columns(silver.added)
    return {"silver_rows": target.replace_charts(silver.read())}


def _export_wide(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Export the star schema as one wide table for dashboards."""
    return {
        "rows": exports.export_wide_facts(
            _build_lake(spark, options).gold.star, options.output
        ).count()
    }


def _export_charts(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Export each chart as a nested JSON document."""
    silver = _build_lake(spark, options).silver.since(options.since).read()
    return {"documents": exports.export_charts(silver, options.output)}


def _stream(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Stream Parquet files from an inbox directory into a layer or a live table."""
    lake = _build_lake(spark, options)
    stream_dir = f"{lake.root}/streams/{options.target}"
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job = _build_stream_job(lake, stream_dir, options)
    query = job.start(
        spark, options.inbox, f"{stream_dir}/progress", options.batch_bytes, **trigger
    )
    query.awaitTermination()
    return {"target": options.target}


def _query(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Run a built-in query on a data directory or a lake, and show or save its result."""
    result = all_queries()[options.name](spark, options.input)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows)
    return {"query": options.name}


def _build_stream_job(
    lake: Lake, stream_dir: str, options: argparse.Namespace
) -> StreamJob:
    if options.target == "bronze":
        if not options.input:
            raise ValueError(
                "The bronze stream needs --input for its categories and countries."
            )
        return BronzeStream(options.input, lake)
    if options.target == "silver":
        return SilverStream(lake)
    if options.target == "gold":
        return GoldStream(lake.gold)
    return _LIVE_TABLES[options.target](lake.spark, f"{stream_dir}/tables")


def _build_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    layer_paths = {
        "bronze": options.bronze,
        "silver": options.silver,
        "gold": options.gold,
    }
    return Lake(
        spark,
        options.lake,
        Layout(options.layout),
        database=options.database,
        **layer_paths,
    )


def _table(spark: SparkSession, name_or_path: str) -> DataFrame:
    return (
        spark.read.parquet(name_or_path)
        if "/" in name_or_path
        else spark.table(name_or_path)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartlake", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_job(name: str, command: Command, *flags: str) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        job_parser.set_defaults(command=command)
        for flag in flags:
            job_parser.add_argument(flag, **_OPTIONS[flag])
        return job_parser

    add_job("daily", _daily, "--input", *_LAKE_OPTIONS, "--since")
    add_job("arrivals", _arrivals, "--input", *_LAKE_OPTIONS, "--until")
    add_job("ingest", _ingest, "--input", *_LAKE_OPTIONS, "--since")
    add_job("silver", _silver, *_LAKE_OPTIONS, "--table", "--since")
    add_job("gold", _gold, *_LAKE_OPTIONS, "--table", "--since")
    add_job("backfill", _backfill, *_LAKE_OPTIONS, "--dates")
    add_job("repair", _repair, *_LAKE_OPTIONS)
    add_job("widen", _widen, *_LAKE_OPTIONS, "--column")
    add_job("summarize", _summarize, *_LAKE_OPTIONS, "--dates")
    add_job("erase", _erase, *_LAKE_OPTIONS, "--channels")
    add_job("compact-bronze", _compact_bronze, *_LAKE_OPTIONS, "--output")
    add_job("replay-bronze", _replay_bronze, "--input", *_LAKE_OPTIONS, "--output")
    add_job("compact-silver", _compact_silver, *_LAKE_OPTIONS, "--output")
    add_job("export-wide", _export_wide, *_LAKE_OPTIONS, "--output")
    add_job("export-charts", _export_charts, *_LAKE_OPTIONS, "--output", "--since")

    stream_parser = add_job("stream", _stream, *_LAKE_OPTIONS)
    stream_parser.add_argument(
        "target", choices=["bronze", "silver", "gold", *_LIVE_TABLES]
    )
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which input files land"
    )
    stream_parser.add_argument(
        "--input", help="for bronze: the data folder with categories and countries"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every '5 minutes' or the like"
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, help="take a backlog in batches of this size"
    )

    query_parser = add_job("query", _query, "--input")
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see `chartlake list`"
    )
    query_parser.add_argument(
        "--output", help="store the result as Parquet at this new location"
    )
    query_parser.add_argument(
        "--rows", type=int, default=10, help="how many rows to show otherwise"
    )

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser

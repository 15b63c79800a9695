"""End-to-end tests that run jobs through the CLI, as a scheduler would, on synthetic responses."""

import json
from operator import itemgetter
from pathlib import Path

import pytest

from chartlake import cli
from chartlake.registry import all_queries
from chartlake.sources.catalog import generate_database_name
from chartlake.sources.lake import Lake
from tests.support import (
    make_category_response,
    list_data_files,
    january_date,
    item,
    append_to_table,
    make_chart_response,
    rows,
    make_run_timestamp,
)

counts = itemgetter("documents", "quarantined")


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status: int = 0) -> dict:
        exit_code = cli.main([str(arg) for arg in args])
        report = json.loads(capsys.readouterr().out.splitlines()[-1])
        assert exit_code == status, report
        return report

    return run_cli


@pytest.fixture
def landed(spark, tmp_path) -> Path:
    landing_dir = tmp_path / "landed"
    append_to_table(
        spark,
        landing_dir,
        "category_responses",
        make_category_response(make_run_timestamp(1), {"7": "Music"}),
    )
    valid_response = make_chart_response(
        "EG", make_run_timestamp(1), item("v"), item("w", categoryId=None)
    )
    append_to_table(
        spark,
        landing_dir,
        "chart_responses",
        valid_response,
        make_chart_response("QA", make_run_timestamp(1), http_status=403),
    )
    return landing_dir


@pytest.mark.parametrize("layout", ["chart", "day"])
def test_daily_initial_and_incremental_loads(spark, run, landed, tmp_path, layout):
    root = tmp_path / "lake"
    database = generate_database_name()
    daily_args = ["daily", "--input", landed, "--lake", root, "--database", database]
    first_report = run(*daily_args, "--layout", layout)
    assert (*counts(first_report["bronze"]), first_report["silver_rows"]) == (1, 1, 2)
    assert (
        first_report["gold"]["facts_written"],
        first_report["gold"]["dropped_rows"],
    ) == (1, 1)
    files_before = list_data_files(root)

    append_to_table(
        spark,
        landed,
        "chart_responses",
        make_chart_response("EG", make_run_timestamp(2), item("v", channelTitle="New")),
    )
    second_report = run(*daily_args, "--since", january_date(2))
    assert (*counts(second_report["bronze"]), second_report["silver_rows"]) == (1, 0, 1)
    assert {file.parts[1] for file in files_before - list_data_files(root)} == {
        "dim_channel"
    }

    assert spark.table(f"{database}.bronze_charts").count() == 2
    assert spark.table(f"{database}.silver_videos").count() == 3
    facts = spark.table(f"{database}.fact_video_trending")
    joined = facts.join(spark.table(f"{database}.dim_channel"), "channel_key")
    assert rows(joined, "ingestion_date", "channel_name") == [
        (january_date(1), "Name"),
        (january_date(2), "New"),
    ]
    lake = Lake(spark, str(root))
    assert rows(lake.failed_responses.read(), "country_code", "status") == [
        ("QA", "http_error")
    ]
    assert rows(lake.rejected_rows.read(), "video_id", "missing_keys") == [
        ("w", "category_id")
    ]


def test_ingest_reports_failed_countries_and_errors(spark, run, landed, tmp_path):
    ingest_args = ["ingest", "--input", landed, "--lake", tmp_path / "lake"]
    assert run(*ingest_args)["default_countries"]

    append_to_table(
        spark, landed, "countries", ("EG", "Egypt"), ("OM", "Oman"), ("QA", "Qatar")
    )
    error_response = make_chart_response(
        "QA",
        make_run_timestamp(2),
        http_status=403,
        body='{"error": {"message": "no quota"}}',
    )
    append_to_table(
        spark,
        landed,
        "chart_responses",
        error_response,
        make_chart_response("EG", make_run_timestamp(2), item("v")),
    )
    report = run(*ingest_args)
    assert not report["default_countries"]
    assert [
        tuple(failure.values()) for failure in report["latest_run"].pop("failed")
    ] == [
        ("OM", "Oman", "missing", None, "missing"),
        ("QA", "Qatar", "http_error", 403, "no quota"),
    ]
    assert list(report["latest_run"].values())[1:] == [3, 1, 2, 1]


def test_since_option_includes_late_arriving_responses(spark, run, landed, tmp_path):
    daily_args = ["daily", "--input", landed, "--lake", tmp_path / "lake"]
    run(*daily_args)
    late_response = make_chart_response(
        "OM", make_run_timestamp(2), item("v"), landed_at=make_run_timestamp(6)
    )
    append_to_table(
        spark,
        landed,
        "chart_responses",
        late_response,
        make_chart_response("EG", make_run_timestamp(6), item("v")),
    )
    assert run(*daily_args, "--since", january_date(6))["gold"]["facts_written"] == 2


def test_daily_run_stops_at_the_first_failing_stage(run, landed, tmp_path):
    blocking_file = tmp_path / "a file"
    blocking_file.touch()
    path_args = [
        "--input",
        landed,
        "--lake",
        tmp_path / "lake",
        "--silver",
        blocking_file / "silver",
    ]
    report = run("daily", *path_args, "--database", generate_database_name(), status=1)
    assert (report["status"], report["stage"]) == ("failed", "silver")
    assert "a file" in report["error"]
    assert (tmp_path / "lake" / "bronze").exists()
    assert not (tmp_path / "lake" / "gold").exists()


def test_stage_maintenance_and_export_commands(spark, run, landed, tmp_path):
    lake_args = ["--lake", tmp_path / "lake"]
    assert run("ingest", "--input", landed, *lake_args)["documents"] == 1
    assert run("silver", *lake_args)["silver_rows"] == 2
    assert run("gold", *lake_args)["facts_written"] == 1
    assert run("backfill", *lake_args, "--dates", january_date(1))["facts_written"] == 1
    assert run("repair", *lake_args)["table_rows"]["dim_channel"] == 1

    assert (
        run("compact-bronze", *lake_args, "--output", tmp_path / "a")["documents"] == 1
    )
    assert run(
        "replay-bronze", "--input", landed, *lake_args, "--output", tmp_path / "b"
    )["documents"]
    assert run("silver", *lake_args, "--table", tmp_path / "b")["silver_rows"] == 2
    assert (
        run("compact-silver", *lake_args, "--output", tmp_path / "c")["silver_rows"]
        == 2
    )
    assert run("export-wide", *lake_args, "--output", tmp_path / "d")["rows"] == 1
    assert (
        run("export-charts", *lake_args, "--output", tmp_path / "e")["documents"] == 1
    )

    result_dir = tmp_path / "result"
    run(
        "query",
        "top_channels_per_country",
        "--input",
        tmp_path / "lake",
        "--output",
        result_dir,
    )
    assert rows(
        spark.read.parquet(str(result_dir)), "country_code", "channel_name"
    ) == [("EG", "Name")]

    assert run(
        "widen", *lake_args, "--column", "views", "statistics.viewCount", "string"
    )["silver_rows"]
    assert (
        run("arrivals", "--input", landed, *lake_args, "--until", january_date(2))[
            "facts_written"
        ]
        == 1
    )
    assert rows(spark.table("chartlake.silver_videos"), "views") == [("100",)] * 2
    assert run("summarize", *lake_args, "--dates", january_date(1))["weeks"] == [
        "2024-12-30"
    ]
    assert (
        run("erase", *lake_args, "--channels", "c")["rows_removed"]["silver_videos"]
        == 2
    )
    assert spark.table("chartlake.dim_video").isEmpty()


def test_gold_reports_missing_columns_in_catalog_table(spark, run, tmp_path):
    spark.range(1).toDF("rank").createOrReplaceTempView("not_silver")
    report = run("gold", "--lake", tmp_path, "--table", "not_silver", status=1)
    assert "video_id is missing" in report["error"]


def test_stream_resumes_and_reloads_categories(spark, run, landed, tmp_path):
    inbox = landed / "chart_responses.parquet"
    stream_args = [
        "stream",
        "bronze",
        "--inbox",
        inbox,
        "--input",
        landed,
        "--lake",
        tmp_path / "lake",
    ]
    run(*stream_args)
    append_to_table(
        spark,
        landed,
        "category_responses",
        make_category_response(make_run_timestamp(2), {"7": "Songs"}),
    )
    append_to_table(
        spark,
        landed,
        "chart_responses",
        make_chart_response("EG", make_run_timestamp(2), item("v")),
    )
    append_to_table(
        spark,
        landed,
        "chart_responses",
        make_chart_response("EG", make_run_timestamp(1, hour=3), item("stale")),
    )
    run(*stream_args, "--batch-bytes", 1)
    documents = Lake(spark, str(tmp_path / "lake")).bronze.read()
    assert rows(
        documents.select("date", "videos.video_id", "videos.category_name")
    ) == [
        (january_date(1), ["v", "w"], ["Music", "Unknown"]),
        (january_date(2), ["v"], ["Songs"]),
    ]


def test_list_prints_every_query_with_its_docstring(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in all_queries().items()
    }

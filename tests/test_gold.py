"""Tests for Gold validation, incremental loads, idempotency, failure recovery and restatement."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from chartlake import schemas
from chartlake.operators.validation import SchemaError
from chartlake.plans import restatement
from chartlake.plans.dimensions import (
    CHANNELS,
    ChannelHistoryError,
    get_daily_channel_names,
    validate_channel_history,
)
from chartlake.plans.gold import NoDatesError, load_gold
from chartlake.quality.gold import plan_date_loads, audit_integrity
from chartlake.quality.loads import audit_published_tables
from chartlake.scratch import materialize_as_table
from chartlake.sources.catalog import generate_database_name
from chartlake.sources.inputs import read_silver
from chartlake.sources.lake import GoldStore
from tests.support import (
    assert_results_equal,
    list_data_files,
    january_date,
    create_df,
    rows,
    make_run_timestamp,
    make_silver_row,
    create_silver_df,
)


def collect_gold_tables(gold: GoldStore) -> dict[str, list[tuple]]:
    return {name: rows(table.read()) for name, table in gold.tables.items()}


def get_channel_names_by_day(gold: GoldStore) -> list[str]:
    facts = gold.star.facts("channel_name", how="left")
    return [name for _, name in rows(facts, "ingestion_date", "channel_name")]


def make_channel_rename_history(spark, *names: str):
    """Build Silver rows for one video on consecutive days, with one channel name per day."""
    return create_silver_df(
        spark,
        *[
            make_silver_row("v", day, channel_name=name)
            for day, name in enumerate(names, 1)
        ],
    )


def assert_integrity(gold: GoldStore) -> None:
    assert rows(audit_integrity(gold.star).filter("NOT passed")) == []


def test_invalid_silver_is_rejected_before_any_write(spark, lake):
    silver = create_silver_df(spark, make_silver_row("v", 1))
    with pytest.raises(
        SchemaError, match="title is missing; view_count is string, not bigint"
    ):
        load_gold(silver.drop("title").withColumn("view_count", lit("many")), lake.gold)
    null_date_silver = create_silver_df(
        spark, make_silver_row("v", 1, ingestion_date=None)
    )
    with pytest.raises(NoDatesError):
        load_gold(null_date_silver, lake.gold)
    with pytest.raises(NoDatesError):
        plan_date_loads(null_date_silver, lake.gold.fact.read())
    assert not Path(lake.root).exists()


def test_unreadable_dimension_fails_load_before_any_write(spark, lake):
    # Simulate a corrupt Parquet file.
    corrupt_file = Path(lake.gold.dim_video.location, "part-0.parquet")
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("this is not Parquet at all")
    with pytest.raises(Exception, match="part-0.parquet"):
        load_gold(create_silver_df(spark, make_silver_row("v", 1)), lake.gold)
    assert len(list_data_files(lake.root)) == 1


def test_load_reports_row_counts_and_is_idempotent(spark, lake):
    silver = create_silver_df(
        spark,
        make_silver_row("v", 1, title="First"),
        make_silver_row("v", 2, title="Edited", channel_name="Renamed"),
        make_silver_row("v", 2, country_code="XB", category_id=None),
    )
    report = load_gold(silver, lake.gold)
    assert (report.silver_rows, report.facts_written, report.dropped_rows) == (3, 2, 1)
    tables_before = collect_gold_tables(lake.gold)
    assert report.table_rows == {
        name: len(table_rows) for name, table_rows in tables_before.items()
    }
    assert rows(lake.gold.dim_video.read(), "title") == [("First",)]
    assert get_channel_names_by_day(lake.gold) == ["Name", "Renamed"]
    assert_integrity(lake.gold)

    assert load_gold(silver, lake.gold) == report
    assert collect_gold_tables(lake.gold) == tables_before


def test_load_deduplicates_silver_rows(spark, lake):
    rerun_row = make_silver_row(
        "v", 1, rank=9, ingestion_timestamp=make_run_timestamp(1, hour=18)
    )
    report = load_gold(
        create_silver_df(spark, make_silver_row("v", 1), rerun_row, rerun_row),
        lake.gold,
    )
    assert (report.facts_written, report.dropped_rows, report.repeated_rows) == (
        1,
        2,
        2,
    )
    assert rows(lake.gold.fact.read(), "rank") == [(9,)]


def test_late_arriving_rows_are_quarantined_and_recovered_by_backfill(spark, lake):
    load_gold(create_silver_df(spark, make_silver_row("v", 3)), lake.gold)
    silver = create_silver_df(
        spark,
        *[make_silver_row("v", 2), make_silver_row("v", 3), make_silver_row(None, 3)]
        * 2,
    )
    for _ in range(2):
        report = load_gold(silver, lake.gold, lake.rejected_rows)
    assert (report.facts_written, report.repeated_rows) == (1, 1)
    assert (report.missing_key_rows, report.uncovered_rows) == (2, 2)
    quarantined = rows(lake.rejected_rows.read(), "video_id", "reason", "copies")
    assert quarantined == [(None, "missing_key", 2), ("v", "uncovered", 2)]

    assert report.backfill_dates == [january_date(2)]
    restatement.backfill_days(silver, report.backfill_dates, lake.gold)
    assert get_channel_names_by_day(lake.gold) == ["Name", "Name"]


def test_surrogate_key_of_deleted_version_is_not_reused(spark, lake):
    load_gold(make_channel_rename_history(spark, "Name", "Typo"), lake.gold)
    restatement.backfill_days(
        make_channel_rename_history(spark, "Name", "Name"), [january_date(2)], lake.gold
    )
    load_gold(
        create_silver_df(spark, make_silver_row("w", 3, channel_id="other")), lake.gold
    )
    versions = rows(lake.gold.dim_channel.read(), "channel_key", "channel_id")
    assert versions == [(1, "c"), (3, "other")]


def test_catalog_matches_storage_after_load_backfill_and_location_change(
    spark, tmp_path
):
    database = generate_database_name()
    first_store, second_store = (
        GoldStore(spark, str(tmp_path / name), database) for name in "ab"
    )

    def assert_published(gold: GoldStore, *channel_names: str):
        for name, expected_rows in collect_gold_tables(gold).items():
            parquet_df = spark.read.parquet(f"{gold.location}/{name}")
            for table in (spark.table(f"{database}.{name}"), parquet_df):
                assert rows(table, *schemas.TABLES[name].names) == expected_rows
        assert get_channel_names_by_day(gold) == list(channel_names)
        assert set(rows(audit_published_tables(gold), "dangling_facts")) == {
            (0,),
            (None,),
        }

    silver = make_channel_rename_history(spark, "Old", "New", "New")
    load_gold(silver.filter(col("ingestion_date") != january_date(2)), first_store)
    assert_published(first_store, "Old", "New")
    restatement.backfill_days(silver, [january_date(2)], first_store)
    assert_published(first_store, "Old", "New", "New")
    load_gold(
        create_silver_df(spark, make_silver_row("w", 9, channel_name="Elsewhere")),
        second_store,
    )
    assert_published(second_store, "Elsewhere")
    assert get_channel_names_by_day(first_store) == ["Old", "New", "New"]


def test_load_supports_existing_parquet_tables_with_32_bit_keys(spark, lake):
    schema_ddl = schemas.DIM_CHANNEL.toDDL().replace("BIGINT", "INT")
    channels = create_df(
        spark, schema_ddl, [(7, "c", "Name", january_date(-5), None, True)]
    )
    channels.write.parquet(lake.gold.dim_channel.location)
    schema_ddl = schemas.DIM_CATEGORY.toDDL().replace("BIGINT", "INT")
    create_df(spark, schema_ddl, [(3, "9", "Sport")]).write.parquet(
        lake.gold.dim_category.location
    )

    load_gold(make_channel_rename_history(spark, "Name", "Renamed"), lake.gold)
    assert rows(lake.gold.fact.read(), "channel_key", "category_key") == [
        (7, 4),
        (8, 4),
    ]


def test_retry_completes_load_after_fact_write_failure(spark, lake):
    load_gold(make_channel_rename_history(spark, "Name"), lake.gold)
    second_batch = create_silver_df(
        spark, make_silver_row("a", 2, channel_name="Renamed")
    )
    with mock.patch.object(
        lake.gold.fact, "replace_values", side_effect=OSError("disk full")
    ):
        with pytest.raises(OSError):
            load_gold(second_batch, lake.gold)
    assert get_channel_names_by_day(lake.gold) == ["Name"]

    load_gold(second_batch, lake.gold)
    assert rows(lake.gold.dim_video.read(), "video_key", "video_id") == [
        (1, "v"),
        (2, "a"),
    ]
    assert rows(lake.gold.dim_channel.read(), "channel_key") == [(1,), (2,)]
    assert get_channel_names_by_day(lake.gold) == ["Name", "Renamed"]


def test_incremental_scd2_merge_matches_full_load(spark, awkward_dir):
    daily_names = materialize_as_table(
        get_daily_channel_names(read_silver(spark, awkward_dir))
    )
    dim_channel = create_df(spark, schemas.DIM_CHANNEL, [])
    for start_day, end_day in [(-30, -6), (-5, 0), (-1, 2), (3, 30)]:
        batch = daily_names.filter(
            col("valid_from").between(january_date(start_day), january_date(end_day))
        )
        dim_channel = materialize_as_table(CHANNELS.merge(dim_channel, batch))
    columns = schemas.DIM_CHANNEL.names[1:]
    assert_results_equal(
        dim_channel.select(*columns), CHANNELS.versions(daily_names).select(*columns)
    )
    assert rows(dim_channel, "channel_key") == [
        (key + 1,) for key in range(dim_channel.count())
    ]


def test_failed_backfill_preserves_referential_integrity_and_can_be_retried(
    spark, lake
):
    silver = make_channel_rename_history(spark, "Old", "New", "New")
    load_gold(silver.filter(col("ingestion_date") != january_date(2)), lake.gold)
    files_before = list_data_files(lake.gold.fact.location)

    with mock.patch.object(
        restatement, "repoint_facts", side_effect=OSError("disk full")
    ):
        with pytest.raises(OSError):
            restatement.backfill_days(silver, [january_date(2)], lake.gold)
    assert get_channel_names_by_day(lake.gold) == ["Old", "New", "New"]

    restatement.backfill_days(silver, [january_date(2)], lake.gold)
    assert rows(lake.gold.dim_channel.read()) == [
        (1, "c", "Old", january_date(1), january_date(1), False),
        (3, "c", "New", january_date(2), None, True),
    ]
    assert_integrity(lake.gold)
    unchanged_files = files_before & list_data_files(lake.gold.fact.location)
    assert {file.parent.name for file in unchanged_files} == {
        "ingestion_date=2025-01-01"
    }


def test_late_arriving_data_splits_scd2_version(spark, lake):
    silver = make_channel_rename_history(spark, "Name", "Briefly", "Name")
    load_gold(silver.filter(col("ingestion_date") != january_date(2)), lake.gold)
    restatement.backfill_days(silver, [january_date(2)], lake.gold)
    assert get_channel_names_by_day(lake.gold) == ["Name", "Briefly", "Name"]
    assert_integrity(lake.gold)


def test_retired_version_is_retained_while_referenced_by_older_fact(spark, lake):
    retired_versions = [
        (key, "c", "Faulty", january_date(5), january_date(4), False) for key in (1, 2)
    ]
    lake.gold.dim_channel.replace(
        create_df(spark, schemas.DIM_CHANNEL, retired_versions)
    )
    fact = {"channel_key": 2, "ingestion_date": january_date(1)}
    lake.gold.fact.replace_partitions(create_df(spark, schemas.FACT, [fact]))
    restatement.restate_facts(lake.gold, since=january_date(9))
    assert rows(lake.gold.dim_channel.read(), "channel_key") == [(2,)]


def test_repair_repoints_facts_that_reference_dropped_versions(spark, lake):
    load_gold(make_channel_rename_history(spark, "Name", "Name"), lake.gold)
    dimension = lake.gold.dim_channel
    conflicting_version = create_df(
        spark, schemas.DIM_CHANNEL, [(2, "c", "Rival", january_date(1), None, True)]
    )
    dimension.replace(dimension.read().union(conflicting_version))
    with pytest.raises(ChannelHistoryError, match="'c'"):
        validate_channel_history(dimension.read())

    restatement.repair_history(lake.gold)
    assert rows(dimension.read()) == rows(conflicting_version)
    assert get_channel_names_by_day(lake.gold) == ["Rival", "Rival"]

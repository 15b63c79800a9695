"""Tests for table reads, overwrite scope and behavior after a failed write."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from chartlake import schemas
from chartlake.operators.validation import SchemaError
from chartlake.sources import catalog, files
from chartlake.sources.charts import Layout, SilverTable
from chartlake.sources.inputs import read_countries
from chartlake.sources.tables import (
    BUCKETS_SETTING,
    AppendTable,
    BucketedTable,
    PartitionedTable,
    SnapshotTable,
)
from tests.support import (
    list_data_files,
    january_date,
    with_task_failure,
    create_df,
    rows,
    make_silver_row,
    create_silver_df,
)

SCHEMA = schemas.record(name=schemas.TEXT, day=schemas.DATE)


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def named(spark):
    return lambda **days: create_df(
        spark, SCHEMA, [(name, january_date(n)) for name, n in days.items()]
    )


def test_missing_table_is_empty(spark, location):
    table = SnapshotTable(spark, location, SCHEMA)
    table.verify()
    assert table.read().columns == SCHEMA.names
    assert table.read().isEmpty()


def test_corrupt_table_is_not_treated_as_missing(spark, location):
    Path(location).mkdir()
    # Simulate a corrupt Parquet file.
    Path(location, "part-0.parquet").write_text("this is not Parquet at all")
    with pytest.raises(Exception, match="part-0.parquet"):
        AppendTable(spark, location, SCHEMA).verify()


def test_verify_reports_missing_column(spark, location, named):
    named(a=1).drop("name").write.parquet(location)
    with pytest.raises(SchemaError, match="name is missing"):
        AppendTable(spark, location, SCHEMA).verify()


def test_failed_write_leaves_every_table_type_unchanged(spark, location, named):
    append_table = AppendTable(spark, f"{location}/a", SCHEMA)
    snapshot_table = SnapshotTable(spark, f"{location}/b", SCHEMA)
    partitioned_table = PartitionedTable(spark, f"{location}/c", SCHEMA, ["day"])
    bucketed_table = BucketedTable(spark, f"{location}/d", SCHEMA, "name")
    for table, write in [
        (bucketed_table, bucketed_table.replace),
        (append_table, append_table.append),
        (snapshot_table, snapshot_table.replace),
        (partitioned_table, partitioned_table.replace_partitions),
    ]:
        for expected in ([], [("old", january_date(1))]):
            with pytest.raises(Exception, match="is not true"):
                write(with_task_failure(named(new=1)))
            table.verify()
            assert rows(table.read()) == expected
            write(named(old=1))


def test_snapshot_can_be_derived_from_plain_parquet_and_previous_snapshot(
    spark, location, named
):
    named(a=1).write.parquet(location)
    table = SnapshotTable(spark, location, SCHEMA)
    table.replace(table.read().union(named(b=2)))
    table.replace(table.read().filter("name = 'a'").union(named(b=3)))
    assert rows(table.read()) == [("a", january_date(1)), ("b", january_date(3))]


@pytest.mark.parametrize("older_layout", ["", "/snapshot-00000001"])
def test_bucketed_table_migrates_legacy_layout_and_reads_as_plain_parquet(
    spark, location, named, older_layout
):
    named(a=1, gone=1).write.parquet(location + older_layout)
    table = BucketedTable(spark, location, SCHEMA, "name")
    table.replace_entities(named(b=2), named(b=0))
    table.replace(table.read().union(named(c=3)))
    table.remove(lambda df: df.withColumn("is_removed", col("name") == "gone"))
    expected = rows(named(a=1, b=2, c=3))
    assert (
        rows(table.read())
        == rows(spark.read.parquet(location), *SCHEMA.names)
        == expected
    )
    all_files = map(str, Path(location).parent.rglob("part-*"))
    assert ("gone",) not in rows(spark.read.parquet(*all_files), "name")


def test_replacing_an_entity_rewrites_only_its_bucket(spark, location, named):
    table = BucketedTable(spark, location, SCHEMA, "name")
    table.replace(named(**{f"n{i}": 1 for i in range(60)}))
    files_before = list_data_files(location)
    table.replace_entities(named(n7=2), named(n7=0))
    assert (
        len(files_before) == table.BUCKETS
        and len(files_before - list_data_files(location)) == 1
    )
    assert table.read().count() == 60
    table.replace(named(only=1))
    assert rows(table.read(), "name") == [("only",)]


@pytest.fixture
def set_buckets(spark):
    yield lambda count: spark.conf.set(BUCKETS_SETTING, count)
    spark.conf.unset(BUCKETS_SETTING)


@pytest.mark.parametrize("count", [3, BucketedTable.BUCKETS, 20])
def test_existing_table_keeps_original_bucket_count(
    spark, location, named, set_buckets, count
):
    days = {f"n{i}": 1 for i in range(200)}
    set_buckets(count)
    BucketedTable(spark, location, SCHEMA, "name").replace(named(**days))
    set_buckets(7)
    table = BucketedTable(spark, location, SCHEMA, "name")
    updates = {"n7": 2, "n8": 2, "n9": 2}
    table.replace_entities(named(**updates), named(**updates))
    assert table.bucket_count() == len(list_data_files(location)) == count
    assert rows(table.read()) == rows(named(**days | updates))


def test_rejects_zero_bucket_count(spark, location, named, set_buckets):
    set_buckets(0)
    with pytest.raises(ValueError, match="at least 1"):
        BucketedTable(spark, location, SCHEMA, "name").replace(named(a=1))


def test_reading_an_entity_scans_only_its_bucket(spark, location, named):
    table = BucketedTable(spark, location, SCHEMA, "name")
    assert table.read_entities(named(n7=0)).isEmpty()
    table.replace(named(**{f"n{i}": 1 for i in range(60)}))
    result_df = table.read_entities(named(n7=0))
    assert (
        rows(result_df) == [("n7", january_date(1))]
        and len(result_df.inputFiles()) == 1
    )
    assert table.read_entities(named()).isEmpty()


def test_interrupted_removal_blocks_loads_until_rerun(spark, location, named):
    table = AppendTable(spark, location, SCHEMA)
    # Simulate a crash after the retained rows were staged and the table was truncated.
    named(a=1).write.parquet(location.replace("/table", "/_table_rewrite"))
    with pytest.raises(OSError, match="run it again"):
        table.verify()
    table.remove(lambda df: df.withColumn("is_removed", lit(False)))
    table.verify()
    assert rows(table.read()) == [("a", january_date(1))]


@pytest.mark.parametrize("first", [-400, -1, 0, 1, 9, 10, 19, 32, 300, 800])
def test_since_lists_only_partitions_on_or_after_start_date(spark, location, first):
    dates = {
        january_date(day)
        for day in (-370, -31, -1, 0, 1, 2, 9, 10, 20, 31, 32, 273, 290, 366)
    }
    for partition_value in [*dates, files.NULL_PARTITION]:
        Path(location, f"day={partition_value}").mkdir(parents=True)
    view = PartitionedTable(spark, location, SCHEMA, ["day"]).since(january_date(first))
    assert view.dates() == {date for date in dates if date >= january_date(first)}


def test_missing_keys_are_appended_once(spark, location):
    table = AppendTable(spark, location, SCHEMA)
    for _ in range(2):
        table.append_missing(
            create_df(spark, SCHEMA, [(None, None), ("", None)] * 2), ["name", "day"]
        )
    assert rows(table.read()) == [(None, None), ("", None)]


def test_replace_values_overwrites_or_clears_only_listed_partitions(
    spark, location, named
):
    table = PartitionedTable(spark, location, SCHEMA, ["day"])
    table.replace_partitions(named(kept=1, replaced=2, emptied=3))
    files_before = list_data_files(location)
    assert (
        table.replace_values(
            named(new=2), [january_date(2), january_date(3), january_date(4)]
        )
        == 1
    )
    assert rows(table.read()) == [("kept", january_date(1)), ("new", january_date(2))]
    assert {file.parent.name for file in files_before & list_data_files(location)} == {
        "day=2025-01-01"
    }


@pytest.mark.parametrize("layout", Layout)
def test_replace_charts_overwrites_entire_charts_in_either_layout(
    spark, location, layout
):
    null_date = {"ingestion_date": None}
    unusual_code_rows = [
        make_silver_row("v", 1, country_code="001"),
        make_silver_row("v", 1, country_code="", **null_date),
    ]
    retained_rows = [make_silver_row("v", 2), *unusual_code_rows]
    replaced_rows = [
        make_silver_row("old", 1),
        make_silver_row("older", 1),
        make_silver_row("old", 1, **null_date),
    ]
    incoming_rows = [make_silver_row("new", 1), make_silver_row(None, 1, **null_date)]
    SilverTable(spark, location, layout).replace_charts(
        create_silver_df(spark, *retained_rows, *replaced_rows)
    )

    (other_layout,) = set(Layout) - {layout}
    reopened = SilverTable(spark, location, other_layout)
    assert reopened.layout is layout
    assert reopened.replace_charts(create_silver_df(spark, *incoming_rows)) == 2
    assert rows(reopened.read()) == rows(
        create_silver_df(spark, *retained_rows, *incoming_rows)
    )


def test_published_table_reflects_new_partitions_and_snapshots(spark, location, named):
    location = os.path.relpath(location)
    database = catalog.generate_database_name()
    catalog.create_database(spark, database, location)
    partitioned_table = PartitionedTable(spark, f"{location}/it's a", SCHEMA, ["day"])
    snapshot_table = SnapshotTable(spark, f"{location}/b", SCHEMA)
    for batch_df in (named(a=1), named(b=2)):
        partitioned_table.replace_partitions(batch_df)
        snapshot_table.replace(batch_df)
        for name, table in {
            "partitioned": partitioned_table,
            "snapshots": snapshot_table,
        }.items():
            assert rows(spark.table(catalog.publish(table, database, name))) == rows(
                table.read()
            )


def test_publish_repoints_external_table_but_rejects_managed_table(
    spark, location, named
):
    database = catalog.generate_database_name()
    catalog.create_database(spark, database, location)
    first, second = (
        PartitionedTable(spark, f"{location}/{n}", SCHEMA, ["day"]) for n in "12"
    )
    first.replace_partitions(named(a=1))
    second.replace_partitions(named(b=2))
    for table in (first, second, first):
        assert rows(spark.table(catalog.publish(table, database, "shared"))) == rows(
            table.read()
        )

    named(c=3).write.saveAsTable(f"{database}.owner")
    with pytest.raises(ValueError, match="owns its data"):
        catalog.publish(first, database, "owner")


def test_missing_country_list_falls_back_to_defaults(spark, location):
    countries = dict(rows(read_countries(spark, location)))
    assert len(countries) == 16
    assert countries["AE"] == "United Arab Emirates"

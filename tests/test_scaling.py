"""Test the physical plan properties that determine whether jobs scale to a large data lake."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, date_add, lit, when, xxhash64

from chartlake.analytics import charts
from chartlake.operators.intervals import join_point_in_time
from chartlake.operators.joins import join_skewed_totals
from chartlake.plans.dimensions import VIDEOS, get_daily_channel_names
from chartlake.plans.queries import daily_run_end_to_end, silver_to_gold_incremental
from chartlake.quality.bronze import compare_duration_parsing
from chartlake.quality.queries import response_schema_discovery
from chartlake.sources.inputs import read_silver, read_table
from chartlake.streaming.queries import stream_silver_to_gold
from tests.support import (
    list_data_files,
    january_date,
    create_df,
    get_query_plan,
    make_silver_row,
    settings,
    create_silver_df,
)

# Disable auto-broadcast and lower AQE thresholds so a few thousand rows trigger skew join handling.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


def get_scan_detail(df, field_name: str) -> str:
    return " ".join(re.findall(rf"{field_name}: (.*)", get_query_plan(df, "formatted")))


def get_final_plan(df) -> str:
    df.toArrow()
    return get_query_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def sightings(spark):
    """Return a skewed DataFrame of entity IDs below 300, with a third of the rows on one key."""
    entity = when(col("id") % 3 == 0, 0).otherwise(col("id") % 300).alias("entity")
    columns = [
        entity,
        date_add(lit(january_date(1)), (col("id") % 7).cast("int")).alias("day"),
    ]
    return spark.range(0, 60_000, numPartitions=8).select(
        *columns, xxhash64("id").alias("noise")
    )


@pytest.fixture
def versions(spark):
    records = [(entity, entity, january_date(0), None) for entity in range(300)]
    return create_df(
        spark, "key bigint, entity bigint, valid_from date, valid_to date", records
    )


def test_point_in_time_join_broadcasts_small_history_without_shuffle(
    sightings, versions
):
    plan = get_final_plan(
        join_point_in_time(sightings, versions, "entity", "day", "key")
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_point_in_time_join_splits_skewed_partition_for_large_history(
    spark, sightings, versions
):
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_final_plan(
            join_point_in_time(sightings, versions, "entity", "day", "key")
        )


def test_join_with_totals_splits_skewed_partition(spark, sightings):
    totals_df = sightings.groupBy("entity").count()
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_final_plan(
            join_skewed_totals(sightings, totals_df, "entity")
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, ordinary_dir):
    report_df = charts.build_regional_chart(read_silver(spark, ordinary_dir))
    assert "LessThanOrEqual(rank,50)" in get_scan_detail(report_df, "PushedFilters")
    read_schema = get_scan_detail(report_df, "ReadSchema")
    assert read_schema == "struct<video_id:string,rank:int,ingestion_date:date>"


def test_update_reads_only_affected_date_partitions(spark, lake):
    lake.silver.replace_charts(
        create_silver_df(spark, make_silver_row("v", 1), make_silver_row("v", 2))
    )
    existing_df = lake.silver.read_partitions_of(
        create_silver_df(spark, make_silver_row("w", 2))
    )
    assert [
        "ingestion_date=2025-01-02" in file for file in existing_df.inputFiles()
    ] == [True]


def test_large_load_uses_one_file_per_chart_and_one_task_per_country(spark, lake):
    records = [
        make_silver_row(f"v{i}", day, country_code=country)
        for country in ("EG", "JO")
        for day in range(1, 6)
        for i in range(50)
    ]
    repartitioned_df = create_silver_df(spark, *records).repartition(8, "video_id")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        assert lake.silver.replace_charts(repartitioned_df) == len(records)
    output_files = list_data_files(lake.silver.location)
    assert len(output_files) == 10
    assert len({(file.parts[0], file.name.split("-")[1]) for file in output_files}) == 2


def test_existing_videos_are_filtered_out_before_shuffle(spark, ordinary_dir):
    existing_df = read_table(spark, ordinary_dir, "dim_video")
    new_df = VIDEOS.narrow_down(existing_df, read_silver(spark, ordinary_dir))
    assert "hashpartitioning" not in get_final_plan(new_df)
    assert not new_df.isEmpty() and new_df.join(existing_df, "video_id").isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        daily_run_end_to_end,
        silver_to_gold_incremental,
        stream_silver_to_gold,
        response_schema_discovery,
    ],
)
def test_write_plans_avoid_python_udfs_cross_joins_and_single_partition_sorts(
    spark, data_root, monkeypatch, job
):
    plans = []

    def capture_plans(target_class, method_name: str, get_df) -> None:
        original_method = getattr(target_class, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(target_class, method_name, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    for method_name in ("save", "parquet"):
        capture_plans(DataFrameWriter, method_name, lambda writer: writer._df)
    job(spark, str(data_root / "sf0.001"))
    unscalable_pattern = r"Cartesian|NestedLoop|Python|InArrow|InPandas|Sort .*\n.*Exchange SinglePartition"
    assert plans and not [plan for plan in plans if re.search(unscalable_pattern, plan)]

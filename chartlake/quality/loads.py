"""Post-load checks for Gold: row count reconciliation and catalog-to-storage consistency."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit

from chartlake import schemas
from chartlake.operators.days import get_distinct_dates, is_in_dates
from chartlake.sources.lake import GoldStore
from chartlake.star import DIMENSION_KEYS, FACT_TABLE, StarSchema

_ROW_COUNT_COLUMNS = ("batch_rows", "missing_key_rows", "uncovered_rows", "fact_rows")


def reconcile_load_counts(
    batch: DataFrame, star: StarSchema, quarantined: DataFrame
) -> DataFrame:
    """Count the input, quarantined, duplicate and fact rows for each chart in a loaded `batch`.

    `quarantined` holds the rows that were rejected when this batch was loaded.
    """
    facts = star.table(FACT_TABLE)
    facts = facts.filter(
        is_in_dates("ingestion_date", get_distinct_dates(batch, "ingestion_date"))
    )
    facts = star.look_up(
        facts.groupBy("country_key", "ingestion_date").count(), "country_code"
    )
    count_dfs = [
        batch.select(*schemas.CHART_KEY, lit("batch_rows"), lit(1)),
        quarantined.select(
            *schemas.CHART_KEY, concat("reason", lit("_rows")), "copies"
        ),
        facts.select(*schemas.CHART_KEY, lit("fact_rows"), "count"),
    ]
    combined_df = reduce(DataFrame.union, count_dfs).toDF(
        *schemas.CHART_KEY, "account", "rows"
    )
    totals = (
        combined_df.groupBy(*schemas.CHART_KEY)
        .pivot("account", list(_ROW_COUNT_COLUMNS))
        .sum("rows")
    )
    batch_rows, missing_key_rows, uncovered_rows, fact_rows = map(
        col, _ROW_COUNT_COLUMNS
    )
    duplicate_rows = (batch_rows - missing_key_rows - uncovered_rows - fact_rows).alias(
        "repeated_rows"
    )
    count_cols = batch_rows, missing_key_rows, uncovered_rows, duplicate_rows, fact_rows
    charts = totals.fillna(0).filter(batch_rows > 0)
    return charts.select(
        *schemas.CHART_KEY, *count_cols, (uncovered_rows > 0).alias("needs_backfill")
    )


def audit_published_tables(gold: GoldStore) -> DataFrame:
    """Count each table's rows by catalog name and Parquet path, and orphaned facts per dimension."""
    spark = gold.spark
    facts = spark.table(f"{gold.database}.{FACT_TABLE}")

    def audit_table(name: str) -> DataFrame:
        catalog_df = spark.table(f"{gold.database}.{name}")
        orphan_count = lit(None).cast("bigint")
        if join_key := DIMENSION_KEYS.get(name):
            unmatched_df = (
                facts.groupBy(join_key).count().join(catalog_df, join_key, "left_anti")
            )
            orphan_count = coalesce(unmatched_df.agg(F.sum("count")).scalar(), lit(0))
        parquet_df = spark.read.schema(gold.tables[name].schema).parquet(
            f"{gold.location}/{name}"
        )
        return catalog_df.agg(count("*").alias("rows_by_name")).select(
            lit(name).alias("table_name"),
            "rows_by_name",
            parquet_df.agg(count("*")).scalar().alias("rows_by_path"),
            orphan_count.alias("dangling_facts"),
        )

    return reduce(DataFrame.union, map(audit_table, gold.tables))

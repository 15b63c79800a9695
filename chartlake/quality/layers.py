"""Reconcile charts across the lake's layers and identify the next job each one needs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, count, lit, struct, when

from chartlake import schemas
from chartlake.functions.dates import utc_date
from chartlake.functions.nulls import all_not_null
from chartlake.plans.bronze import entry_count
from chartlake.plans.facts import REQUIRED_IDS
from chartlake.plans.ingest import (
    classify_responses,
    document_run_timestamp,
    is_successful,
)
from chartlake.star import StarSchema


def reconcile_layers(
    responses: DataFrame,
    countries: DataFrame,
    bronze: DataFrame,
    silver: DataFrame,
    star: StarSchema,
) -> DataFrame:
    """Return the entry count per layer and the `next_job` for each chart with a non-null date.

    Raw and Bronze counts cover the latest run; Silver counts only rows with all IDs required for a
    fact. A count is null if the chart is missing from that layer. `next_job` is `ingest`, `silver`
    or `gold` for the first layer with entries newer than all downstream layers, or null if none.
    """
    successful_df = classify_responses(responses, countries).filter(is_successful())
    run_col = "ingestion_timestamp"
    counts_by_layer = {
        "raw": successful_df.select(
            "country_code", utc_date(run_col), run_col, "video_count"
        ),
        "bronze": bronze.select(
            "country", "date", document_run_timestamp(), entry_count()
        ),
        "silver": _aggregate_per_chart(silver.filter(all_not_null(*REQUIRED_IDS))),
        "gold": _aggregate_per_chart(star.facts("country_code")),
    }
    tagged_dfs = [
        df.toDF(*schemas.CHART_KEY, "run", "entries").withColumn("layer", lit(layer))
        for layer, df in counts_by_layer.items()
    ]
    latest_per_layer = [
        F.max(when(col("layer") == layer, struct("run", "entries"))).alias(layer)
        for layer in counts_by_layer
    ]
    dated_df = reduce(DataFrame.unionByName, tagged_dfs).filter(
        all_not_null("ingestion_date")
    )
    next_job = (
        when(_is_ahead("raw", "bronze", "silver", "gold"), "ingest")
        .when(_is_ahead("bronze", "silver", "gold"), "silver")
        .when(_is_ahead("silver", "gold"), "gold")
    )
    count_cols = [
        col(layer)["entries"].alias(f"{layer}_entries") for layer in counts_by_layer
    ]
    charts = dated_df.groupBy(*schemas.CHART_KEY).agg(*latest_per_layer)
    return charts.select(*schemas.CHART_KEY, *count_cols, next_job.alias("next_job"))


def _aggregate_per_chart(df: DataFrame) -> DataFrame:
    return df.groupBy(*schemas.CHART_KEY).agg(F.max("ingestion_timestamp"), count("*"))


def _is_ahead(layer: str, *downstream_layers: str) -> Column:
    downstream_run = array_max(array(*[col(name)["run"] for name in downstream_layers]))
    return (col(layer)["entries"] > 0) & (
        downstream_run.isNull() | (col(layer)["run"] > downstream_run)
    )

"""Restate Gold history for late-arriving data, invalid channel histories and stale channel keys.

Each correction has three steps: write the channel dimension with obsolete versions retired
(soft-deleted), rekey the facts that reference them, then delete them. Referential integrity holds
throughout, and a job interrupted between steps can be completed by rerunning it.
"""

import datetime
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, when

from chartlake.operators.days import get_distinct_dates, is_in_dates, is_on_or_after
from chartlake.operators.intervals import is_valid_on, is_reversed_interval
from chartlake.operators.keys import largest_key
from chartlake.operators.ranking import first_per_group
from chartlake.plans import dimensions
from chartlake.plans.dimensions import (
    CHANNELS,
    get_daily_channel_names,
    build_dimension_jobs,
)
from chartlake.plans.facts import rekey_channels
from chartlake.plans.gold import GoldReport, SilverBatch, load_facts
from chartlake.scratch import materialize, materialize_as_table
from chartlake.session import run_concurrently
from chartlake.sources.lake import GoldStore


def backfill_days(
    silver: DataFrame, late_dates: Collection[datetime.date], gold: GoldStore
) -> GoldReport:
    """Backfill `late_dates` when Gold already contains later dates.

    `silver` must contain the late dates and all subsequent dates. A late-arriving name may split,
    shift or merge versions, so the affected channels are restated from the first late date onward.
    """
    batch = SilverBatch.checked(
        silver.filter(is_in_dates("ingestion_date", late_dates))
    )
    gold.verify()
    since = batch.dates[0]
    names = get_daily_channel_names(
        silver.filter(is_on_or_after("ingestion_date", since))
    ).join(batch.rows.select("channel_id").distinct(), "channel_id", "left_semi")
    channel_job = partial(restate_channels, names, since, gold)
    names_job = partial(
        gold.daily_names.replace_values,
        get_daily_channel_names(batch.rows),
        batch.dates,
    )
    run_concurrently(
        gold.spark,
        [
            channel_job,
            names_job,
            *build_dimension_jobs(batch.rows, batch.outline, gold),
        ],
    )
    written = load_facts(batch, gold)
    restate_facts(gold, since)
    gold.publish(since)
    return GoldReport.after(batch, written, gold)


def repair_history(gold: GoldStore) -> None:
    """Repair the channel dimension and rekey facts that reference dropped versions."""
    existing = gold.dim_channel.read()
    repaired = CHANNELS.repair(existing.withColumn("stored_from", col("valid_from")))
    is_dropped = col("action") == "dropped"
    empty_interval = {
        "valid_from": col("stored_from"),
        "valid_to": date_sub("stored_from", 1),
    }
    updates = {
        name: when(is_dropped, day).otherwise(col(name))
        for name, day in empty_interval.items()
    }
    gold.dim_channel.replace(repaired.withColumns(updates))
    restate_facts(gold)
    gold.publish()


def absorb_names(names: DataFrame, since: datetime.date, gold: GoldStore) -> None:
    """Merge daily channel `names`, whose earliest date is `since`, into Gold's existing history.

    An existing version counts as an observation on its start date, but real observations take
    precedence. Even an externally loaded version with no facts is kept unless a name conflicts.
    """
    names = materialize(names)
    _backfill_daily_names(gold, since)
    gold.daily_names.upsert(
        names, dimensions.CHANNEL_DAY_KEY, dimensions.daily_name_order()
    )
    channel_ids = names.select("channel_id").distinct()
    daily_names = (
        gold.daily_names.since(since)
        .read()
        .join(channel_ids, "channel_id", "left_semi")
    )

    versions = gold.dim_channel.read_entities(channel_ids).filter(
        ~is_reversed_interval()
    )
    # A channel's first version may be backdated; ignore its start if it covers a real observation.
    observations = daily_names.select("channel_id", "valid_from").toDF("_of", "_day")
    observed_initial = first_per_group(
        versions, ["channel_id"], ["valid_from", "channel_key"]
    ).join(
        observations,
        (col("channel_id") == col("_of")) & is_valid_on("_day"),
        "left_semi",
    )
    starts = versions.join(
        observed_initial.select("channel_key"), "channel_key", "left_anti"
    )
    starts = starts.select(*dimensions.CHANNEL_DAY_KEY, "channel_name")
    merged = dimensions.deduplicate_daily_names(
        daily_names.unionByName(starts, allowMissingColumns=True)
    )
    restate_channels(merged, since, gold)


def restate_channels(names: DataFrame, since: datetime.date, gold: GoldStore) -> None:
    """Rewrite the SCD2 history of the channels in the daily `names` from `since` onward."""
    dimension = gold.dim_channel
    names = materialize(names.filter(col("valid_from") >= since))
    channel_ids = names.select("channel_id").distinct()
    max_used_key = max(
        largest_key(dimension.read(), "channel_key"), dimension.spent_keys.read()
    )
    restated = CHANNELS.restate(
        dimension.read_entities(channel_ids), names, since, max_used_key
    )
    dimension.replace_entities(restated, channel_ids)


def restate_facts(gold: GoldStore, since: datetime.date | None = None) -> None:
    """Rekey facts after a history change from `since` onward, then delete retired versions.

    A retired version is kept if a fact on any date still references it, e.g. after a faulty load.
    """
    channels = gold.dim_channel.read()
    retired = channels.filter(is_reversed_interval())
    bounds = F.min("valid_from"), F.min("channel_key"), F.max("channel_key")
    min_valid_from, min_key, max_key = retired.agg(*bounds).first()
    repoint_facts(
        gold, min(since, min_valid_from) if since and min_valid_from else since
    )
    if min_key is not None:
        # Keys increase over time, so predicate pushdown skips Parquet files older than these versions.
        used_keys = (
            gold.fact.read().filter(col("channel_key") >= min_key).select("channel_key")
        )
        unused = materialize(
            retired.join(used_keys.distinct(), "channel_key", "left_anti")
        )
        remaining = gold.dim_channel.read_entities(unused).join(
            unused, "channel_key", "left_anti"
        )
        gold.dim_channel.spent_keys.raise_to(max_key)
        gold.dim_channel.replace_entities(remaining, unused)


def repoint_facts(
    gold: GoldStore, since: datetime.date | None = None
) -> list[datetime.date]:
    """Rekey facts to the channel version valid on their date and return the rewritten dates.

    The mapping is computed once per key and date. Only partitions with changed keys are rewritten.
    """
    if not gold.fact.exists():
        return []
    join_keys = ["channel_key", "ingestion_date"]
    facts = gold.fact.since(since).read()
    key_map = materialize_as_table(
        rekey_channels(facts.select(*join_keys).distinct(), gold.dim_channel.read())
        .filter(col("outcome") == "moved")
        .select("old_channel_key", "ingestion_date", "channel_key")
        .toDF(*join_keys, "moved_to")
    )
    dates = sorted(get_distinct_dates(key_map, "ingestion_date"))
    if dates:
        joined = facts.filter(is_in_dates("ingestion_date", dates)).join(
            key_map, join_keys, "left"
        )
        rekeyed = joined.withColumn("channel_key", coalesce("moved_to", "channel_key"))
        gold.fact.replace_partitions(rekeyed)
    return dates


def _backfill_daily_names(gold: GoldStore, since: datetime.date) -> None:
    """Backfill daily names for externally loaded dates from the facts' channel versions."""
    if (
        missing_dates := gold.fact.since(since).dates()
        - gold.daily_names.since(since).dates()
    ):
        facts = gold.star.look_up(
            gold.fact.on(missing_dates).read(), "channel_id", "channel_name"
        )
        gold.daily_names.replace_partitions(get_daily_channel_names(facts))

"""Type-2 slowly changing dimensions: one version per period in which an entity did not change."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from chartlake.functions.text import or_empty
from chartlake.operators.intervals import is_reversed_interval
from chartlake.operators.keys import assign_surrogate_keys
from chartlake.operators.ranking import first_per_group
from chartlake.scratch import materialize


@dataclass(frozen=True)
class Scd2History:
    """Builds and maintains the SCD2 history of an entity's `tracked` attributes.

    The methods take daily snapshots: at most one row per `entity` and date, with the date in
    `valid_from`. Reducing the input to that grain first prevents skew: each window partition
    holds one row per day, regardless of how many source rows the entity had.

    With `null_is_empty`, change detection treats null and the empty string as equal. New surrogate
    keys start after the largest stored key, and after `max_used_key` when it is provided.
    """

    entity: str
    tracked: tuple[str, ...]
    key: str = "version_key"
    null_is_empty: bool = False

    def versions(self, daily: DataFrame) -> DataFrame:
        """Collapse consecutive unchanged snapshots into versions, keeping the first row of each.

        Adds `valid_to`, `is_current` and `observed_days`.
        """
        window = self._by_day()
        flagged = daily.withColumns(
            {
                "_opens": ~self._state().eqNullSafe(lag(self._state()).over(window)),
                "_day_no": row_number().over(window),
                "_days": count("*").over(Window.partitionBy(self.entity)),
            }
        )
        next_day_no = coalesce(lead("_day_no").over(window), col("_days") + 1)
        starts = flagged.filter("_opens").withColumn(
            "observed_days", next_day_no - col("_day_no")
        )
        return self._chained(starts).drop("_opens", "_day_no", "_days")

    def current(self, stored: DataFrame) -> DataFrame:
        """Return each entity's current version, using the highest key if a bad load left several."""
        return first_per_group(
            stored.filter("is_current"), [self.entity], [desc(self.key)]
        )

    def pending_versions(self, stored: DataFrame, daily: DataFrame) -> DataFrame:
        """Return the new versions in `daily` after each entity's current one, without keys.

        `had_current` indicates whether the entity has a current version. Snapshots on or before
        that version's start date are ignored, which makes the merge idempotent.
        """
        seeds = self.current(stored).select(
            *self._state_columns(), lit(True).alias("_is_seed")
        )
        incoming = daily.select(*self._state_columns(), lit(False).alias("_is_seed"))
        seed_date = F.max(when(col("_is_seed"), col("valid_from")))
        timeline = (
            seeds.unionByName(incoming)
            .withColumn("_seed_day", seed_date.over(Window.partitionBy(self.entity)))
            .withColumn("had_current", col("_seed_day").isNotNull())
            .filter("_is_seed OR NOT had_current OR valid_from > _seed_day")
        )
        new_versions = self.versions(timeline).filter(~col("_is_seed"))
        return new_versions.select(*self._version_columns(), "had_current")

    def merge(
        self,
        stored: DataFrame,
        daily: DataFrame,
        initial_date: datetime.date | None = None,
        max_used_key: int = 0,
    ) -> DataFrame:
        """Merge `daily` into `stored`: expire changed versions and insert new ones.

        An entity without a current version starts on `initial_date`, or by default on its first
        snapshot date. Keys go first to entities that had a current version, then by entity and date.
        """
        inserts = self.pending_versions(stored, daily).withColumn(
            "_is_first", row_number().over(self._by_day()) == 1
        )
        if initial_date is not None:
            is_initial = col("_is_first") & ~col("had_current")
            valid_from = when(is_initial, lit(initial_date)).otherwise(
                col("valid_from")
            )
            inserts = inserts.withColumn("valid_from", valid_from)
        order = [desc("had_current"), self.entity, "valid_from"]
        inserts = assign_surrogate_keys(
            materialize(inserts), stored, self.key, order, max_used_key
        )

        end_dates = inserts.filter("_is_first AND had_current").select(
            self.entity, date_sub("valid_from", 1).alias("_last_day")
        )
        should_expire = col("is_current") & col("_last_day").isNotNull()
        updated = stored.join(end_dates, self.entity, "left").withColumns(
            {
                "valid_to": when(should_expire, col("_last_day")).otherwise(
                    col("valid_to")
                ),
                "is_current": col("is_current") & ~should_expire,
            }
        )
        return updated.select(*stored.columns).unionByName(
            inserts.select(*stored.columns)
        )

    def restate(
        self,
        stored: DataFrame,
        daily: DataFrame,
        since: datetime.date,
        max_used_key: int = 0,
    ) -> DataFrame:
        """Rebuild history from `since` for the entities in `daily`, which must hold all their days.

        A version with an unchanged entity and start date keeps its key. Obsolete versions are
        soft-deleted by giving them an empty interval, so that facts still referencing them can be
        traced to their entity and rekeyed. An entity's earliest start date never moves later.
        """
        daily = daily.filter(col("valid_from") >= lit(since)).select(
            *self._state_columns()
        )
        entities = daily.select(self.entity)
        grain = [self.entity, "valid_from"]
        active = first_per_group(
            stored.filter(~is_reversed_interval()), grain, [desc(self.key)]
        )
        prior = active.filter(col("valid_from") < lit(since)).join(
            entities, self.entity, "left_semi"
        )
        initial_dates = active.groupBy(self.entity).agg(
            F.min("valid_from").alias("_opening")
        )
        initial_date = when(row_number().over(self._by_day()) == 1, col("_opening"))
        restated = materialize(
            self.versions(prior.select(*self._state_columns()).unionByName(daily))
            .join(initial_dates, self.entity, "left")
            .withColumn("valid_from", least("valid_from", initial_date))
            .select(*self._version_columns())
            .join(active.select(*grain, self.key), grain, "left")
        )
        is_new = col(self.key).isNull()
        matched = restated.filter(~is_new)
        added = assign_surrogate_keys(
            restated.filter(is_new), stored, self.key, grain, max_used_key
        )

        affected = restated.filter("is_current").select(
            self.entity, lit(True).alias("_retired")
        )
        is_obsolete = col("_retired").isNotNull()
        unmatched = (
            stored.join(matched.select(self.key), self.key, "left_anti")
            .join(affected, self.entity, "left")
            .withColumns(
                {
                    "valid_to": when(is_obsolete, date_sub("valid_from", 1)).otherwise(
                        col("valid_to")
                    ),
                    "is_current": col("is_current") & ~is_obsolete,
                }
            )
        )
        columns = stored.columns
        return unmatched.select(*columns).unionByName(
            matched.unionByName(added).select(*columns)
        )

    def repair(self, stored: DataFrame) -> DataFrame:
        """Remove gaps and overlaps between each entity's versions.

        Surrogate keys define the load order. A version starts no earlier than the day after its
        predecessors end, and is dropped if a later version starts on or before its start date.
        Every stored row is returned, with `action` set to `kept`, `changed` or `dropped`; dropped
        rows have null dates.
        """
        asc_window = Window.partitionBy(self.entity).orderBy(self.key)
        desc_window = Window.partitionBy(self.entity).orderBy(desc(self.key))
        preceding_rows = (Window.unboundedPreceding, -1)
        latest_end = F.max("valid_to").over(asc_window.rowsBetween(*preceding_rows))
        df = stored.withColumn(
            "_start", greatest("valid_from", date_add(latest_end, 1))
        )
        df = df.withColumn(
            "_next", F.min("_start").over(desc_window.rowsBetween(*preceding_rows))
        )

        is_last = col("_next").isNull()
        is_retained = is_last | (col("_start") < col("_next"))
        repaired_cols = {
            "valid_from": when(is_retained, col("_start")),
            "valid_to": when(is_retained, date_sub("_next", 1)),
            "is_current": is_last,
        }
        is_unchanged = struct(*repaired_cols) == struct(
            *[value.alias(name) for name, value in repaired_cols.items()]
        )
        action = (
            when(~is_retained, "dropped")
            .when(is_unchanged, "kept")
            .otherwise("changed")
        )
        return df.withColumns({**repaired_cols, "action": action}).drop(
            "_start", "_next"
        )

    def _chained(self, starts: DataFrame) -> DataFrame:
        next_start = lead("valid_from").over(self._by_day())
        return starts.withColumns(
            {"valid_to": date_sub(next_start, 1), "is_current": next_start.isNull()}
        )

    def _by_day(self) -> WindowSpec:
        return Window.partitionBy(self.entity).orderBy("valid_from")

    def _state(self) -> Column:
        to_comparable = or_empty if self.null_is_empty else col
        return struct(*[to_comparable(name).alias(name) for name in self.tracked])

    def _state_columns(self) -> list[str]:
        return [self.entity, *self.tracked, "valid_from"]

    def _version_columns(self) -> list[str]:
        return [*self._state_columns(), "valid_to", "is_current"]

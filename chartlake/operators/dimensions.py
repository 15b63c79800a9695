"""Insert-only (SCD Type 0) dimensions: members are added once and never updated."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_last,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from chartlake.functions.dates import calendar_columns
from chartlake.operators.keys import assign_surrogate_keys
from chartlake.operators.ranking import first_per_group
from chartlake.scratch import materialize_as_table
from chartlake.sources.files import COMPRESSED_PARQUET

# Number of 8-byte hashes that can safely be broadcast at once.
_BROADCAST_IDS = 2_000_000
# Beyond this limit, the scans cost more than the shuffle they avoid.
_MAX_SCANS = 8


@dataclass(frozen=True)
class InsertOnlyDimension:
    """A dimension whose members keep the attributes they had when first seen.

    `first_by` orders a member's observations, nulls last. Keeping the earliest one ensures that a
    bulk load produces the same attributes as daily incremental loads.
    """

    key: str
    natural_key: str
    first_by: tuple[str, ...]

    def narrow_down(self, existing: DataFrame, observations: DataFrame) -> DataFrame:
        """Prefilter `observations` to each new member's earliest row before shuffling full rows.

        A few other rows may remain. The extra key scan pays off when rows are wide. If the new
        members do not fit in one broadcast, they are matched over several scans. If that would take
        more than `_MAX_SCANS`, `observations` is returned unfiltered.
        """
        row_hash = xxhash64(self.natural_key, *self.first_by)
        earliest_keys = self._earliest(
            observations.select(self.natural_key, *self.first_by)
        )
        new_hashes = earliest_keys.join(existing, self.natural_key, "left_anti").select(
            row_hash.alias("_unseen")
        )
        new_hashes = materialize_as_table(new_hashes)
        num_scans = 1 + new_hashes.count() // _BROADCAST_IDS
        if num_scans > _MAX_SCANS:
            return observations

        def filter_by_bucket(bucket: int) -> DataFrame:
            bucket_hashes = broadcast(
                new_hashes.filter(pmod("_unseen", lit(num_scans)) == bucket)
            )
            matched = observations.join(
                bucket_hashes, row_hash == col("_unseen"), "left_semi"
            )
            return (
                matched
                if num_scans == 1
                else materialize_as_table(matched, **COMPRESSED_PARQUET)
            )

        return reduce(DataFrame.union, map(filter_by_bucket, range(num_scans)))

    def new_members(
        self, existing: DataFrame, observations: DataFrame, max_used_key: int = 0
    ) -> DataFrame:
        """Return members missing from `existing`, with surrogate keys in natural key order."""
        earliest = self._earliest(observations)
        unseen = earliest.join(
            existing.select(self.natural_key), self.natural_key, "left_anti"
        )
        members = unseen.select(
            *[name for name in existing.columns if name != self.key]
        )
        keyed = assign_surrogate_keys(
            members, existing, self.key, [self.natural_key], max_used_key
        )
        return keyed.select(*existing.columns)

    def outdated(
        self, existing: DataFrame, observations: DataFrame, *attributes: str
    ) -> DataFrame:
        """Return stored `attributes` that differ from a member's latest observation, as strings."""
        latest = first_per_group(
            observations,
            [self.natural_key],
            [desc_nulls_last(name) for name in self.first_by],
        )
        stored_values = existing.select(self.natural_key, struct(*attributes)).toDF(
            "member_id", "frozen"
        )
        latest_values = latest.select(self.natural_key, struct(*attributes)).toDF(
            "member_id", "latest"
        )
        comparisons = [
            struct(
                lit(name).alias("attribute"),
                col("frozen")[name].cast("string").alias("stored_value"),
                col("latest")[name].cast("string").alias("latest_value"),
            )
            for name in attributes
        ]
        unpivoted = stored_values.join(latest_values, "member_id").select(
            "member_id", inline(array(*comparisons))
        )
        return unpivoted.filter(~col("stored_value").eqNullSafe(col("latest_value")))

    def _earliest(self, observations: DataFrame) -> DataFrame:
        return first_per_group(
            observations.filter(col(self.natural_key).isNotNull()),
            [self.natural_key],
            [asc_nulls_last(name) for name in self.first_by],
        )


def build_missing_calendar_rows(
    existing: DataFrame, observations: DataFrame, day: str
) -> DataFrame:
    """Build calendar rows for the dates in column `day` that are missing from `existing`."""
    observed_dates = (
        observations.select(col(day).alias("full_date")).dropna().distinct()
    )
    missing_dates = observed_dates.join(
        existing.select("full_date"), "full_date", "left_anti"
    )
    return missing_dates.withColumns(calendar_columns("full_date"))

"""Store tables that are updated incrementally by each batch of a stream or recurring job.

Each batch writes only its own rows, as a new part. Older parts go through tiered compaction:
``MAX_PARTS`` parts of one tier are merged into one part of the next. Both the part count and the
write amplification therefore grow only logarithmically with the number of batches.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from subtrail.operators.counts import sum_by
from subtrail.operators.joins import SizedLookup, prefilter_by_keys
from subtrail.operators.ordering import range_sort
from subtrail.sources.store import Store

MAX_PARTS = 8


@dataclass(frozen=True)
class StagedChange:
    """A batch's uncommitted changes: full part lists in ``tables`` and metadata in ``notes``."""

    tables: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __or__(self, other: Self) -> Self:
        return type(self)(self.tables | other.tables, self.notes | other.notes)


def add_parts(
    store: Store,
    table: str,
    new_parts: list[str],
    fold: Callable[[list[str]], list[str]],
    can_compact: Callable[[str], bool] = lambda part: True,
) -> StagedChange:
    """Add staged parts to a table, first compacting each full tier of older parts with ``fold``.

    Parts written by other jobs have no tier and are not compacted.
    """
    tiers_key = f"tiers_of_{table}"
    parts = store.parts(table)
    stored_tiers = store.notes.get(tiers_key, {})
    tiers = {
        part: stored_tiers[part]
        for part in parts
        if part in stored_tiers and can_compact(part)
    }
    untiered_parts, tier = [part for part in parts if part not in tiers], 0
    while (
        len(tier_parts := [part for part in tiers if tiers[part] == tier]) >= MAX_PARTS
    ):
        tier += 1
        tiers = {part: tiers[part] for part in tiers if part not in tier_parts}
        tiers |= dict.fromkeys(fold(tier_parts), tier)
    tiers |= dict.fromkeys(new_parts, 0)
    return StagedChange({table: [*untiered_parts, *tiers]}, {tiers_key: tiers})


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only store table whose files are sorted by ``key``."""

    name: str
    schema: str
    key: tuple[str, ...]

    def read(self, store: Store) -> DataFrame:
        """Read the table's current rows."""
        return self.combine(self.stored(store))

    def look_up(self, store: Store, lookup: SizedLookup) -> DataFrame:
        """Return the current rows for the lookup keys, possibly with a few false positives.

        All other rows are filtered out before any shuffle.
        """
        df = self.stored(store)
        return self.combine(
            prefilter_by_keys(df, lookup, self.key) if store.parts(self.name) else df
        )

    def stored(self, store: Store, parts: list[str] | None = None) -> DataFrame:
        """Read the raw, unmerged rows of the given parts, or of all parts by default."""
        return store.read_parts(
            store.parts(self.name) if parts is None else parts, self._columns
        )

    def combine(self, stored_df: DataFrame) -> DataFrame:
        """Merge raw stored rows into the table's current rows."""
        return stored_df

    def stage(self, store: Store, df: DataFrame) -> StagedChange:
        """Stage a batch's rows as the last part of the table."""

        def compact(parts: list[str]) -> list[str]:
            return [
                store.stage(
                    range_sort(self.combine(self.stored(store, parts)), self.key)
                )
            ]

        part = store.stage(df.sortWithinPartitions(*self.key))
        return add_parts(store, self.name, [part], compact)

    @property
    def _columns(self) -> str:
        return self.schema


class AggregateTable(AppendOnlyTable):
    """A table that sums the non-key columns of rows with the same key."""

    def combine(self, stored_df: DataFrame) -> DataFrame:
        return sum_by(self.key, stored_df)


class UpsertTable(AppendOnlyTable):
    """A table that upserts by key, keeping the row from the latest batch."""

    def read(self, store: Store) -> DataFrame:
        return super().read(store).drop("revision")

    def combine(self, stored_df: DataFrame) -> DataFrame:
        latest_row = max_by(
            struct(*stored_df.drop(*self.key).columns), "revision"
        ).alias("newest")
        return (
            stored_df.groupBy(*self.key).agg(latest_row).select(*self.key, "newest.*")
        )

    def stage(self, store: Store, df: DataFrame) -> StagedChange:
        revision = lit(store.commit_no + 1).cast("long")
        return super().stage(store, df.withColumn("revision", revision))

    @property
    def _columns(self) -> str:
        return f"{self.schema}, revision bigint"

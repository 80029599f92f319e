"""History store: every version of every subscriber's records, partitioned by load.

Each load is a directory of Parquet files sorted by row key and then newest first, so a key lookup
skips most of the data. If the history has key ranges, no file spans more than one. Loads are
append-only; ``merge_loads`` resolves duplicate cells of the same version at read time.
"""

import re
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    lit,
    regexp_extract,
    struct,
    when,
)

from subtrail.operators.key_ranges import with_range_id
from subtrail.operators.versions import (
    cluster_history_by_load,
    dedupe_versions,
    history_order,
    repartition_history,
)
from subtrail.settings import bounded_sort_settings
from subtrail.sources import files
from subtrail.sources.parquet import read_validated_parquet
from subtrail.sources.store import Store, scanned_folder

CELL_SCHEMA = "row_key string, family string, qualifier string, ts_ms bigint, value string, load_id bigint"
RANGE_SCHEMA = "range_id bigint, start_key string"
REJECTED_SCHEMA = (
    "load_id bigint, batch_id bigint, file_path string, reason string, line string"
)

# Table names in a history store.
CELLS = "cells"
ARCHIVE = "archive"
REJECTED = "rejected"
RANGES = "ranges"

# Commit metadata keys, stored in ``notes``.
LAST_LOAD_ID = "last_load_id"
MERGED_THROUGH = "merged_through"
LOAD_OF_BATCH = "load_of_batch"

_LOAD_FOLDER = r"/load=(-?\d+)"


class History(Store):
    """A store of history cells, archived versions, rejected lines and key ranges.

    The path does not have to exist yet; the first load creates it.
    """

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        *,
        ranges: DataFrame | None = None,
        cells: DataFrame | None = None,
    ) -> Self:
        """Create a history, optionally with key ranges and the cells of earlier loads.

        Cells are copied without deduplication, and are only shuffled if key ranges are given.
        """
        history = cls(spark, root)
        if history.commit_no:
            raise FileExistsError(f"there already is a history at {root}")
        if cells is not None and ranges is not None:
            cells = cluster_history_by_load(cells, "load_id")
        with bounded_sort_settings(spark):
            parts_by_load = {} if cells is None else history.stage_cells(cells, ranges)
        history.commit(
            replace={
                CELLS: list(parts_by_load.values()),
                RANGES: [] if ranges is None else [history.stage(ranges)],
            },
            notes={LAST_LOAD_ID: max(parts_by_load, default=0)},
        )
        return history

    @property
    def last_load_id(self) -> int:
        """The highest load id ever assigned, even if that load was rolled back."""
        return self.notes.get(LAST_LOAD_ID, 0)

    @property
    def merged_through(self) -> int | None:
        """The id of the latest load that was compacted with all earlier loads, if any."""
        return self.notes.get(MERGED_THROUGH)

    @property
    def load_of_batch(self) -> dict[int, int]:
        """A mapping from each committed batch id to its load id."""
        return {
            int(batch): load
            for batch, load in self.notes.get(LOAD_OF_BATCH, {}).items()
        }

    def cells(
        self, *extra_columns: str, parts: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all stored cells, including superseded ones, with their ``batch_id`` if known.

        ``extra_columns`` declares additional stored columns, such as ``"range_id bigint"``.
        """
        schema = ", ".join([CELL_SCHEMA, "batch_id bigint", *extra_columns])
        return self.read_parts(self.parts(CELLS) if parts is None else parts, schema)

    def archive(self) -> DataFrame:
        """Read the versions archived by the retention policy."""
        return self.cells(parts=self.parts(ARCHIVE))

    def rejected(self) -> DataFrame:
        """Read the lines rejected during loading, with their rejection reasons."""
        return self.read(REJECTED, REJECTED_SCHEMA)

    def ranges(self) -> DataFrame | None:
        """Return the key ranges, or ``None`` if the history has none."""
        return self.read(RANGES, RANGE_SCHEMA) if self.parts(RANGES) else None

    def stage_cells(
        self, cells: DataFrame, ranges: DataFrame | None = None
    ) -> dict[int, str]:
        """Stage cells as sorted files without repartitioning, and return the parts by load id.

        Output is partitioned by ``load_id`` unless a ``load`` column overrides it, for example
        when loads are merged. ``ranges`` overrides the stored key ranges.
        """
        return self._parts_by_load(self._stage_filed(cells, ranges))

    def stage_load(self, df: DataFrame) -> dict[str, dict[int, str]]:
        """Stage cells and rejected lines in one write, and return the parts by table and load id.

        Rows with a non-null ``reason`` are treated as rejected lines.
        """
        table_col = when(isnull("reason"), CELLS).otherwise(REJECTED)
        staged = self._stage_filed(df, None, table=table_col)
        return {
            name: self._parts_by_load(f"{staged}/table={name}")
            for name in (CELLS, REJECTED)
        }

    def stage_rejected(self, rejected_df: DataFrame) -> dict[int, str]:
        """Stage rejected lines partitioned by ``load_id``, and return the parts by load id."""
        output_df = rejected_df.withColumn("load", col("load_id")).hint("rebalance")
        return self._parts_by_load(self.stage(output_df, ["load"]))

    def _stage_filed(
        self, cells: DataFrame, ranges: DataFrame | None, **outer_cols: Column
    ) -> str:
        partition_cols = outer_cols | {
            "load": "load" if "load" in cells.columns else "load_id"
        }
        ranges = self.ranges() if ranges is None else ranges
        if ranges is not None:
            cells, partition_cols["range"] = with_range_id(cells, ranges), "range_id"
        # If Catalyst can constant-fold a partition value, the writer replaces the sort below with
        # a sort on the partition columns only. Generator output is never treated as constant.
        partition_values = inline(array(struct(*partition_cols.values()))).alias(
            *partition_cols
        )
        output_df = cells.select(*cells.drop("load").columns, partition_values)
        return self.stage(
            output_df.sortWithinPartitions(*partition_cols, *history_order()),
            list(partition_cols),
        )

    def _parts_by_load(self, staged: str) -> dict[int, str]:
        return dict(sorted((load_of(part), part) for part in self.subparts(staged)))


def load_of(part: str) -> int:
    """Parse the load id from a part's path. For merged loads, this is the latest load's id."""
    return int(re.search(_LOAD_FOLDER, part)[1])


def with_load_partition(scan_df: DataFrame) -> DataFrame:
    """Add each row's source ``folder`` and ``load`` partition to a scan of history parts."""
    load_col = regexp_extract("_metadata.file_path", f"^.*{_LOAD_FOLDER}", 1).cast(
        "long"
    )
    return scan_df.withColumns({"folder": scanned_folder(), "load": load_col})


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all cells from a history store or a plain Parquet table.

    Fails if the table is missing, is unreadable or lacks any column of the cell schema.
    """
    if not files.children(spark, path):
        return History.open(spark, path).cells()
    return read_validated_parquet(spark, path, CELL_SCHEMA)


def append_history(cells: DataFrame, path: str) -> int:
    """Append cells of any family and qualifier to a history as a new load, and return its id."""
    history = History(cells.sparkSession, path)
    load_id = history.last_load_id + 1
    load_df = dedupe_versions(cells.withColumn("load_id", lit(load_id).cast("long")))
    parts = history.stage_cells(repartition_history(load_df))
    history.commit(append={CELLS: list(parts.values())}, notes={LAST_LOAD_ID: load_id})
    return load_id

"""Deduplicate, rank and sort versions of history cells.

A *column* is a row key, family and qualifier. A *version* is a column and a timestamp. Several
stored cells may share a version, but only one is visible to readers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, row_number, struct

from subtrail.functions.times import (
    UTC,
    format_wall_clock,
    hour_number,
    ms_to_wall_clock,
)
from subtrail.operators.ordering import range_sort, with_running_total
from subtrail.operators.records import LOG_FAMILY, LOG_QUALIFIER
from subtrail.settings import get_window_group_limit_threshold

COLUMN_KEY = ("row_key", "family", "qualifier")
VERSION_KEY = (*COLUMN_KEY, "ts_ms")

# Default maximum number of versions returned per column.
MAX_VERSIONS = 100


def is_log_record() -> Column:
    """Return a predicate that matches log record cells, excluding data from other writers."""
    return (col("family") == LOG_FAMILY) & (col("qualifier") == LOG_QUALIFIER)


def filter_log_cells(cells: DataFrame) -> DataFrame:
    """Return the cells that hold log records."""
    return cells.filter(is_log_record())


def get_lineage_columns(cells: DataFrame) -> list[str]:
    """Return the lineage columns (``load_id``, ``batch_id``) present in ``cells``."""
    return [name for name in ("load_id", "batch_id") if name in cells.columns]


def precedence(cells: DataFrame) -> Column:
    """Return an ordering struct whose maximum identifies the visible cell of a version.

    The latest load takes precedence. Ties are broken by latest batch, then by greatest value,
    so the result is deterministic regardless of row order.
    """
    return struct(*get_lineage_columns(cells), "value")


def group_by_version(cells: DataFrame, *extra_cols: str) -> GroupedData:
    """Group cells by version key and ``extra_cols``.

    Aggregating strings requires a sort by the grouping columns, which is faster with the numeric
    ``ts_ms`` first.
    """
    return cells.groupBy("ts_ms", *COLUMN_KEY, *extra_cols)


def dedupe_versions(cells: DataFrame) -> DataFrame:
    """Deduplicate cells by version within each load and batch, keeping the greatest value."""
    lineage_cols = get_lineage_columns(cells)
    deduped = group_by_version(cells, *lineage_cols).agg(F.max("value").alias("value"))
    return deduped.select(*VERSION_KEY, "value", *lineage_cols)


def merge_loads(cells: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each version's visible cell, with ``extra_aggs`` computed over all of its cells."""
    aggs = {"_visible": F.max(precedence(cells))} | extra_aggs
    merged = group_by_version(cells).agg(
        *(column.alias(name) for name, column in aggs.items())
    )
    visible_fields = [
        f"_visible.{name}" for name in ("value", *get_lineage_columns(cells))
    ]
    return merged.select(*VERSION_KEY, *visible_fields, *extra_aggs)


def get_latest_versions(versions: DataFrame, n: int = MAX_VERSIONS) -> DataFrame:
    """Keep each column's ``n`` newest versions and number them from 1 in ``version_no``.

    ``versions`` has one row per version. Spark trims each column to ``n`` rows per task before
    the shuffle, but only for a small ``n``; beyond that, versions are numbered hour by hour.
    """
    if n < 1:
        raise ValueError(f"the number of versions must be at least 1, not {n}")
    if n <= get_window_group_limit_threshold(versions.sparkSession):
        window = Window.partitionBy(*COLUMN_KEY).orderBy(desc("ts_ms"))
        ranked = versions.withColumn("version_no", row_number().over(window))
    else:
        ranked = with_running_total(
            versions,
            "version_no",
            lit(1),
            within=COLUMN_KEY,
            block=-hour_number(col("ts_ms")),
            order=desc("ts_ms"),
        )
    latest_versions = ranked.filter(col("version_no") <= n)
    return latest_versions.withColumn("version_no", col("version_no").cast("int"))


def history_order() -> list[Column]:
    """Return the sort order for history files and listings: column key, then newest first."""
    return [*(asc(name) for name in COLUMN_KEY), desc("ts_ms")]


def cluster_history(
    cells: DataFrame, num_files: int | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort cells in history order, with roughly equal partition sizes.

    The partition key includes the timestamp, so a hot subscriber spans several partitions. The
    ``within`` columns lead the sort key, so loads written together are not interleaved.
    """
    return range_sort(cells, [*within, *history_order()], num_files)


def repartition_history(cells: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Range-partition cells like ``cluster_history``, leaving the sort to the writer."""
    return cells.repartitionByRange(*within, *history_order())


def cluster_history_by_load(cells: DataFrame, load_col: str) -> DataFrame:
    """Cluster cells by ``load_col``, then history order, allowing for duplicate versions."""
    return range_sort(cells, [load_col, *history_order()], split_ties=True)


def with_version_time(cells: DataFrame, tz: str = UTC) -> DataFrame:
    """Add ``version_time``: the version's timestamp in ``tz`` as ``yyyy/MM/dd HH:mm:ss``."""
    wall_clock = ms_to_wall_clock(col("ts_ms"), tz)
    return cells.withColumn("version_time", format_wall_clock(wall_clock, "/"))

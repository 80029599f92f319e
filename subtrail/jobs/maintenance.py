"""Maintenance jobs that reorganise or shrink a stored history.

Each job writes new files and switches to them in one atomic commit, so an interruption leaves
the history unchanged. Replaced directories remain in storage for active readers;
``History.unused_paths`` lists them for the storage owner to clean up.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nvl2, when

from subtrail.operators.records import to_records, with_event_time
from subtrail.operators.versions import (
    MAX_VERSIONS,
    VERSION_KEY,
    is_log_record,
    get_latest_versions,
    merge_loads,
    repartition_history,
)
from subtrail.settings import bounded_sort_settings
from subtrail.sketches.quantiles import estimate_split_keys
from subtrail.sources import files
from subtrail.sources.history import (
    ARCHIVE,
    CELLS,
    LOAD_OF_BATCH,
    MERGED_THROUGH,
    RANGES,
    REJECTED,
    History,
    load_of,
)
from subtrail.sources.scratch import materialize, scratch_scope


def compact(spark: SparkSession, table: str) -> None:
    """Merge all loads into one, dropping superseded and duplicate cells that readers never see.

    Each cell keeps its load ID, and ``dropped`` counts the cells removed for the same version.
    """
    with _rewrite_context(spark, table) as (history, cells):
        visible = merge_loads(cells, dropped=count("*") - 1)
        _commit_merged(history, {CELLS: _stage_merged(history, visible)})


def recluster(spark: SparkSession, table: str, ranges: DataFrame) -> None:
    """Rewrite the visible versions into new key ranges, which also apply to subsequent loads."""
    with _rewrite_context(spark, table) as (history, cells):
        parts = _stage_merged(history, merge_loads(cells), ranges)
        _commit_merged(history, {CELLS: parts, RANGES: [history.stage(ranges)]})


@scratch_scope()
def rebalance(spark: SparkSession, table: str, range_count: int) -> None:
    """Recluster the history into up to ``range_count`` key ranges of roughly equal size.

    A row key never spans ranges, so a heavily skewed key results in fewer ranges.
    """
    cells = History.open(spark, table).cells()
    first = spark.range(1, numPartitions=1).select("id", lit(""))
    start_keys = first.union(estimate_split_keys(cells, range_count)).toDF(
        "range_id", "start_key"
    )
    ranges = start_keys.groupBy("start_key").agg(F.min("range_id").alias("range_id"))
    with bounded_sort_settings(spark, files.get_scanned_bytes(cells)):
        materialized_ranges = materialize(ranges, "key-ranges")
    recluster(spark, table, materialized_ranges)


def refile(spark: SparkSession, table: str, tz: str) -> None:
    """Rewrite each visible log record with the row key and timestamp parsed from its raw line.

    This repairs loads that used the wrong time zone or corrupted keys. Lines without an event
    time are left unchanged. If a rekeyed record collides with another, the later load wins.

    ``tz`` has no default because the wrong time zone would shift every record's timestamp.
    """
    line = when(is_log_record(), col("value"))
    key_exprs = {
        "row_key": nvl2("ts_ms", "tel", "row_key"),
        "ts_ms": coalesce("ts_ms", "stored_ms"),
    }
    with _rewrite_context(spark, table) as (history, cells):
        lines = (
            merge_loads(cells)
            .withColumnRenamed("ts_ms", "stored_ms")
            .withColumn("line", line)
        )
        rekeyed = with_event_time(to_records(lines), tz).withColumns(key_exprs)
        _commit_merged(history, {CELLS: _stage_merged(history, merge_loads(rekeyed))})


@scratch_scope()
def apply_retention(
    spark: SparkSession, table: str, keep_from_ms: int, n: int = MAX_VERSIONS
) -> None:
    """Archive versions that are older than ``keep_from_ms`` or not among a column's latest ``n``.

    The history and archive are updated in one commit, so no version is lost or stored in both.
    """
    with _rewrite_context(spark, table) as (history, cells):
        visible = materialize(merge_loads(cells), "visible-versions")
        recent = visible.filter(col("ts_ms") >= keep_from_ms)
        retained_parts = _stage_merged(
            history, get_latest_versions(recent, n).drop("version_no")
        )
        expired = visible.join(
            history.cells(parts=retained_parts), list(VERSION_KEY), "left_anti"
        )
        archive_parts = history.parts(ARCHIVE) + _stage_merged(history, expired)
        _commit_merged(history, {CELLS: retained_parts, ARCHIVE: archive_parts})


def roll_back(spark: SparkSession, table: str, load_id: int) -> None:
    """Roll back a load, restoring the values it replaced and allowing its batch to be reloaded.

    This is a metadata-only operation. Loads already merged by a rewrite cannot be rolled back.
    """
    history = History.open(spark, table)
    if history.merged_through is not None and load_id <= history.merged_through:
        raise ValueError(
            f"load {load_id} has been merged, and the values it replaced are gone"
        )
    stored_load_ids = map(load_of, history.parts(CELLS) + history.parts(REJECTED))
    if load_id not in {*stored_load_ids, *history.load_of_batch.values()}:
        raise ValueError(f"{table} has no load {load_id}")
    remaining_parts = {
        name: [part for part in history.parts(name) if load_of(part) != load_id]
        for name in (CELLS, REJECTED)
    }
    batch_loads = {
        batch: load for batch, load in history.load_of_batch.items() if load != load_id
    }
    history.commit(replace=remaining_parts, notes={LOAD_OF_BATCH: batch_loads})


@contextmanager
def _rewrite_context(
    spark: SparkSession, table: str
) -> Iterator[tuple[History, DataFrame]]:
    """Yield the history and all its cells, with Spark tasks sized for sorting those cells."""
    history = History.open(spark, table)
    cells = history.cells()
    with bounded_sort_settings(spark, files.get_scanned_bytes(cells)):
        yield history, cells


def _stage_merged(
    history: History, versions: DataFrame, ranges: DataFrame | None = None
) -> list[str]:
    merged = repartition_history(versions).withColumn("load", lit(history.last_load_id))
    return list(history.stage_cells(merged, ranges).values())


def _commit_merged(history: History, parts_by_table: dict[str, list[str]]) -> None:
    history.commit(replace=parts_by_table, notes={MERGED_THROUGH: history.last_load_id})

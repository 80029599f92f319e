"""Delete subscriber records from a history table to fulfill erasure requests."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, isnull, lit

from subtrail.analytics.lookups import ERASE, covered_times, filter_by_request_type
from subtrail.operators.joins import SizedLookup, lookup_join, scan_salt_source
from subtrail.operators.ordering import constant_array
from subtrail.operators.records import to_records
from subtrail.operators.versions import cluster_history_by_load
from subtrail.sources import files
from subtrail.sources.history import (
    ARCHIVE,
    CELLS,
    REJECTED,
    REJECTED_SCHEMA,
    History,
    with_load_partition,
)
from subtrail.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# If an erasure would add more parts than this to a table, the affected loads are fully rewritten.
MAX_SPLIT_PARTS = 1000


@scratch_scope()
def erase(spark: SparkSession, table: str, requests: DataFrame) -> list[str]:
    """Delete cells matching ``erase`` requests from every load and from the archive.

    Superseded cells are also deleted so that older values cannot reappear. Rejected lines have no
    timestamp, so they are only deleted by an unbounded request for their subscriber. Only the
    affected key ranges of each load are rewritten, and all changes are published in one commit.

    Obsolete files written by this run are deleted. Those written by previous runs are returned
    instead, and the erasure is complete once the storage owner has removed them.
    """
    history = History.open(spark, table)
    erase_requests = filter_by_request_type(requests, ERASE)
    all_cells = history.cells().unionByName(history.archive())
    delete_keys = SizedLookup.store(
        covered_times(all_cells, erase_requests), "covered-times"
    )
    unbounded_requests = erase_requests.filter(isnull("from_ms") & isnull("until_ms"))
    history.commit(
        replace={
            CELLS: _purge_time_ranges(history, CELLS, delete_keys),
            ARCHIVE: _purge_time_ranges(history, ARCHIVE, delete_keys),
            REJECTED: _purge_rejected_by_subscriber(history, unbounded_requests),
        }
    )
    remaining_paths = files.remove_owned_paths(spark, history.unused_paths())
    for path in remaining_paths:
        log.warning("%s is no longer used but may hold erased cells; remove it", path)
    return remaining_paths


def _purge_time_ranges(
    history: History, table: str, delete_keys: SizedLookup
) -> list[str]:
    def join_delete_keys(parts: list[str], how: str) -> DataFrame:
        cells = with_load_partition(history.cells(parts=parts))
        return lookup_join(
            cells, delete_keys, ["row_key", "ts_ms"], how, spread=scan_salt_source()
        )

    def stage(cells: DataFrame) -> dict[int, str]:
        # A broadcast join preserves the cell order; a shuffle join requires reclustering.
        ordered = (
            cells
            if delete_keys.fits_broadcast()
            else cluster_history_by_load(cells, "load")
        )
        return history.stage_cells(ordered)

    return _purge_matching_rows(history, table, join_delete_keys, stage)


def _purge_rejected_by_subscriber(history: History, requests: DataFrame) -> list[str]:
    def join_delete_keys(parts: list[str], how: str) -> DataFrame:
        lines = with_load_partition(history.read_parts(parts, REJECTED_SCHEMA))
        keys = requests.select(col("row_key").alias("tel")).distinct()
        joined = lookup_join(
            to_records(lines), keys, ["tel"], how, spread=scan_salt_source("line")
        )
        return joined.select(lines.columns)

    return _purge_matching_rows(
        history, REJECTED, join_delete_keys, history.stage_rejected
    )


def _purge_matching_rows(
    history: History,
    table: str,
    match: Callable[[list[str], str], DataFrame],
    stage: Callable[[DataFrame], dict[int, str]],
) -> list[str]:
    """Rewrite affected directories without the matching rows and return the updated part list."""
    parts = history.parts(table)
    if not parts:
        return []
    folders = materialize(
        match(parts, "left_semi").select("folder").distinct(), "hit-folders"
    )
    affected = {row.folder for row in folders.take(MAX_SPLIT_PARTS + 1)}
    unaffected = (
        history.without(parts, affected) if len(affected) <= MAX_SPLIT_PARTS else None
    )
    if unaffected is None or len(unaffected) > len(parts) + MAX_SPLIT_PARTS:
        affected = _find_parts_containing(folders, parts)
        unaffected = history.without(parts, affected)
    rewritten = (
        stage(match(sorted(affected), "left_anti").drop("folder")) if affected else {}
    )
    return unaffected + list(rewritten.values())


def _find_parts_containing(folders: DataFrame, parts: list[str]) -> set[str]:
    slash = lit("/")
    containing_parts = F.filter(
        constant_array(parts, "string"),
        lambda part: concat("folder", slash).startswith(concat(part, slash)),
    )
    return {
        part
        for (part,) in folders.select(explode(containing_parts)).distinct().collect()
    }

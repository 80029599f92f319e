"""Queries that run a maintenance job on a staged copy of the history and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from subtrail.analytics.history import (
    compute_range_stats,
    compute_rollback_changes,
    diff_visible_versions,
)
from subtrail.functions.times import UTC, instant_ms
from subtrail.jobs import maintenance
from subtrail.jobs.erasure import erase
from subtrail.operators.versions import COLUMN_KEY
from subtrail.plans.common_sql import (
    NUMBERED_VERSIONS_CTE,
    VISIBLE_CELLS_CTE,
    build_records_cte,
    build_visible_cells_cte,
)
from subtrail.sources.dataset import stage_history, read_table
from subtrail.sources.history import CELLS, History, load_of, read_history

KEEP_FROM_MS = instant_ms("2023-12-01")


def history_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact all loads into one and return each cell with its count of dropped duplicates."""
    history_path = stage_history(spark, sf_dir).root
    maintenance.compact(spark, history_path)
    return History.open(spark, history_path).cells("dropped bigint").drop("batch_id")


HISTORY_COMPACTION_SQL = f"""
WITH {VISIBLE_CELLS_CTE},
copies AS (
    SELECT row_key, family, qualifier, ts_ms, count(*) - 1 AS dropped
    FROM history_cells GROUP BY ALL
)
SELECT * FROM visible JOIN copies USING (row_key, family, qualifier, ts_ms)
"""


def history_recluster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recluster the history into sorted files by key range and return per-range statistics."""
    history_path = stage_history(spark, sf_dir).root
    maintenance.recluster(
        spark, history_path, read_table(spark, sf_dir, "history_ranges")
    )
    history = History.open(spark, history_path)
    return compute_range_stats(history.cells("range_id bigint"), history.ranges())


HISTORY_RECLUSTER_SQL = f"""
WITH {VISIBLE_CELLS_CTE},
row_sizes AS (
    SELECT range_id, row_key, count(*) AS versions, sum(strlen(value)) AS bytes
    FROM visible ASOF JOIN history_ranges ON row_key >= start_key GROUP BY ALL
)
SELECT range_id, coalesce(sum(versions), 0)::BIGINT AS cells, count(row_key) AS row_keys,
    coalesce(sum(bytes), 0)::BIGINT AS value_bytes, min(row_key) AS first_key,
    max(row_key) AS last_key, coalesce(max(versions), 0) AS largest_row
FROM history_ranges LEFT JOIN row_sizes USING (range_id) GROUP BY range_id
"""


def history_range_rebalance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebalance the history into up to 16 similarly sized key ranges and return their stats."""
    history_path = stage_history(spark, sf_dir).root
    maintenance.rebalance(spark, history_path, range_count=16)
    history = History.open(spark, history_path)
    ranges = history.ranges()
    return ranges.join(
        compute_range_stats(history.cells("range_id bigint"), ranges), "range_id"
    )


def history_load_rollback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back the second-to-last load and return the changes to visible cell versions."""
    history = stage_history(spark, sf_dir)
    rollback_parts = sorted(history.parts(CELLS), key=load_of)[-2:][:1]
    if rollback_parts:
        maintenance.roll_back(spark, history.root, load_of(rollback_parts[0]))
    return compute_rollback_changes(
        history.cells(parts=rollback_parts), read_history(spark, history.root)
    )


HISTORY_LOAD_ROLLBACK_SQL = f"""
WITH last_two AS (SELECT DISTINCT load_id FROM history_cells ORDER BY load_id DESC LIMIT 2),
remaining AS (SELECT * FROM history_cells WHERE load_id <> (SELECT min(load_id) FROM last_two)),
{VISIBLE_CELLS_CTE}, {build_visible_cells_cte("remaining", "visible_after")}
SELECT row_key, family, qualifier, ts_ms, if(a.value IS NULL, 'removed', 'restored') AS effect,
    b.value AS value_before, a.value AS value_after
FROM visible b LEFT JOIN visible_after a USING (row_key, family, qualifier, ts_ms)
WHERE b.value IS DISTINCT FROM a.value
"""


def history_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive versions past retention or beyond the latest 100; count kept/archived per column."""
    history_path = stage_history(spark, sf_dir).root
    maintenance.apply_retention(spark, history_path, KEEP_FROM_MS)
    history = History.open(spark, history_path)
    retained = history.cells().select(*COLUMN_KEY, col("ts_ms").alias("kept_ms"))
    all_versions = retained.unionByName(
        history.archive().select(*COLUMN_KEY), allowMissingColumns=True
    )
    return all_versions.groupBy(*COLUMN_KEY).agg(
        count("kept_ms").alias("kept"),
        count_if(col("kept_ms").isNull()).alias("archived"),
        F.min("kept_ms").alias("oldest_kept_ms"),
    )


HISTORY_RETENTION_SQL = f"""
WITH {NUMBERED_VERSIONS_CTE},
marked AS (SELECT *, version_no <= 100 AND ts_ms >= {KEEP_FROM_MS} AS is_kept FROM numbered)
SELECT row_key, family, qualifier, count(*) FILTER (is_kept) AS kept,
    count(*) FILTER (NOT is_kept) AS archived, min(ts_ms) FILTER (is_kept) AS oldest_kept_ms
FROM marked GROUP BY row_key, family, qualifier
"""


def history_erasure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply erasure requests to every load and count erased and remaining cells per row key."""
    history_path = stage_history(spark, sf_dir).root
    erase(spark, history_path, read_table(spark, sf_dir, "history_requests"))
    counts_before = (
        read_table(spark, sf_dir, "history_cells").groupBy("row_key").count()
    )
    counts_after = (
        read_history(spark, history_path)
        .groupBy("row_key")
        .agg(count("*").alias("remaining"), F.max("ts_ms").alias("newest_ms"))
    )
    erased_count = (col("count") - col("remaining")).alias("erased")
    joined = counts_before.join(counts_after, "row_key", "left").fillna(
        0, ["remaining"]
    )
    return joined.select("row_key", erased_count, "remaining", "newest_ms")


HISTORY_ERASURE_SQL = """
WITH marked AS (
    SELECT row_key, ts_ms, EXISTS (
        FROM history_requests request
        WHERE request_type = 'erase' AND request.row_key = cell.row_key
            AND coalesce(ts_ms >= from_ms, true) AND coalesce(ts_ms < until_ms, true)
    ) AS is_covered
    FROM history_cells cell
)
SELECT row_key, count(*) FILTER (is_covered) AS erased,
    count(*) FILTER (NOT is_covered) AS remaining, max(ts_ms) FILTER (NOT is_covered) AS newest_ms
FROM marked GROUP BY row_key
"""


def history_refile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correct row keys and timestamps that do not match the stored line, and return the diff."""
    history = stage_history(spark, sf_dir)
    maintenance.refile(spark, history.root, UTC)
    return diff_visible_versions(history.cells(), read_history(spark, history.root))


HISTORY_REFILE_SQL = f"""
WITH {VISIBLE_CELLS_CTE},
stored AS (SELECT DISTINCT value AS line FROM visible), {build_records_cte("stored")},
refiled AS (
    SELECT coalesce(tel, row_key) AS row_key, family, qualifier,
        coalesce(records.ts_ms, visible.ts_ms) AS ts_ms, value, load_id
    FROM visible LEFT JOIN records
        ON line = if(family = 'f' AND qualifier = 'q', value, NULL) AND reason IS NULL
), {build_visible_cells_cte("refiled", "visible_after")}
SELECT row_key, family, qualifier, ts_ms, b.value AS value_before, a.value AS value_after
FROM visible b FULL JOIN visible_after a USING (row_key, family, qualifier, ts_ms)
WHERE b.value IS DISTINCT FROM a.value
"""

"""Read-only queries that look up and audit the history."""

from pyspark.sql import DataFrame, SparkSession

from subtrail.analytics import history, lookups
from subtrail.jobs.exports import export_periods
from subtrail.plans.common_sql import EVENTS_CTE, VISIBLE_CELLS_CTE, build_records_cte
from subtrail.sources.dataset import read_table, table_path
from subtrail.sources.scratch import scratch_path


def history_current_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest version of each history column for every subscriber."""
    return history.get_latest_values(read_table(spark, sf_dir, "history_cells"))


HISTORY_CURRENT_VALUES_SQL = f"""
WITH {VISIBLE_CELLS_CTE}
SELECT row_key, family, qualifier, max(visible.ts_ms) AS ts_ms,
    arg_max(value, visible.ts_ms) AS value, arg_max(load_id, visible.ts_ms) AS load_id,
    count(*) AS versions
FROM visible GROUP BY row_key, family, qualifier
"""


def history_column_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report storage statistics and versions over the 100-version cap per family and qualifier."""
    return history.compute_column_stats(read_table(spark, sf_dir, "history_cells"))


HISTORY_COLUMN_INVENTORY_SQL = """
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts_ms) AS place
    FROM history_cells
)
SELECT family, qualifier, count(*) AS stored_cells, sum(strlen(value))::BIGINT AS stored_bytes,
    count(DISTINCT row_key) AS row_keys, count(DISTINCT (row_key, ts_ms)) AS versions,
    count(DISTINCT row_key) FILTER (place > 100) AS capped_keys,
    count(DISTINCT (row_key, ts_ms)) FILTER (place > 100) AS hidden_versions,
    min(ts_ms) AS oldest_ms, max(ts_ms) AS newest_ms
FROM numbered GROUP BY family, qualifier
"""


def history_load_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report stored, visible and reclaimable data per load to guide compaction."""
    return history.compute_load_stats(read_table(spark, sf_dir, "history_cells"))


HISTORY_LOAD_INVENTORY_SQL = f"""
WITH {VISIBLE_CELLS_CTE},
shown AS (SELECT load_id, count(*) AS cells, sum(strlen(value)) AS bytes FROM visible GROUP BY ALL)
SELECT load_id, count(*) AS stored_cells, coalesce(max(cells), 0) AS visible_cells,
    sum(strlen(value))::BIGINT AS stored_bytes,
    stored_bytes - coalesce(max(bytes), 0)::BIGINT AS reclaimable_bytes,
    min(ts_ms) AS oldest_ms, max(ts_ms) AS newest_ms
FROM history_cells LEFT JOIN shown USING (load_id) GROUP BY load_id
"""


def history_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a change feed of each load's inserts and replacements for downstream replicas."""
    return history.build_change_feed(read_table(spark, sf_dir, "history_cells"))


HISTORY_CHANGE_FEED_SQL = """
WITH loaded AS (
    SELECT load_id, row_key, family, qualifier, ts_ms, max(value) AS new_value,
        lag(max(value)) OVER (PARTITION BY row_key, family, qualifier, ts_ms ORDER BY load_id)
            AS old_value
    FROM history_cells GROUP BY load_id, row_key, family, qualifier, ts_ms
)
SELECT load_id, row_key, family, qualifier, ts_ms,
    if(old_value IS NULL, 'insert', 'replace') AS change, old_value, new_value
FROM loaded WHERE old_value IS DISTINCT FROM new_value
"""


def history_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored records whose row key or version timestamp does not match their raw line."""
    return history.find_integrity_violations(read_table(spark, sf_dir, "history_cells"))


HISTORY_INTEGRITY_AUDIT_SQL = f"""
WITH {VISIBLE_CELLS_CTE},
stored AS (
    SELECT row_key, ts_ms AS stored_ms, value AS line
    FROM visible WHERE family = 'f' AND qualifier = 'q'
), {build_records_cte("stored")}
SELECT row_key, stored_ms AS ts_ms,
    CASE WHEN records.ts_ms IS NULL THEN 'unloadable' WHEN tel <> row_key THEN 'wrong_key'
        WHEN records.ts_ms <> stored_ms THEN 'wrong_time' END AS fault,
    stored_ms - records.ts_ms AS offset_ms
FROM stored LEFT JOIN records USING (row_key, stored_ms) WHERE fault IS NOT NULL
"""


def history_range_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Answer each read request with the subscriber's newest versions within its time span."""
    cells = read_table(spark, sf_dir, "history_cells")
    return lookups.range_lookup(cells, _read_requests(spark, sf_dir))


HISTORY_RANGE_LOOKUP_SQL = f"""
WITH {VISIBLE_CELLS_CTE},
requests AS (SELECT DISTINCT * FROM history_requests WHERE request_type = 'read')
SELECT request_id, family, qualifier,
    row_number() OVER (PARTITION BY request_id, family, qualifier ORDER BY ts_ms DESC)::INT
        AS version_no,
    ts_ms, value
FROM requests JOIN visible USING (row_key)
WHERE coalesce(ts_ms >= from_ms, true) AND coalesce(ts_ms < until_ms, true)
QUALIFY version_no <= coalesce(max_versions, 100)
"""


def history_as_of_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the subscriber's latest record and record count as of each read request's end time."""
    cells = read_table(spark, sf_dir, "history_cells")
    return lookups.as_of_lookup(cells, _read_requests(spark, sf_dir))


HISTORY_AS_OF_LOOKUP_SQL = f"""
WITH {VISIBLE_CELLS_CTE},
requests AS (SELECT DISTINCT * FROM history_requests WHERE request_type = 'read'),
answers AS (
    SELECT request_id, max(visible.ts_ms) AS ts_ms, arg_max(value, visible.ts_ms) AS value,
        count(*) AS versions
    FROM requests JOIN visible USING (row_key)
    WHERE family = 'f' AND qualifier = 'q' AND coalesce(visible.ts_ms < until_ms, true)
    GROUP BY request_id
)
SELECT request_id, ts_ms, value, coalesce(versions, 0) AS versions_before
FROM requests LEFT JOIN answers USING (request_id)
"""


def history_attribute_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export and return attribute validity periods (SCD Type 2) with a record count per period."""
    output_path = scratch_path(spark, "periods")
    lines = read_table(spark, sf_dir, "log_lines")
    export_periods(spark, table_path(sf_dir, "history_cells"), lines, output_path)
    return spark.read.parquet(output_path)


HISTORY_ATTRIBUTE_PERIODS_SQL = f"""
WITH {EVENTS_CTE}, {VISIBLE_CELLS_CTE},
starts AS (
    SELECT * FROM visible WHERE NOT (family = 'f' AND qualifier = 'q')
    QUALIFY value IS DISTINCT FROM
        lag(value) OVER (PARTITION BY row_key, family, qualifier ORDER BY ts_ms)
), periods AS (
    SELECT row_key, family, qualifier, ts_ms AS from_ms,
        lead(ts_ms) OVER (PARTITION BY row_key, family, qualifier ORDER BY ts_ms) AS until_ms, value
    FROM starts
), times AS (
    SELECT subscriber, ts_ms FROM events
    UNION SELECT row_key, ts_ms FROM history_cells WHERE family = 'f' AND qualifier = 'q'
)
SELECT periods.*, count(ts_ms) AS records
FROM periods LEFT JOIN times
    ON subscriber = row_key AND ts_ms >= from_ms AND coalesce(ts_ms < until_ms, true)
GROUP BY ALL
"""


def _read_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lookups.filter_by_request_type(
        read_table(spark, sf_dir, "history_requests"), lookups.READ
    )

"""Queries that load the log into a history table and export it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from subtrail.analytics.history import preview_load
from subtrail.jobs.dumps import dump_history, import_dump
from subtrail.jobs.exports import (
    export_history,
    export_timelines,
    read_listing,
    read_timelines,
)
from subtrail.jobs.loads import load_batches, load_history, publish_load, stage_batches
from subtrail.operators.records import to_cells, to_events
from subtrail.operators.versions import VERSION_KEY, merge_loads
from subtrail.plans.common_sql import (
    EVENTS_CTE,
    NUMBERED_VERSIONS_CTE,
    VISIBLE_CELLS_CTE,
)
from subtrail.sources.dataset import (
    stage_history,
    stage_log_text,
    stage_log_files,
    read_table,
    table_path,
)
from subtrail.sources.history import History, read_history
from subtrail.sources.scratch import scratch_path, scratch_scope

RAW_FILES_ZONE = "Asia/Shanghai"


def history_bulk_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bulk load the log text into an empty history table with key ranges and return its cells."""
    history_path = scratch_path(spark, "history")
    History.create(
        spark, history_path, ranges=read_table(spark, sf_dir, "history_ranges")
    )
    with scratch_scope():
        load_history(spark, [stage_log_text(spark, sf_dir)], history_path)
    return (
        History.open(spark, history_path)
        .cells("range_id bigint")
        .select(*VERSION_KEY, "value", "range_id")
    )


HISTORY_BULK_LOAD_SQL = f"""
WITH {EVENTS_CTE},
cells AS (SELECT subscriber AS row_key, ts_ms, max(line) AS value FROM events GROUP BY ALL)
SELECT row_key, 'f' AS family, 'q' AS qualifier, ts_ms, value, range_id
FROM cells ASOF JOIN history_ranges ON row_key >= start_key
"""


def history_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each batch into the existing history table and return the visible cells."""
    history_path = stage_history(spark, sf_dir).root
    load_batches(read_table(spark, sf_dir, "log_lines"), history_path)
    return merge_loads(read_history(spark, history_path)).select(
        *VERSION_KEY, "value", "batch_id"
    )


HISTORY_INCREMENTAL_LOAD_SQL = f"""
WITH {EVENTS_CTE}, {VISIBLE_CELLS_CTE},
cells AS (
    SELECT row_key, family, qualifier, ts_ms, value, NULL AS batch_id FROM visible
    UNION ALL SELECT subscriber, 'f', 'q', ts_ms, line, batch_id FROM events
)
SELECT * FROM cells
QUALIFY row_number() OVER (
    PARTITION BY row_key, family, qualifier, ts_ms ORDER BY batch_id DESC NULLS LAST, value DESC
) = 1
"""


def history_load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a restart: stop before publishing the last load, then reprocess the full input.

    Return each subscriber's version counts before and after the restart, and final cell count.
    """
    lines = read_table(spark, sf_dir, "log_lines")
    history = History.create(spark, scratch_path(spark, "history"))
    for load in list(stage_batches(history, lines))[:-1]:
        publish_load(history, load)
    cells_before = read_history(spark, history.root)

    load_batches(lines, history.root)
    cells_after = read_history(spark, history.root)

    version_count = count_distinct("ts_ms")
    counts_before = cells_before.groupBy("row_key").agg(
        version_count.alias("versions_at_stop")
    )
    counts_after = cells_after.groupBy("row_key").agg(
        version_count.alias("versions"), count("*").alias("stored_cells")
    )
    return counts_before.join(counts_after, "row_key", "right").fillna(0)


HISTORY_LOAD_RESTART_SQL = f"""
WITH {EVENTS_CTE}
SELECT subscriber AS row_key,
    count(DISTINCT ts_ms) FILTER (batch_id < (SELECT max(batch_id) FROM log_lines))
        AS versions_at_stop,
    count(DISTINCT ts_ms) AS versions, count(DISTINCT (batch_id, ts_ms)) AS stored_cells
FROM events GROUP BY subscriber
"""


def history_load_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the versions a load would insert, overwrite or push past the cap, per subscriber."""
    incoming_cells = to_cells(
        to_events(read_table(spark, sf_dir, "log_lines").select("line"))
    )
    return preview_load(read_table(spark, sf_dir, "history_cells"), incoming_cells)


HISTORY_LOAD_PREVIEW_SQL = f"""
WITH {EVENTS_CTE}, {NUMBERED_VERSIONS_CTE},
stored AS (SELECT * FROM numbered WHERE family = 'f' AND qualifier = 'q'),
incoming AS (SELECT subscriber AS row_key, ts_ms, max(line) AS line FROM events GROUP BY ALL),
compared AS (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY ts_ms DESC) AS new_version_no
    FROM stored FULL JOIN incoming USING (row_key, ts_ms)
)
SELECT row_key, count(*) FILTER (value IS NULL) AS added,
    count(*) FILTER (value <> line) AS replaced, count(*) FILTER (value = line) AS unchanged,
    count(*) FILTER (line IS NULL) AS untouched,
    count(*) FILTER (version_no <= 100 AND new_version_no > 100) AS pushed_out
FROM compared GROUP BY row_key
"""


def history_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the latest 100 versions of every column, with formatted timestamps."""
    output_path = scratch_path(spark, "listing")
    export_history(spark, table_path(sf_dir, "history_cells"), output_path)
    return read_listing(spark, output_path).drop("ts_ms")


HISTORY_EXPORT_SQL = f"""
WITH {NUMBERED_VERSIONS_CTE}
SELECT row_key, family, qualifier, version_no,
    strftime(epoch_ms(ts_ms), '%Y/%m/%d %H:%M:%S') AS version_time, value
FROM numbered WHERE version_no <= 100
"""


def history_timelines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export one JSON document per subscriber with their latest 100 records, and read it back."""
    output_path = scratch_path(spark, "timelines")
    export_timelines(spark, table_path(sf_dir, "history_cells"), output_path)
    return read_timelines(spark, output_path)


HISTORY_TIMELINES_SQL = f"""
WITH {NUMBERED_VERSIONS_CTE}
SELECT row_key, count(*) AS versions, count(*) > 100 AS truncated,
    list(struct_pack(ts_ms, value) ORDER BY version_no) FILTER (version_no <= 100) AS timeline
FROM numbered WHERE family = 'f' AND qualifier = 'q' GROUP BY row_key
"""


def raw_files_to_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load raw files with local timestamps into a new history and export its latest records."""
    output_path = scratch_path(spark, "listing")
    with scratch_scope():
        history_path = scratch_path(spark, "history")
        load_history(
            spark, [stage_log_files(spark, sf_dir)], history_path, RAW_FILES_ZONE
        )
        export_history(spark, history_path, output_path, tz=RAW_FILES_ZONE)
    return read_listing(spark, output_path).select(
        "row_key", "ts_ms", "version_time", "value"
    )


def history_dump_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the history as a text dump and import it into a new history table."""
    history_path = scratch_path(spark, "history")
    with scratch_scope():
        dump_path = scratch_path(spark, "dump")
        dump_history(spark, table_path(sf_dir, "history_cells"), dump_path)
        import_dump(spark, [dump_path], history_path)
    return (
        History.open(spark, history_path)
        .cells("printed bigint")
        .select(*VERSION_KEY, "value", "printed")
    )


HISTORY_DUMP_IMPORT_SQL = rf"""
WITH {VISIBLE_CELLS_CTE}
SELECT row_key, family, qualifier, visible.ts_ms - (visible.ts_ms % 1000 + 1000) % 1000 AS ts_ms,
    arg_max(value, visible.ts_ms) AS value, count(*) AS printed
FROM visible
WHERE NOT regexp_matches(row_key || family || qualifier || visible.value, '[\r\n]')
    AND NOT contains(family || qualifier, ' ')
    AND visible.ts_ms BETWEEN epoch_ms(TIMESTAMP '0001-01-01')
        AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
GROUP BY ALL
"""

"""Read-only views and audits of stored history cells."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from subtrail.functions.times import UTC
from subtrail.operators.records import to_records, with_event_time
from subtrail.operators.versions import (
    COLUMN_KEY,
    MAX_VERSIONS,
    VERSION_KEY,
    group_by_version,
    get_latest_versions,
    filter_log_cells,
    merge_loads,
    precedence,
)
from subtrail.sources.scratch import materialize


def get_latest_values(cells: DataFrame) -> DataFrame:
    """Return each column's latest visible version and its version count.

    The two are aggregated separately so that each task shuffles only one value per column.
    """
    latest_cell = F.max(struct("ts_ms", precedence(cells).alias("cell")))
    latest = cells.groupBy(*COLUMN_KEY).agg(latest_cell.alias("newest"))
    version_counts = cells.groupBy(*COLUMN_KEY).agg(
        count_distinct("ts_ms").alias("versions")
    )
    return latest.join(version_counts, list(COLUMN_KEY)).select(
        *COLUMN_KEY,
        "newest.ts_ms",
        "newest.cell.value",
        "newest.cell.load_id",
        "versions",
    )


def timelines(cells: DataFrame, n: int = MAX_VERSIONS) -> DataFrame:
    """Collect each subscriber's latest ``n`` log records into an array, newest first."""
    records = filter_log_cells(cells)
    entries = sort_array(collect_list(struct("ts_ms", "value")), asc=False)
    latest = get_latest_versions(merge_loads(records), n)
    nested = latest.groupBy(*COLUMN_KEY).agg(entries.alias("timeline"))
    totals = records.groupBy(*COLUMN_KEY).agg(count_distinct("ts_ms").alias("versions"))
    truncated = (col("versions") > n).alias("truncated")
    return nested.join(totals, list(COLUMN_KEY)).select(
        "row_key", "versions", truncated, "timeline"
    )


def compute_column_stats(cells: DataFrame, n: int = MAX_VERSIONS) -> DataFrame:
    """Compute storage stats per family and qualifier, including versions beyond the limit ``n``."""
    per_column = cells.groupBy(*COLUMN_KEY).agg(
        count("*").alias("cells"),
        F.sum(octet_length("value")).alias("bytes"),
        count_distinct("ts_ms").alias("versions"),
        F.min("ts_ms").alias("oldest_ms"),
        F.max("ts_ms").alias("newest_ms"),
    )
    return per_column.groupBy("family", "qualifier").agg(
        F.sum("cells").alias("stored_cells"),
        F.sum("bytes").alias("stored_bytes"),
        count("*").alias("row_keys"),
        F.sum("versions").alias("versions"),
        count_if(col("versions") > n).alias("capped_keys"),
        F.sum(greatest(col("versions") - n, lit(0))).alias("hidden_versions"),
        F.min("oldest_ms").alias("oldest_ms"),
        F.max("newest_ms").alias("newest_ms"),
    )


def compute_load_stats(cells: DataFrame) -> DataFrame:
    """Compute each load's stored size, visible cell count and bytes reclaimable by compaction."""
    per_load = group_by_version(cells, "load_id").agg(
        count("*").alias("cells"),
        F.sum(octet_length("value")).alias("bytes"),
        octet_length(F.max(precedence(cells))["value"]).alias("winner_bytes"),
    )
    is_visible = col("load_id") == F.max("load_id").over(
        Window.partitionBy(*VERSION_KEY)
    )
    visible_bytes = when(col("is_visible"), col("winner_bytes")).otherwise(0)
    return (
        per_load.withColumn("is_visible", is_visible)
        .groupBy("load_id")
        .agg(
            F.sum("cells").alias("stored_cells"),
            count_if("is_visible").alias("visible_cells"),
            F.sum("bytes").alias("stored_bytes"),
            F.sum(col("bytes") - visible_bytes).alias("reclaimable_bytes"),
            F.min("ts_ms").alias("oldest_ms"),
            F.max("ts_ms").alias("newest_ms"),
        )
    )


def compute_range_stats(cells: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute size stats per key range, including empty ones. ``cells`` must have ``range_id``."""
    row_stats = cells.groupBy("range_id", "row_key").agg(
        count("*").alias("cells"), F.sum(octet_length("value")).alias("value_bytes")
    )
    range_stats = row_stats.groupBy("range_id").agg(
        F.sum("cells").alias("cells"),
        count("*").alias("row_keys"),
        F.sum("value_bytes").alias("value_bytes"),
        F.min("row_key").alias("first_key"),
        F.max("row_key").alias("last_key"),
        F.max("cells").alias("largest_row"),
    )
    return ranges.select("range_id").join(range_stats, "range_id", "left").fillna(0)


def build_change_feed(cells: DataFrame) -> DataFrame:
    """Build a change feed of the versions that each load inserted or replaced.

    Replaying the feed in load order rebuilds every value. Each version's window partition has one
    row per load, even if a load contains duplicates of that version.
    """
    per_load = group_by_version(cells, "load_id").agg(
        F.max(precedence(cells))["value"].alias("new_value")
    )
    old, new = col("old_value"), col("new_value")
    version_window = Window.partitionBy(*VERSION_KEY).orderBy("load_id")
    change_type = when(old.isNull(), "insert").otherwise("replace").alias("change")
    return (
        per_load.withColumn("old_value", lag(new).over(version_window))
        .filter(~old.eqNullSafe(new))
        .select("load_id", *VERSION_KEY, change_type, old, new)
    )


def diff_visible_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return versions whose visible value differs between two sets of cells, in one aggregation.

    ``value_before`` or ``value_after`` is null when the version is missing from that side.
    """
    old = col("value_before")
    new = col("value_after")
    return (
        _align_versions(before, after)
        .filter(~old.eqNullSafe(new))
        .select(*VERSION_KEY, old, new)
    )


def compute_rollback_changes(rolled_back: DataFrame, remaining: DataFrame) -> DataFrame:
    """Return the versions that a rollback ``removed`` or ``restored`` to an earlier value."""
    cells = _union_with_source_flag(rolled_back, remaining)
    before = col("value_before")
    after = col("value_after")
    versions = group_by_version(cells).agg(
        _visible_value(cells, lit(True)).alias("value_before"),
        _visible_value(cells, col("is_second")).alias("value_after"),
    )
    effect = when(after.isNull(), "removed").otherwise("restored").alias("effect")
    return versions.filter(~before.eqNullSafe(after)).select(
        *VERSION_KEY, effect, before, after
    )


def preview_load(
    cells: DataFrame, incoming: DataFrame, n: int = MAX_VERSIONS
) -> DataFrame:
    """Count the log versions per subscriber that loading ``incoming`` would add, replace or hide.

    ``pushed_out`` counts versions that are among the latest ``n`` before the load but not after it.
    """
    stored_value = col("value_before")
    incoming_value = col("value_after")
    outcome = (
        when(stored_value.isNull(), "added")
        .when(incoming_value.isNull(), "untouched")
        .when(stored_value == incoming_value, "unchanged")
        .otherwise("replaced")
    )
    aligned = _align_versions(filter_log_cells(cells), filter_log_cells(incoming))
    versions = materialize(
        aligned.select(*VERSION_KEY, outcome.alias("outcome")), "load-outcomes"
    )
    outcomes = ("added", "replaced", "unchanged", "untouched")
    is_stored = col("outcome") != "added"
    counts = versions.groupBy("row_key").agg(
        *(count_if(col("outcome") == name).alias(name) for name in outcomes),
        least(count_if(is_stored), lit(n)).alias("shown_now"),
    )
    latest = get_latest_versions(versions, n)
    retained_counts = latest.groupBy("row_key").agg(
        count_if(is_stored).alias("still_shown")
    )
    newly_hidden = (col("shown_now") - col("still_shown")).alias("pushed_out")
    return counts.join(retained_counts, "row_key").select(
        "row_key", *outcomes, newly_hidden
    )


def find_integrity_violations(cells: DataFrame, tz: str = UTC) -> DataFrame:
    """Find visible log records whose row key or version timestamp does not match the raw line."""
    stored = merge_loads(filter_log_cells(cells)).select(
        "row_key", col("ts_ms").alias("stored_ms"), col("value").alias("line")
    )
    offset = col("stored_ms") - col("ts_ms")
    violation = (
        when(col("ts_ms").isNull(), "unloadable")
        .when(col("tel") != col("row_key"), "wrong_key")
        .when(offset != 0, "wrong_time")
    )
    checked = with_event_time(to_records(stored), tz).select(
        "row_key",
        col("stored_ms").alias("ts_ms"),
        violation.alias("fault"),
        offset.alias("offset_ms"),
    )
    return checked.filter(col("fault").isNotNull())


def _align_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    cells = _union_with_source_flag(before, after)
    return group_by_version(cells).agg(
        _visible_value(cells, ~col("is_second")).alias("value_before"),
        _visible_value(cells, col("is_second")).alias("value_after"),
    )


def _union_with_source_flag(first: DataFrame, second: DataFrame) -> DataFrame:
    return first.withColumn("is_second", lit(False)).unionByName(
        second.withColumn("is_second", lit(True)), allowMissingColumns=True
    )


def _visible_value(cells: DataFrame, condition: Column) -> Column:
    return F.max(when(condition, precedence(cells)))["value"]

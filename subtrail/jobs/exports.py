"""Export history records as Parquet listings, JSON documents, lookup results or log text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from subtrail.analytics.history import timelines
from subtrail.analytics.lookups import (
    READ,
    as_of_lookup,
    filter_by_request_type,
    range_lookup,
)
from subtrail.analytics.periods import build_attribute_periods
from subtrail.functions.times import UTC
from subtrail.operators.records import to_events
from subtrail.operators.versions import (
    COLUMN_KEY,
    MAX_VERSIONS,
    cluster_history,
    get_latest_versions,
    filter_log_cells,
    merge_loads,
    with_version_time,
)
from subtrail.sources import files
from subtrail.sources.history import History, read_history
from subtrail.sources.scratch import scratch_scope
from subtrail.sources.text import write_lines

LISTING_SCHEMA = (
    "row_key string, family string, qualifier string,"
    " version_no int, ts_ms bigint, version_time string, value string"
)
TIMELINE_SCHEMA = (
    "row_key string, versions bigint, truncated boolean,"
    " timeline array<struct<ts_ms: bigint, value: string>>"
)


def history_report(
    spark: SparkSession, table: str, n: int = MAX_VERSIONS, tz: str = UTC
) -> DataFrame:
    """Return the latest ``n`` versions per column with formatted times, by key and newest first."""
    latest_versions = get_latest_versions(merge_loads(read_history(spark, table)), n)
    listing = with_version_time(cluster_history(latest_versions), tz)
    return listing.select(*COLUMN_KEY, "version_no", "ts_ms", "version_time", "value")


def export_history(
    spark: SparkSession, table: str, out: str, n: int = MAX_VERSIONS, tz: str = UTC
) -> None:
    """Write the newest versions of every column of a history as an ordered Parquet listing."""
    with files.new_output(spark, out) as staging_dir:
        history_report(spark, table, n, tz).write.parquet(staging_dir)


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read a listing written by ``export_history``."""
    return spark.read.schema(LISTING_SCHEMA).parquet(path)


def export_timelines(
    spark: SparkSession, table: str, out: str, n: int = MAX_VERSIONS
) -> None:
    """Write one JSON document per subscriber containing their latest records."""
    with files.new_output(spark, out) as staging_dir:
        timelines(read_history(spark, table), n).write.json(staging_dir)


def read_timelines(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON documents written by ``export_timelines``, failing on malformed records."""
    return spark.read.schema(TIMELINE_SCHEMA).json(path, mode="FAILFAST")


@scratch_scope()
def export_periods(spark: SparkSession, table: str, lines: DataFrame, out: str) -> None:
    """Write the validity periods of a history's attributes, with the records in each period.

    Records come from both the history and ``lines``, which need not have been loaded yet.
    """
    with files.new_output(spark, out) as staging_dir:
        build_attribute_periods(
            read_history(spark, table), to_events(lines)
        ).write.parquet(staging_dir)


def answer_requests(
    spark: SparkSession, table: str, requests: DataFrame, as_of: bool = False
) -> DataFrame:
    """Answer each ``read`` request with the subscriber's newest versions within its time span.

    With ``as_of``, a request instead gets the last record before its end, and the record count.
    """
    lookup = as_of_lookup if as_of else range_lookup
    return lookup(read_history(spark, table), filter_by_request_type(requests, READ))


def rejected_by_loads(spark: SparkSession, table: str) -> DataFrame:
    """List the lines rejected during history loads, with their load, file and rejection reason."""
    return History.open(spark, table).rejected()


def restore_log(spark: SparkSession, table: str, out: str) -> None:
    """Write all visible log records in a history as text that other jobs can reprocess."""
    records = merge_loads(filter_log_cells(read_history(spark, table)))
    write_lines(records.select(col("value").alias("line")), out)

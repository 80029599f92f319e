"""Read and stage a dataset: a directory of Parquet tables with a collected log and related data.

The jobs read files and streams. The ``stage_*`` functions write a table back out in its original
source format so that the same jobs can run on it. Row contents are not modified.
"""

from pyspark.sql import DataFrame, SparkSession

from subtrail.operators.records import to_events
from subtrail.sources.history import CELL_SCHEMA, RANGE_SCHEMA, History
from subtrail.sources.reports import REPORT_KEY
from subtrail.sources.scratch import scratch_path
from subtrail.sources.task_files import write_files
from subtrail.sources.text import write_partitioned_lines, write_lines

LOG_LINE_SCHEMA = "line_id bigint, batch_id bigint, file_path string, arrived_at timestamp_ntz, line string"
REQUEST_SCHEMA = (
    "request_id bigint, request_type string, row_key string,"
    " from_ms bigint, until_ms bigint, max_versions int"
)

SCHEMAS = {
    "log_lines": LOG_LINE_SCHEMA,
    "log_files": "file_path string, body binary",
    "history_cells": CELL_SCHEMA,
    "history_ranges": RANGE_SCHEMA,
    "history_requests": REQUEST_SCHEMA,
    "report_lines": "line_id bigint, run_id bigint, kind string, week_start date, line string",
}


def table_path(dataset_dir: str, table_name: str) -> str:
    """Return the Parquet path of a dataset table."""
    return f"{dataset_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, dataset_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(dataset_dir, table_name)
    )


def read_events(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the ``subscriber`` and UTC event time ``ts_ms`` of each valid line in ``log_lines``."""
    return to_events(read_table(spark, dataset_dir, "log_lines")).select(
        "subscriber", "ts_ms"
    )


def stage_log_text(spark: SparkSession, dataset_dir: str) -> str:
    """Write ``log_lines`` as text files in a scratch directory and return its path."""
    path = scratch_path(spark, "log-text")
    write_lines(read_table(spark, dataset_dir, "log_lines"), path)
    return path


def stage_log_files(spark: SparkSession, dataset_dir: str) -> str:
    """Write each ``log_files`` row as a file under a scratch directory and return the directory."""
    root = scratch_path(spark, "log-files")
    write_files(read_table(spark, dataset_dir, "log_files"), root)
    return root


def stage_report_archive(spark: SparkSession, dataset_dir: str) -> str:
    """Write ``report_lines`` as an archive of text reports and return its scratch directory."""
    path = scratch_path(spark, "report-archive")
    write_partitioned_lines(
        read_table(spark, dataset_dir, "report_lines"), path, REPORT_KEY, ["line_id"]
    )
    return path


def stage_history(spark: SparkSession, dataset_dir: str) -> History:
    """Copy ``history_cells`` into a scratch history table that jobs can safely modify."""
    cells = read_table(spark, dataset_dir, "history_cells")
    return History.create(spark, scratch_path(spark, "history"), cells=cells)

"""Read collected log lines as a stream and replay stored data through streaming jobs."""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from subtrail.settings import file_stream_settings
from subtrail.sources import files
from subtrail.sources.dataset import LOG_LINE_SCHEMA
from subtrail.sources.files import ANY_AGE, STRICT
from subtrail.sources.scratch import scratch_path, scratch_scope
from subtrail.sources.task_files import write_files
from subtrail.sources.text import stream_lines

DEFAULT_NUM_DELIVERIES = 3

# Starts a streaming query, given a streaming DataFrame of lines and an output path.
QueryStarter = Callable[[DataFrame, str], StreamingQuery]


def stream_log_lines(
    spark: SparkSession, landing: str, max_files: int | None = None
) -> DataFrame:
    """Stream collected log lines from the Parquet files that arrive under ``landing``."""
    reader = spark.readStream.options(**STRICT, **ANY_AGE, recursiveFileLookup=True)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.schema(LOG_LINE_SCHEMA).parquet(landing)


def replay_log(
    lines: DataFrame,
    start_query: QueryStarter,
    out: str,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay all log lines, a few batches at a time, through a query that writes to ``out``."""
    writer = lines.withColumn("batch", col("batch_id")).write.partitionBy("batch")
    with scratch_scope(), file_stream_settings(lines.sparkSession):
        for landing in _deliver_to_landing_folder(
            lines.sparkSession, writer.parquet, num_deliveries
        ):
            start_query(
                stream_log_lines(lines.sparkSession, landing), out
            ).awaitTermination()


def replay_files(
    files_df: DataFrame,
    start_query: QueryStarter,
    out: str,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay raw files, grouped by top-level directory, through a query that writes to ``out``."""
    with scratch_scope(), file_stream_settings(files_df.sparkSession):
        for landing in _deliver_to_landing_folder(
            files_df.sparkSession, partial(write_files, files_df), num_deliveries
        ):
            start_query(
                stream_lines(files_df.sparkSession, landing), out
            ).awaitTermination()


def _deliver_to_landing_folder(
    spark: SparkSession, write_fn: Callable[[str], None], num_deliveries: int
) -> Iterator[str]:
    """Stage data with ``write_fn``, then move its subdirectories to a landing directory in chunks.

    Yields the landing path after each chunk. The query then processes the available data and
    stops, like a scheduled job, so each subsequent run resumes from the checkpoint.
    """
    staging = scratch_path(spark, "undelivered")
    landing = scratch_path(spark, "landing")
    write_fn(staging)
    pending_dirs = files.children(spark, staging)
    for remaining in range(min(num_deliveries, len(pending_dirs)), 0, -1):
        chunk_size = len(pending_dirs) // remaining
        for name in pending_dirs[:chunk_size]:
            files.move(spark, f"{staging}/{name}", f"{landing}/{name}")
        pending_dirs = pending_dirs[chunk_size:]
        yield landing

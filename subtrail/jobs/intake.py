"""Parse, validate and repair raw logs for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from subtrail.functions.fields import (
    day_key,
    field_count,
    repair_separators,
    split_fields,
)
from subtrail.operators.joins import lookup_join, salted_join
from subtrail.operators.records import parse_lines, to_events, to_rejected
from subtrail.sources import files
from subtrail.sources.scratch import materialize, scratch_scope
from subtrail.sources.text import write_lines

RECORD_SCHEMA = (
    "line_id bigint, n_fields int, tel string, time_text string, extra array<string>,"
    " day_key string, ts_ms bigint, event_date date"
)
QUARANTINE_SCHEMA = "line_id bigint, file_path string, reason string, line string"
RECOVERED_SCHEMA = "line_id bigint, repaired_line string, subscriber string, ts_ms bigint, is_new boolean"


def write_records_table(lines: DataFrame, out: str) -> None:
    """Parse collected lines once into a typed table partitioned by event date.

    Records without a date go to the null partition. Records are rebalanced by date, so large
    partitions are split across tasks and small ones are written as a single file.
    """
    fields = split_fields(col("line"))
    records = parse_lines(lines).select(
        "line_id",
        field_count(fields).alias("n_fields"),
        "tel",
        "time_text",
        F.slice(fields, 4, size(fields)).alias("extra"),
        day_key(col("time_text")).alias("day_key"),
        "ts_ms",
        col("wall_clock").cast("date").alias("event_date"),
    )
    with files.new_output(lines.sparkSession, out) as staging_dir:
        records.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(
            staging_dir
        )


def read_records_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_records_table``. Filters on ``event_date`` prune partitions."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def validate_lines(lines: DataFrame, out: str) -> None:
    """Split collected lines into loadable and quarantined rows in one pass, without a shuffle."""
    status = when(col("reason").isNull(), "loadable").otherwise("rejected")
    validated = parse_lines(lines).select(
        *lines.columns, "reason", status.alias("status")
    )
    with files.new_output(lines.sparkSession, out) as staging_dir:
        validated.write.partitionBy("status").parquet(staging_dir)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines rejected by ``validate_lines``, with their rejection reasons."""
    return _read_validated(spark, path, "rejected")


def read_loadable(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines accepted by ``validate_lines``."""
    return _read_validated(spark, path, "loadable").drop("reason")


@scratch_scope()
def recover_lines(lines: DataFrame, out: str) -> None:
    """Repair lines that were rejected only because of incorrect separators.

    ``out/repaired`` holds text for the history load, and ``out/quarantine`` holds lines that are
    still invalid. ``out/recovered`` lists each repair and whether it adds a new version to the log.
    """
    rejected = to_rejected(lines).select(
        "line_id",
        "file_path",
        struct("reason", "line").alias("original"),
        repair_separators(col("line")).alias("line"),
    )
    reparsed = parse_lines(materialize(rejected, "repair-attempts"))
    invalid = reparsed.filter(col("ts_ms").isNull()).select(
        "line_id", "file_path", "original.*"
    )
    repaired = reparsed.filter(col("ts_ms").isNotNull()).select(
        "line_id", "line", col("tel").alias("subscriber"), "ts_ms"
    )
    with files.new_output(lines.sparkSession, out) as staging_dir:
        write_lines(repaired, f"{staging_dir}/repaired")
        invalid.write.parquet(f"{staging_dir}/quarantine")
        _with_is_new_flag(repaired, to_events(lines)).write.parquet(
            f"{staging_dir}/recovered"
        )


def read_recovered(spark: SparkSession, path: str) -> DataFrame:
    """Read the repairs recorded by ``recover_lines``."""
    return spark.read.schema(RECOVERED_SCHEMA).parquet(f"{path}/recovered")


def _read_validated(spark: SparkSession, path: str, status: str) -> DataFrame:
    validated = spark.read.schema(f"{QUARANTINE_SCHEMA}, status string").parquet(path)
    return validated.filter(col("status") == status).drop("status")


def _with_is_new_flag(repaired: DataFrame, events: DataFrame) -> DataFrame:
    join_keys = ["subscriber", "ts_ms"]
    salt_source = col("line_id")
    repaired_keys = repaired.select(*join_keys).distinct()
    matched_events = lookup_join(
        events, repaired_keys, join_keys, "left_semi", spread=salt_source
    )
    existing_keys = matched_events.select(
        *join_keys, lit(True).alias("known")
    ).distinct()
    return salted_join(
        repaired, existing_keys, join_keys, "left", spread=salt_source
    ).select(
        "line_id",
        col("line").alias("repaired_line"),
        *join_keys,
        col("known").isNull().alias("is_new"),
    )

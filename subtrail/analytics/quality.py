"""Log data quality checks: malformed files, bad timestamps, key variants, overwritten records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from subtrail.functions.fields import day_key, normal_key, text_shape
from subtrail.functions.times import is_rolled_over
from subtrail.operators.components import connected_components
from subtrail.operators.joins import lookup_join, salted_join
from subtrail.operators.records import (
    BAD_TIME,
    TOO_FEW_FIELDS,
    rejection_counts,
    to_events,
    to_records,
    with_event_time,
    with_rejection_reason,
)
from subtrail.sources.scratch import materialize


def compute_file_quality(lines: DataFrame) -> DataFrame:
    """Count blank, rejected and loadable lines per ``file_path``.

    ``misdated`` counts loadable lines that the daily report and the history put on different days.
    """
    is_nonempty = coalesce(col("line") != "", lit(False))
    records = with_rejection_reason(with_event_time(to_records(lines)))
    event_day = col("wall_clock").cast("date").cast("string")
    file_stats = (
        records.withColumn("reason", when(is_nonempty, col("reason")))
        .groupBy("file_path")
        .agg(
            count("*").alias("lines"),
            count_if(~is_nonempty).alias("blank"),
            *rejection_counts(),
            count("wall_clock").alias("loadable"),
            count_if(day_key(col("time_text")) != event_day).alias("misdated"),
        )
    )
    rejected_count = col(TOO_FEW_FIELDS) + col(BAD_TIME)
    rejection_rate = try_divide(rejected_count, col("lines") - col("blank"))
    return file_stats.withColumn("rejected_share", rejection_rate)


def profile_time_formats(lines: DataFrame) -> DataFrame:
    """Count total, loadable and rolled-over lines for each timestamp format."""
    time_text = col("time_text")
    records = with_event_time(to_records(lines).filter(time_text.isNotNull()))
    return records.groupBy(text_shape(time_text).alias("shape")).agg(
        count("*").alias("lines"),
        count("wall_clock").alias("loadable"),
        count_if(is_rolled_over(time_text, col("wall_clock"))).alias("rolled_over"),
        F.min(time_text).alias("example"),
    )


def find_key_variants(lines: DataFrame) -> DataFrame:
    """Find subscriber keys that differ from another key only in case, padding or quotes.

    ``is_main`` marks the most frequent variant of each normalized key.
    """
    keys = (
        to_records(lines).select(col("tel").alias("key")).filter(col("key").isNotNull())
    )
    counts = keys.groupBy("key").agg(count("*").alias("cnt"))
    variants = materialize(
        counts.withColumn("normal_key", normal_key(col("key"))), "spellings"
    )
    groups = variants.groupBy("normal_key").agg(
        count("*").alias("spellings"),
        F.sum("cnt").alias("group_cnt"),
        min_by("key", struct(-col("cnt"), "key")).alias("main_key"),
    )
    collisions = groups.filter(col("spellings") > 1)
    is_main = (col("key") == col("main_key")).alias("is_main")
    joined = lookup_join(
        variants, collisions, ["normal_key"], spread=col("key"), size="spellings"
    )
    return joined.select("key", "normal_key", "cnt", "group_cnt", is_main)


def find_overwritten_versions(lines: DataFrame) -> DataFrame:
    """Find lines that a load would overwrite with another line for the same subscriber and second.

    The lexicographically greatest line is kept. Lines are compared only with it, never pairwise.
    """
    events = to_events(lines)
    version_key = ["ts_ms", "subscriber"]
    retained = events.groupBy(*version_key).agg(
        F.max("line").alias("kept_line"), count("*").alias("lines")
    )
    collisions = materialize(retained.filter(col("lines") > 1), "contested-versions")
    return (
        lookup_join(
            events, collisions, version_key, spread=col("line_id"), size="lines"
        )
        .filter(col("line") != col("kept_line"))
        .groupBy(col("line").alias("lost_line"), *version_key, "kept_line")
        .agg(count("*").alias("copies"))
        .select("lost_line", "subscriber", "ts_ms", "copies", "kept_line")
    )


def group_overlapping_files(lines: DataFrame) -> DataFrame:
    """Group files into connected components linked by shared records.

    Each record links its files to the one with the smallest path (``home``), so a record in k files
    yields k - 1 edges rather than all pairs. It is counted once for its group, under that file.
    """
    by_line = to_events(lines).groupBy("line")
    records = by_line.agg(
        F.min("file_path").alias("home"),
        when(F.min("file_path") != F.max("file_path"), col("line")).alias(
            "shared_line"
        ),
    )
    # Keep one row per shared record and aggregate the rest to one row per file.
    record_counts = records.groupBy("home", col("shared_line").alias("line")).agg(
        count("*").alias("records")
    )
    record_counts = materialize(record_counts, "record-homes")
    shared_records = record_counts.filter(col("line").isNotNull())
    edges = lookup_join(lines, shared_records, ["line"], spread=col("line_id"))
    components = connected_components(edges.select("file_path", "home")).toDF(
        "file_path", "root"
    )

    per_file = record_counts.groupBy("home").sum("records").toDF("file_path", "records")
    members = (
        lines.select("file_path")
        .distinct()
        .join(components, "file_path", "left")
        .join(per_file, "file_path", "left")
        .select(
            "file_path", coalesce("root", "file_path").alias("group_path"), "records"
        )
    )
    members = materialize(members, "group-members")
    groups = members.groupBy("group_path").agg(
        count("*").alias("group_files"),
        zeroifnull(F.sum("records")).alias("group_records"),
    )
    salt_source = col("file_path")
    joined = salted_join(
        members, groups, ["group_path"], spread=salt_source, size="group_files"
    )
    return joined.select("file_path", "group_path", "group_files", "group_records")

"""Analytics over existing count reports, read as lines with their ``run_id`` and ``kind``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    lit,
    shiftright,
    when,
)

from subtrail.operators.counts import SUBSCRIBER, with_rank
from subtrail.operators.joins import lookup_join, scan_salt_source
from subtrail.sources.reports import REPORT_KEY, parse_counts
from subtrail.sources.scratch import materialize

# Sort order is checked hierarchically: in blocks of 2**16 line ids, then in groups of 2**24 blocks,
# and finally across those groups, of which a report's 64-bit ids allow at most 2**24.
_BLOCK_BITS = (16, 24)


def unsound_reports(report_lines: DataFrame) -> DataFrame:
    """Return the reports that contain malformed lines, with the count in ``bad_lines``."""
    malformed_lines = parse_counts(report_lines).filter(col("cnt").isNull())
    return malformed_lines.groupBy(*REPORT_KEY).agg(count("*").alias("bad_lines"))


def get_valid_report_counts(
    report_lines: DataFrame, invalid_reports: DataFrame
) -> DataFrame:
    """Parse lines into ``key`` and ``cnt``, excluding the materialized ``invalid_reports``."""
    invalid_keys = invalid_reports.select(*REPORT_KEY)
    valid_lines = lookup_join(
        report_lines,
        invalid_keys,
        REPORT_KEY,
        "left_anti",
        spread=scan_salt_source("line"),
    )
    return parse_counts(valid_lines)


def audit_reports(report_lines: DataFrame) -> DataFrame:
    """Check each report for malformed lines, duplicate keys, sort order and matching run totals.

    Totals are compared exactly; a total that overflows 64 bits is returned as null.
    """
    counts = parse_counts(report_lines)
    per_key = counts.groupBy(*REPORT_KEY, "key").agg(
        count("*").alias("lines"),
        count("cnt").alias("good_lines"),
        F.sum(col("cnt").cast("decimal(19,0)")).alias("total"),
    )
    per_report = per_key.groupBy(*REPORT_KEY).agg(
        F.sum("lines").alias("lines"),
        F.sum(col("lines") - col("good_lines")).alias("bad_lines"),
        count_if(col("good_lines") > 1).alias("repeated_keys"),
        coalesce(F.sum("total"), lit(0)).alias("total"),
    )
    by_run = Window.partitionBy("run_id")
    totals_match = when(
        count("*").over(by_run) > 1,
        F.min("total").over(by_run) == F.max("total").over(by_run),
    )
    return per_report.join(_check_rank_order(counts), list(REPORT_KEY)).select(
        *REPORT_KEY,
        "lines",
        "bad_lines",
        "repeated_keys",
        col("total").try_cast("long").alias("total"),
        "is_ranked",
        totals_match.alias("totals_agree"),
    )


def compute_rank_changes(report_lines: DataFrame) -> DataFrame:
    """Return each subscriber's count and rank per reported week, alongside the previous week's."""
    lines = report_lines.filter(col("kind") == SUBSCRIBER)
    counts = get_valid_report_counts(
        lines, materialize(unsound_reports(lines), "unsound-reports")
    )
    weekly = counts.groupBy("week_start", "key").agg(F.sum("cnt").alias("cnt"))
    ranked = materialize(with_rank(weekly, within=["week_start"]), "weekly-ranks")
    shifted = ranked.select(
        date_add("week_start", 7).alias("week_start"),
        "key",
        col("cnt").alias("previous_cnt"),
        col("cnt_rank").alias("previous_rank"),
    )
    weeks = ranked.select("week_start").distinct()
    previous = lookup_join(
        shifted, weeks, ["week_start"], "left_semi", spread=col("key")
    )
    return ranked.join(previous, ["week_start", "key"], "full")


def _check_rank_order(counts: DataFrame) -> DataFrame:
    """Check whether each report's valid counts are non-increasing in ``line_id`` order.

    To avoid sorting a whole report, segments start as single lines and are merged into larger
    blocks. A block is sorted if all its segments are sorted and no segment's maximum exceeds the
    minimum count before it.
    """
    segments = counts.select(
        *REPORT_KEY,
        col("line_id").alias("place"),
        col("cnt").alias("least"),
        col("cnt").alias("greatest"),
        lit(True).alias("is_ranked"),
    )
    for block in [*(shiftright("place", bits) for bits in _BLOCK_BITS), lit(0)]:
        block_window = Window.partitionBy(*REPORT_KEY, "block").orderBy("place")
        preceding_min = F.min("least").over(
            block_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        segments = (
            segments.withColumn("block", block)
            .withColumn("rises", coalesce(col("greatest") > preceding_min, lit(False)))
            .groupBy(*REPORT_KEY, col("block").alias("place"))
            .agg(
                F.min("least").alias("least"),
                F.max("greatest").alias("greatest"),
                bool_and(col("is_ranked") & ~col("rises")).alias("is_ranked"),
            )
        )
    return segments.select(*REPORT_KEY, "is_ranked")

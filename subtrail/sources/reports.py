"""Text count reports: one ``key<TAB>count`` line per key, with no header and no quoting.

A report is a directory of part files, in rank order when read in file name order. An *archive*
holds many reports, partitioned as ``run_id=<n>/kind=<subscriber|day>``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    format_string,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from subtrail.functions.fields import TAB
from subtrail.operators.counts import rank_counts
from subtrail.operators.ordering import with_running_total
from subtrail.sources import files
from subtrail.sources.files import STRICT
from subtrail.sources.text import (
    BYTE_ORDER_MARK,
    read_partitioned_lines,
    read_lines,
    write_partitioned_lines,
)

REPORT_KEY = ("run_id", "kind")
REPORT_PARTITION_SCHEMA = "run_id bigint, kind string"

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_NUMBER_BITS = 33


def parse_counts(lines_df: DataFrame) -> DataFrame:
    """Add the ``key`` and ``cnt`` columns parsed from each report line.

    ``cnt`` is null for a malformed line, meaning its second field is not a 64-bit integer.
    """
    count_text = regexp_extract("line", r"^[^\t]*\t([+-]?[0-9]+)(?:\t|\z)", 1)
    key = substring_index("line", TAB, 1)
    return lines_df.withColumns({"key": key, "cnt": count_text.try_cast("long")})


def read_counts(spark: SparkSession, inputs: str | Sequence[str]) -> DataFrame:
    """Read ``key`` and ``cnt`` from the given reports. A malformed line fails the query."""
    parse_error = raise_error(format_string("bad count in %s: %s", "file_path", "line"))
    counts_df = parse_counts(read_lines(spark, inputs, with_path=True))
    return counts_df.select("key", coalesce("cnt", parse_error).alias("cnt"))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read every ``line`` in a report archive, with its ``run_id`` and ``kind``."""
    return read_partitioned_lines(spark, root, REPORT_PARTITION_SCHEMA)


def read_ranked(spark: SparkSession, path: str, *, archive: bool = False) -> DataFrame:
    """Read a report or archive, adding the line number within each report as ``position``."""
    if archive and files.exists(spark, path) and not files.children(spark, path):
        return spark.createDataFrame(
            [], f"{REPORT_PARTITION_SCHEMA}, key string, cnt long, position long"
        )
    partition_cols = REPORT_KEY if archive else ()
    schema = f"value string, {REPORT_PARTITION_SCHEMA}" if archive else "value string"
    file_name = col("_metadata.file_name")
    scan_df = spark.read.options(**STRICT).schema(schema).text(path)
    lines_df = scan_df.select(
        *partition_cols,
        col("value").alias("line"),
        struct(length(file_name), file_name, "_metadata.file_block_start").alias(
            "file_split"
        ),
        monotonically_increasing_id().alias("read_order"),
    )
    numbered_df = with_running_total(
        lines_df,
        "position",
        lit(1),
        within=partition_cols,
        block=col("file_split"),
        order=col("read_order"),
    )
    return parse_counts(numbered_df).select(*partition_cols, "key", "cnt", "position")


def write_counts(counts_df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``key`` and ``cnt`` as a new report, sorted by descending count.

    The report is sorted and written in parallel by default. ``single_file`` writes one file from
    a single task instead, which suits reports that will be read on one machine.
    """
    if single_file:
        ranked_df = counts_df.repartition(1).sortWithinPartitions(desc("cnt"), "key")
    else:
        ranked_df = rank_counts(counts_df)
    # Readers strip a leading byte order mark (BOM), so prepend an extra one if a file's first key
    # starts with U+FEFF.
    is_first_row = monotonically_increasing_id() % 2**_ROW_NUMBER_BITS == 0
    bom = when(is_first_row & col("key").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK)
    with files.new_output(counts_df.sparkSession, path) as staging_path:
        ranked_df.select(concat_ws("", bom, _report_line())).write.text(staging_path)


def write_archive(counts_df: DataFrame, root: str) -> None:
    """Write one ranked report per ``run_id`` and ``kind``, using a single parallel sort."""
    lines_df = counts_df.select(*REPORT_KEY, "cnt", _report_line().alias("line"))
    write_partitioned_lines(
        lines_df, root, REPORT_KEY, [desc("cnt"), substring_index("line", TAB, 1)]
    )


def _report_line() -> Column:
    return concat_ws("", "key", lit(TAB), col("cnt").cast("string"))

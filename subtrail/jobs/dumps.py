"""Export and import history tables as plain-text dumps.

A dump has two lines per cell: a header followed by the value.

    rowKey: 4F2Afamily: f qualifier: q timestamp: 2024/02/05 09:30:00
    the value, which may be empty or look like a header
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    isnotnull,
    lit,
    min_by,
    raise_error,
    regexp_extract,
    struct,
    translate,
    when,
    year,
)

from subtrail.functions.times import (
    UTC,
    format_wall_clock,
    ms_to_wall_clock,
    wall_clock_to_ms,
)
from subtrail.jobs.loads import StagedLoad, publish_load
from subtrail.operators.versions import (
    COLUMN_KEY,
    group_by_version,
    history_order,
    merge_loads,
    repartition_history,
)
from subtrail.sources import files
from subtrail.sources.history import CELLS, History, read_history
from subtrail.sources.scratch import scratch_scope
from subtrail.sources.text import read_numbered_lines

# The header format has no delimiter between the row key and "family:".
_HEADER_FORMAT = "rowKey: %sfamily: %s qualifier: %s timestamp: %s"

# Family and qualifier contain no spaces, so a header parses unambiguously for any row key.
_FIELD_PATTERNS = "(.*)", "([^ ]*)", "([^ ]*)", r"(\d{4}/\d\d/\d\d \d\d:\d\d:\d\d)"
_HEADER_PATTERN = rf"(?s)^{_HEADER_FORMAT % _FIELD_PATTERNS}\z"


def dump_history(spark: SparkSession, table: str, out: str, tz: str = UTC) -> None:
    """Dump all visible versions of a history as text, each column newest first within one file.

    Versions that the format cannot represent are skipped: those with a line break, a space in the
    family or qualifier, or a year outside 1 to 9999. Timestamps are rounded down to the second.
    """
    wall_clock = ms_to_wall_clock(col("ts_ms"), tz)
    is_serializable = (
        ~concat(*COLUMN_KEY, "value").rlike(r"[\r\n]")
        & ~concat("family", "qualifier").contains(" ")
        & year(wall_clock).between(1, 9999)
    )
    versions = merge_loads(read_history(spark, table)).filter(is_serializable)
    sorted_versions = versions.repartition(*COLUMN_KEY).sortWithinPartitions(
        *history_order()
    )
    text = format_string(
        f"{_HEADER_FORMAT}\n%s",
        *COLUMN_KEY,
        format_wall_clock(wall_clock, "/"),
        "value",
    )
    with files.new_output(spark, out) as staging_dir:
        sorted_versions.select(text).write.option("maxRecordsPerFile", 0).text(
            staging_dir
        )


@scratch_scope()
def import_dump(
    spark: SparkSession, inputs: str | Sequence[str], table: str, tz: str = UTC
) -> int:
    """Import text dumps into a history table as a single load and return the load ID.

    Cells with the same header are deduplicated, keeping the first value; the ``printed`` column
    stores the number of occurrences. A malformed header or a missing value fails the import.
    """
    history = History(spark, table)
    load_id = history.last_load_id + 1
    cells = group_by_version(
        _parse_dump_cells(read_numbered_lines(spark, inputs), tz)
    ).agg(
        min_by("value", "place").alias("value"),
        count("*").alias("printed"),
        lit(load_id).cast("long").alias("load_id"),
    )
    parts = history.stage_cells(repartition_history(cells))
    publish_load(history, StagedLoad(load_id, {CELLS: list(parts.values())}))
    return load_id


def _parse_dump_cells(lines: DataFrame, tz: str) -> DataFrame:
    """Parse cells by pairing each file's lines by number, since a value may look like a header."""
    position = struct(
        "input_no", "file_path", expr("(line_no + 1) div 2").alias("cell_no")
    )
    is_header = col("line_no") % 2 == 1
    pairs = lines.groupBy(position.alias("place")).agg(
        F.max(when(is_header, col("line"))).alias("heading"),
        F.max(when(~is_header, col("line"))).alias("value"),
    )
    *keys, ts_str = (
        regexp_extract("heading", _HEADER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    ts_ms = wall_clock_to_ms(translate(ts_str, "/", "-").try_cast("timestamp_ntz"), tz)
    message = "cell %d of %s has a malformed heading or no value: %s"
    error = raise_error(
        format_string(message, "place.cell_no", "place.file_path", "heading")
    )
    validated_ts_ms = coalesce(when(isnotnull("value"), ts_ms), error)
    return pairs.withColumns({**dict(zip(COLUMN_KEY, keys)), "ts_ms": validated_ts_ms})

"""Transform raw lines into records, events and history cells.

The input of each step has a ``line`` column; other columns, such as ``file_path``, pass through.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, get, isnull, lit, when

from subtrail.functions.fields import evaluate_once, field_count, split_fields
from subtrail.functions.times import (
    UTC,
    parse_wall_clock,
    extract_timestamp,
    wall_clock_to_ms,
)

# Rejection reasons for lines that cannot be loaded.
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"

# The history column that holds log records.
LOG_FAMILY = "f"
LOG_QUALIFIER = "q"


def drop_empty(lines: DataFrame) -> DataFrame:
    """Drop null and zero-length lines. Whitespace-only lines are kept."""
    return lines.filter(col("line") != "")


def to_records(
    lines: DataFrame, *, subscriber_field: int = 1, time_field: int = 2
) -> DataFrame:
    """Add ``n_fields``, the subscriber field ``tel`` and the time field ``time_text``.

    Field indexes are zero-based. A missing field is null; an empty field is ``''``.
    """
    return lines.withColumns(_field_columns(subscriber_field, time_field))


def with_event_time(records: DataFrame, tz: str = UTC) -> DataFrame:
    """Add ``wall_clock`` and its epoch time ``ts_ms`` in ``tz``; both are null if unparseable."""
    for name, column in _time_steps(tz):
        records = records.withColumn(name, column)
    return records.drop("_stamp")


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add the rejection ``reason``, which is null for valid records. Requires ``wall_clock``."""
    return records.withColumn("reason", when(isnull("wall_clock"), _rejection_reason()))


def parse_lines(lines: DataFrame, tz: str = UTC) -> DataFrame:
    """Parse each non-empty line into a record with its fields, event time and rejection reason."""
    return with_rejection_reason(with_event_time(to_records(drop_empty(lines)), tz))


def split_loadable(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed records into ``(loadable, rejected)`` by whether they have an event time."""
    has_event_time = col("wall_clock").isNotNull()
    return records.filter(has_event_time), records.filter(~has_event_time)


def to_events(lines: DataFrame, tz: str = UTC) -> DataFrame:
    """Return the loadable lines with their ``subscriber`` and event time ``ts_ms``."""
    loadable, _ = split_loadable(with_event_time(to_records(lines), tz))
    return loadable.select(*lines.columns, col("tel").alias("subscriber"), "ts_ms")


def to_rejected(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines that cannot be loaded, with their rejection ``reason``."""
    # Every extracted timestamp is parseable, so rejected lines can be found without parsing.
    timestamp_text = coalesce(extract_timestamp(col("time_text")), lit(""))
    rejected = to_records(drop_empty(lines)).filter(timestamp_text == "")
    return rejected.select(*lines.columns, _rejection_reason().alias("reason"))


def to_cells(
    events: DataFrame,
    family: str = LOG_FAMILY,
    qualifier: str = LOG_QUALIFIER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert each event's line to a history cell keyed by subscriber and versioned by time.

    ``load_id``, ``batch_id`` and the columns in ``keep`` pass through when present.
    """
    return events.select(
        col("subscriber").alias("row_key"),
        lit(family).alias("family"),
        lit(qualifier).alias("qualifier"),
        "ts_ms",
        col("line").alias("value"),
        *(name for name in ("load_id", "batch_id", *keep) if name in events.columns),
    )


def rejection_counts() -> list[Column]:
    """Return one count aggregate per rejection reason, aliased to that reason."""
    reasons = (TOO_FEW_FIELDS, BAD_TIME)
    return [count_if(col("reason") == reason).alias(reason) for reason in reasons]


# Building an expression takes many JVM calls. The expressions below are cached because nearly
# every job and streaming micro-batch needs them.


@cache
def _field_columns(subscriber_field: int, time_field: int) -> dict[str, Column]:
    line = col("line")
    leading_fields = split_fields(line, max(subscriber_field, time_field) + 2)
    return {
        "n_fields": field_count(split_fields(line)),
        "tel": get(leading_fields, subscriber_field),
        "time_text": get(leading_fields, time_field),
    }


@cache
def _time_steps(tz: str) -> list[tuple[str, Column]]:
    return [
        ("_stamp", extract_timestamp(col("time_text"))),
        ("wall_clock", evaluate_once(parse_wall_clock(col("_stamp")))),
        ("ts_ms", wall_clock_to_ms(col("wall_clock"), tz)),
    ]


@cache
def _rejection_reason() -> Column:
    return when(isnull("time_text"), TOO_FEW_FIELDS).otherwise(BAD_TIME)

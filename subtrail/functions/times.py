"""Lenient timestamp parsing and conversions that are independent of the session time zone.

Wall-clock times are ``timestamp_ntz`` values and instants are epoch milliseconds. ``date_format``
and ``timestamp_diff`` are deliberately avoided: both shift wall-clock times that fall in a
daylight saving time (DST) gap in the session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    make_date,
    make_interval,
    overlay,
    pmod,
    regexp_extract,
    split,
    timestamp_millis,
    to_utc_timestamp,
    translate,
    unix_millis,
    when,
)

UTC = "UTC"

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# Approximate limit of Spark's timestamp range on either side of the Unix epoch.
_MAX_CALENDAR_MS = 9 * 10**15

# Matches a leading "Y-M-D h:m:s"; components may be unpadded or preceded by spaces.
TIMESTAMP_PATTERN = r"^ *(\d{4}- *\d{1,4}- *\d{1,4} +\d{1,4}: *\d{1,4}: *\d{1,4})(?!\d)"


def extract_timestamp(time_text: Column) -> Column:
    """Extract the leading ``Y-M-D h:m:s`` without fraction or offset; empty if none matches."""
    return regexp_extract(time_text, TIMESTAMP_PATTERN, 1)


def parse_wall_clock(ts_str: Column) -> Column:
    """Parse an ``extract_timestamp`` result as a wall-clock time, or return null if it is empty.

    Out-of-range components roll over: ``2024-2-30 24:0:0`` becomes 2 March. Nearly all timestamps
    can be cast directly; only the rest fall back to the more expensive calendar arithmetic.
    """
    components = _timestamp_components(ts_str)
    year, month, day, hour, minute, second = (components[index] for index in range(6))
    year_start = make_date(year, lit(1), lit(1)).cast("timestamp_ntz")
    elapsed = make_interval(
        months=month - 1, days=day - 1, hours=hour, mins=minute, secs=second
    )
    return when(
        ts_str != "", coalesce(ts_str.try_cast("timestamp_ntz"), year_start + elapsed)
    )


def is_rolled_over(time_text: Column, wall_clock: Column) -> Column:
    """Check whether any timestamp component rolled over during parsing; null if parsing failed."""
    extractors = (F.year, F.month, F.day, F.hour, F.minute, F.second)
    parsed = array(*(extract(wall_clock) for extract in extractors))
    ts_str = extract_timestamp(time_text)
    rollover = ts_str.try_cast("timestamp_ntz").isNull() & (
        parsed != _timestamp_components(ts_str)
    )
    return when(wall_clock.isNotNull(), rollover)


def wall_clock_to_ms(wall_clock: Column, tz: str = UTC) -> Column:
    """Convert a whole-second wall-clock time in ``tz`` to epoch milliseconds.

    Times in a DST gap or overlap are interpreted as standard time.
    """
    local_ms = (wall_clock - _epoch()).cast("long") * SECOND_MS
    if tz == UTC:
        return local_ms
    # Spark resolves an ambiguous time to its first (DST) occurrence. The next day's offset gives
    # the second occurrence, and is used whenever it round-trips to the same wall-clock time.
    candidate_ms = _from_zone(local_ms + DAY_MS, tz) - DAY_MS
    round_trips = _to_zone(candidate_ms, tz) == local_ms
    return when(round_trips, candidate_ms).otherwise(_from_zone(local_ms, tz))


def utc_timestamp_to_ms(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch milliseconds, flooring sub-millisecond fractions."""
    microsecond = expr("INTERVAL '0.000001' SECOND")
    return floor_div(call_function("div", timestamp - _epoch(), microsecond), 1000)


def ms_to_wall_clock(ts_ms: Column, tz: str = UTC) -> Column:
    """Return the wall-clock time in ``tz``, floored to the second; null outside Spark's range."""
    local_ms = ts_ms if tz == UTC else _to_zone(ts_ms, tz)
    wall_clock = _epoch() + expr("INTERVAL '1' SECOND") * floor_div(local_ms, SECOND_MS)
    return when(ts_ms.between(-_MAX_CALENDAR_MS, _MAX_CALENDAR_MS), wall_clock)


def format_wall_clock(wall_clock: Column, date_separator: str = "-") -> Column:
    """Format a whole-second wall-clock time as ``yyyy-MM-dd HH:mm:ss`` using ``date_separator``."""
    text = wall_clock.cast("string")
    # Spark adds a sign to years before 0 and after 9999. Keep the minus sign and drop the plus.
    formatted = translate(text, "-+", date_separator)
    before_year_zero = wall_clock < expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'")
    return when(before_year_zero, overlay(formatted, lit("-"), 1)).otherwise(formatted)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact floor division, including for negative values such as pre-1970 timestamps."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "int"
    )


def day_number(ts_ms: Column) -> Column:
    """Convert epoch milliseconds to whole days since 1970-01-01 UTC."""
    return floor_div(ts_ms, DAY_MS)


def hour_number(ts_ms: Column) -> Column:
    """Convert epoch milliseconds to whole hours since 1970-01-01 UTC."""
    return floor_div(ts_ms, HOUR_MS)


def week_start_day(epoch_day: Column) -> Column:
    """Round an epoch day down to the Monday of its week."""
    return epoch_day - pmod(epoch_day + 3, lit(7))


def day_to_date(epoch_day: Column) -> Column:
    """Convert an epoch day to a date."""
    return date_from_unix_date(epoch_day.cast("int"))


def hour_start(ts_ms: Column) -> Column:
    """Round epoch milliseconds down to the start of the hour."""
    return ts_ms - pmod(ts_ms, lit(HOUR_MS))


def hour_of_day(ts_ms: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return pmod(hour_number(ts_ms), lit(24))


def instant_ms(text: str) -> int:
    """Parse an ISO 8601 date or datetime to epoch milliseconds, defaulting to UTC."""
    dt = datetime.fromisoformat(text)
    dt = dt.replace(tzinfo=dt.tzinfo or timezone.utc)
    return (dt - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(milliseconds=1)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _timestamp_components(ts_str: Column) -> Column:
    return split(ts_str, "[-: ]+").cast("array<int>")


def _from_zone(local_ms: Column, tz: str) -> Column:
    return unix_millis(to_utc_timestamp(timestamp_millis(local_ms), tz))


def _to_zone(ts_ms: Column, tz: str) -> Column:
    return unix_millis(from_utc_timestamp(timestamp_millis(ts_ms), tz))

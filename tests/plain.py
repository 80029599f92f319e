"""Pure-Python reference implementation of log parsing, to check the Spark code independently."""

import bz2
import gzip
import re
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from tests.helpers import read_table_rows

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
EPOCH = datetime(1970, 1, 1)

_TIMESTAMP_PATTERN = re.compile(
    r" *([0-9]+)- *([0-9]+)- *([0-9]+) +([0-9]+): *([0-9]+): *([0-9]+)"
)
_DAYS_IN_400_YEARS = 146_097


def split_fields(line):
    fields = (line or "").split("\t")
    while fields and not fields[-1]:
        fields.pop()
    return fields


def subscriber_key(line):
    fields = split_fields(line)
    return fields[1] if len(fields) > 1 else "Error_Record"


def day_key(line):
    fields = split_fields(line)
    if len(fields) < 3 or set(fields[2]) == {" "}:
        return "Error_Record"
    return fields[2].partition(" ")[0]


def event_ms(line):
    """Parse the line's timestamp as UTC and return epoch milliseconds, or ``None`` if invalid."""
    fields = split_fields(line)
    match = _TIMESTAMP_PATTERN.match(fields[2]) if len(fields) > 2 else None
    if not match or len(match[1]) != 4 or max(map(len, match.groups())) > 4:
        return None
    year, month, day, hour, minute, second = map(int, match.groups())
    year, month_index = divmod(year * 12 + month - 1, 12)
    cycles, year_in_cycle = divmod(year - 2000, 400)
    month_start_offset = date(2000 + year_in_cycle, month_index + 1, 1) - EPOCH.date()
    days = cycles * _DAYS_IN_400_YEARS + month_start_offset.days + day - 1
    return (((days * 24 + hour) * 60 + minute) * 60 + second) * 1000


def wall_clock(ms):
    return EPOCH + timedelta(milliseconds=ms)


def local_to_epoch_ms(local_ms, tz):
    """Convert local time to epoch ms, using the smaller UTC offset (standard time) if ambiguous."""
    local_time = wall_clock(local_ms).replace(tzinfo=ZoneInfo(tz))
    offset = min(local_time.replace(fold=fold).utcoffset() for fold in (0, 1))
    return local_ms - offset // timedelta(milliseconds=1)


def events(dataset):
    """Return the subscriber key and event time of each loadable log line in the dataset."""
    parsed = (
        (row["line"], event_ms(row["line"]))
        for row in read_table_rows(dataset, "log_lines")
    )
    return [(subscriber_key(line), ms) for line, ms in parsed if ms is not None]


def read_raw_lines(dataset):
    """Yield the file path and text of each line in the dataset's non-hidden raw files."""
    decompressors = {"gz": gzip.decompress, "bz2": bz2.decompress}
    for row in read_table_rows(dataset, "log_files"):
        path = row["file_path"]
        if not any(segment[0] in "_." for segment in path.split("/")):
            body = decompressors.get(path.rpartition(".")[2], bytes)(row["body"])
            for line in body.removeprefix(b"\xef\xbb\xbf").splitlines():
                yield path, line.decode(errors="replace")

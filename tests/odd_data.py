"""Generate a small dataset with a high proportion of edge cases.

All data is synthetic, including the intentionally malformed lines and bytes.
"""

import bz2
import gzip
import random
from datetime import date, datetime, timedelta

from tests import plain

HOT = "HOT"
KEYS = [
    *(
        "A",
        "a",
        " A",
        '"A"',
        "A ",
        "B",
        "b",
        "M",
        "",
        '""',
        "*",
        "null",
        "\\N",
        "Error_Record",
    ),
    *("é", "É", "e\u0301", "Ａ", "\U0001f600", "k\u2028", "k\x00", "x" * 300),
    *(f"S{number:02d}" for number in range(12)),
]
EDGE_CASE_TIMES = [
    *(
        "",
        " ",
        "   ",
        "n/a",
        "未知",
        "2024-03-01",
        "2024-03-01 10:00",
        "2024-03-01\u300010:00:00",
    ),
    *("2024/03/01 10:00:00", "2024-03-01T10:00:00", "2024/03/02T11:00:00 Tue", "*"),
    *(
        "2024-2-30 24:0:0",
        "2024-00-00 00:00:00",
        "2024-02-29 23:59:60",
        " 2024-3-1  1: 2: 3Z",
    ),
    *(
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "2024-03-01 10:00:00001",
        "24-03-01 10:00:00",
    ),
    *(
        "1969-12-31 23:59:59.0",
        "1969-12-31 23:10:00",
        "1970-01-01 00:20:00",
        "2036-02-07 06:28:16",
    ),
]
MALFORMED_LINES = [
    None,
    "",
    " ",
    "\t\t",
    "7\t",
    "8\tB",
    "9\tB\t\t",
    "id\tsubscriber\tevent_time",
]

_START = datetime(2024, 2, 26)


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    log_rows = _generate_log_lines(rng)
    cells = _generate_history_cells(rng, [row[-1] for row in log_rows])
    return {
        "log_lines": log_rows,
        "log_files": _generate_log_files(rng),
        "history_cells": cells,
        "history_ranges": [
            (9, ""),
            (2, "B"),
            (7, HOT),
            (4, "HOT0"),
            (1, "I"),
            (5, "Ａ"),
        ],
        "history_requests": _generate_requests(rng, cells),
        "report_lines": _generate_report_lines(rng),
    }


def _random_key(rng):
    return HOT if rng.random() < 1 / 3 else rng.choice(KEYS)


def _random_timestamp(rng):
    """Return a time on or one second after a half hour, to produce ties and boundary cases."""
    day_offset = rng.choice([0, 1, 2, 3, 4, 11, 12, 13, 21, 30])
    return _START + timedelta(
        day_offset, rng.choice([0, 0, 1]), minutes=30 * rng.randrange(-4, 5)
    )


def _random_log_line(rng, event_time):
    sample = rng.random()
    if sample < 0.06:
        return rng.choice(MALFORMED_LINES)
    time = (
        rng.choice(EDGE_CASE_TIMES)
        if sample < 0.25
        else f"{event_time}{rng.choice(['.0', '.0', ''])}"
    )
    suffix = rng.choice(["", "\t", "\t\t", "\tsms\t\t1", '\t"a\\b", T/ü\u0085'])
    line = f"{rng.randrange(4)}\t{_random_key(rng)}\t{time}{suffix}"
    return line.replace("\t", ",") if sample > 0.97 else line


def _generate_log_lines(rng):
    rows = [(1, "marked.log", None, "\ufeff1\tM\t2024-02-26 00:00:00")]
    for _ in range(1200):
        event_time = _random_timestamp(rng)
        batch_id = rng.choice([-2, 1, 2, 2**40])
        delay = rng.choice(
            [timedelta(seconds=-5), timedelta(1), timedelta(1, microseconds=1)]
        )
        arrival_time = None if rng.random() < 0.1 else event_time + delay
        rows.append(
            (
                batch_id,
                f"node {rng.randrange(60)}/{batch_id}.log",
                arrival_time,
                _random_log_line(rng, event_time),
            )
        )
    rows += [
        (1, "burst.log", None, f"0\t{HOT}\t2024-03-05 23:58:{n}") for n in range(130)
    ]
    rows += [
        (2, f"copy{n % 3}.log", None, f"5\t{HOT}\t2024-02-27 08:00:00")
        for n in range(300)
    ]
    rows += [(1, "stuck.log", None, f"{n}\tB\t1970-01-01 00:00:00") for n in range(60)]
    rows += [(1, "blank.log", datetime(2024, 4, 3), None), (7, "blank.log", None, "")]
    rows += [
        (1, "early.log", datetime(1969, 12, 31, 23, 50, 0, 500), "1\tA\t1970-1-1 0:0:0")
    ]
    return [(3 * index - 9, *row) for index, row in enumerate(rows)]


def _generate_log_files(rng):
    def make_body(num_lines):
        lines = (
            _random_log_line(rng, _random_timestamp(rng)) or ""
            for _ in range(num_lines)
        )
        return "".join(
            line + rng.choice(["\n", "\r\n", "\r"]) for line in lines
        ).encode()

    bom = b"\xef\xbb\xbf"
    hot_key_body = "\n".join(
        f"1\t{HOT}\t1988-07-01 10:00:{second}" for second in range(120)
    ).encode()
    visible_files = {
        "east/a.log": bom
        + make_body(80)
        + b"1\tk\xff\xe2\x82\t2024-03-01 10:00:00\t\xf0\x90",
        "east/a copy+1%20.log.gz": gzip.compress(bom + make_body(80)),
        "east/deep/er/b.log.gz": gzip.compress(make_body(20))
        + gzip.compress(make_body(20)),
        "east/day=3/c.txt": make_body(20),
        "w[e]st {1,2}/d*.log.bz2": bz2.compress(bom + make_body(80)),
        "w[e]st {1,2}/e.gz": gzip.compress(hot_key_body),
        "nörth/日志": make_body(20) + b"\n\n",
        "nörth/empty": b"",
        "nörth/only-mark": bom,
    }
    hidden_paths = [
        "east/_f.gz",
        "east/.g.bz2",
        "east/_tmp/h.log",
        "east/_i=1.gz",
        "_old/j.gz",
    ]
    return [
        *visible_files.items(),
        *((path, b"1\thidden\tnot an archive\n") for path in hidden_paths),
    ]


def _generate_history_cells(rng, log_lines):
    cells = []
    for _ in range(900):
        line = (
            rng.choice(log_lines)
            if rng.random() < 0.2
            else _random_log_line(rng, _random_timestamp(rng))
        )
        ts_ms = plain.event_ms(line)
        if ts_ms is None or rng.random() < 0.05:
            ts_ms = rng.choice(
                [-1, -1001, 999, 1701388799999, 1701388800000, 1709280000000]
            )
        column = (
            ("f", "q") if rng.random() < 0.85 else rng.choice([("m", ""), ("m", "q")])
        )
        value = (
            line or "" if column == ("f", "q") else rng.choice(["", "two\nlines", "é"])
        )
        key = plain.subscriber_key(line) if rng.random() < 0.95 else _random_key(rng)
        cells.append((key, *column, ts_ms, value, rng.choice([-1, 3, 4, 10])))
    cells += [
        (HOT, "f", "q", 1705000000000 + n * 7 * plain.HOUR_MS, "old", 3)
        for n in range(90)
    ]
    return cells + cells[:40] + [(HOT, "f", "q", 1705000000000, "copy", 4)] * 200


def _generate_requests(rng, cells):
    def random_bound():
        return rng.choice([None, rng.choice(cells)[3], rng.choice(cells)[3] + 1])

    rows = []
    for _ in range(150):
        kind = rng.choice(["read", "read", "read", "read", "READ", None])
        key = rng.choice([_random_key(rng)] * 8 + [None, "unknown"])
        rows.append(
            (
                kind,
                key,
                random_bound(),
                random_bound(),
                rng.choice([None, -1, 0, 1, 3, 150, 2**31 - 1]),
            )
        )
    rows += [
        ("erase", rng.choice([*KEYS, None]), random_bound(), random_bound(), 0)
        for _ in range(25)
    ]
    rows += [
        ("erase", HOT, 1705000000000, 1705000000000 + n * plain.DAY_MS, None)
        for n in (0, 2, 9)
    ]
    rows += [("read", HOT, -(2**63), 2**63 - 1, 2), ("read", HOT, None, -(2**63), 2)]
    rows_with_ids = [(request_id, *row) for request_id, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::7]


def _generate_report_lines(rng):
    malformed_lines = [
        None,
        "",
        "k",
        "k\t1.0",
        "k\t 1",
        "k\t1\u0085",
        f"k\t{2**63}",
        "k\t٣",
    ]
    weeks = [0, 0, 1, 1, 2, 4, 5, 5, 3, 3, 0, 1, 2, 4, 5, 6]
    rows = []
    for run_id, week in enumerate(weeks):
        for kind in ["subscriber", "day"][: 1 if run_id % 5 == 4 else 2]:
            counts = [rng.randrange(-1, 6) for _ in range(rng.choice([1, 8, 40]))]
            if run_id % 2:
                counts = [9, 4, 4, 0]
            formats = ["{}", "{:+}", "{:03}", "{}\tmore"]
            lines = [
                f"{_random_key(rng)}\t{rng.choice(formats).format(count)}"
                for count in counts
            ]
            if run_id >= len(malformed_lines) and kind == "subscriber":
                lines.insert(1, malformed_lines[run_id - len(malformed_lines)])
            rows += [
                (run_id, kind, date(2023, 9, 18) + timedelta(weeks=week), x)
                for x in lines
            ]
    rows.append((99, "day", date(2023, 9, 18), "nothing good"))
    # Vary the ID gaps widely so adjacent lines fall in either the same block or distant blocks.
    line_id, rows_with_ids = -(2**42), []
    for row in rows:
        line_id += rng.choice([1, 1, 1, 2**17, 2**41])
        rows_with_ids.append((line_id, *row))
    rng.shuffle(rows_with_ids)
    return rows_with_ids

"""Small input tables dense in edge cases: nulls, duplicates, ties, boundary values and unusual strings.

All data, including the deliberately corrupted text, is synthetic.
"""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

from lanewise.schemas import FEED_FIELDS, FEED_HEADER
from tests.support import write_tables

COMMON_CODES = ["A-B", "B-C", "C-A", "C-D", "A-D"]
EDGE_CASE_CODES = [
    None,
    "",
    " ",
    "a-b",
    " A-B",
    "A-B ",
    "A-BB",
    "A-",
    "-",
    "A-B-C",
    "D-D",
    "X-Y",
    "Y-X",
    "\xe9-B",
]
EDGE_CASE_CODES += [
    "e\u0301-B",
    "\U0001f697-B",
    "\uff21-B",
    'Q"-,\\',
    "L" * 100,
    "N\n-B",
    "\xdf-B",
    "#-B",
    "null",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "Ring Road",
    " Ring Road ",
    'the "old" way, lanes 1\\2',
    "two\nlines",
    "cr\rlf\r\n",
]
EDGE_CASE_TEXTS += [
    '"',
    "\\",
    "\uff21",
    "\U0001f697",
    "\t",
    "#1",
    "NULL",
    "\ufeffmark",
    "x" * 200,
    '\\"',
    ",",
]
FLAGS = ["N", "N", "N", "Y", "Y", None, "", " ", "y", " N", "Y\t", "\xdf", "\xe9"]
FLAGS += ['gauge says "wet"', "drizzle, clearing"]

DATE_TEXTS = [
    None,
    "",
    " ",
    "pending",
    "2024-02-30",
    "2024-02-29",
    "2023-02-29",
    "2024-1-15",
    "0000-01-01",
]
DATE_TEXTS += [
    "0001-01-01",
    " 2024-01-15 ",
    "\t2024-01-15",
    "2024-01-15T08:00",
    "2024-01-155",
]
DATE_TEXTS += ["2024/01/15", "15/01/2024", "20240115"]
DATE_TEXTS += [
    "1582-10-10",
    "9999-12-31",
    "2024-01-1\u0665",
    "2024-13-01",
    "+2024-01-15",
    "31/04/2024",
    "2024-03-10",
]
TIME_TEXTS = [
    None,
    "",
    "08:10",
    "8:10:05",
    "24:00:00",
    "23:59:60",
    "08:10:05.5",
    " 08:10:05",
    "02:30:00",
    "23:59:59",
]
NUMBER_TEXTS = [
    None,
    "",
    " ",
    "25.0",
    " 25",
    "25 ",
    "+7",
    "-1",
    "0",
    "-0",
    "007",
    "1e2",
    ".5",
    "5.",
    "1.005",
    "-1.005",
]
NUMBER_TEXTS += [
    "999.994",
    "999.995",
    "2147483647",
    "2147483648",
    "-2147483648",
    "9" * 45,
    "0" * 45 + "1",
]
NUMBER_TEXTS += [
    "NaN",
    "1,5",
    "\u0665",
    "0." + "9" * 45,
    "9223372036854775807",
    "9223372036854775808",
    "1_0",
]

FIRST_DAY = dt.date(2023, 12, 1)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    traffic = _generate_traffic(rng)
    return write_tables(
        output_dir,
        traffic=traffic,
        routes=_generate_routes(rng),
        route_edits=_generate_edits(rng),
        traffic_feed=_generate_feed(rng),
        landed_lines=_generate_landed_lines(rng),
        feed_downloads=_generate_downloads(rng),
        known_incidents=_generate_incidents(rng),
    )


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.15
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_time(rng: random.Random) -> str:
    hour = rng.choice([0, 0, 1, 2, 7, 8, 8, 9, 10, 14, 21, 22, 23, 23, 3])
    return f"{hour:02d}:{rng.choice(['00:00', '00:01', '59:59'])}"


def _generate_traffic(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(2500):
        day = FIRST_DAY + dt.timedelta(rng.choice([*range(9), *range(10, 39), 45]))
        time = _random_time(rng)
        duration = rng.choice([10, 10, 11, 12]) * (
            2 if time[:2] in ("00", "08", "23") else 1
        )
        weather = [
            _maybe_edge_case(
                rng, rng.choice([18, 18.5, 21]), [None, None, 0, -999.99], 0.5
            )
            for _ in range(3)
        ]
        rows.append(
            (
                _maybe_edge_case(
                    rng, day, [None, "2024-03-10", "2023-11-05", "1969-12-31"], 0.05
                ),
                _maybe_edge_case(
                    rng,
                    time,
                    [
                        None,
                        f"{time}.999999",
                        "1969-12-31 23:59:59.5",
                        "2024-03-10 02:30:00",
                    ],
                ),
                _maybe_edge_case(rng, rng.choice(COMMON_CODES), EDGE_CASE_CODES, 0.25),
                _maybe_edge_case(rng, duration, [None, None, 0, -1, 15, 30], 0.1),
                _maybe_edge_case(
                    rng, 10, [None, 0, -1, 11, 11.01, 0.01, 99999999.99], 0.3
                ),
                *weather,
                rng.choice(FLAGS),
                _maybe_edge_case(rng, 80, [None, None, 999999.99, 0.1], 0.5),
            )
        )
    boundary_rows = [
        ("2023-12-05", "08:00:00", "X-Y", duration, 1)
        for duration in (2**31 - 1, 2**31 - 1, -(2**31))
    ]
    return rows + rng.sample(rows, 200) + boundary_rows + [(), ()]


def _generate_routes(rng: random.Random) -> list[tuple]:
    codes = (
        COMMON_CODES[:4] + COMMON_CODES[:2] + rng.sample(EDGE_CASE_CODES, 14) + [None]
    )
    stations = ["North", "North", "North", "", "north", None]
    rows = [
        (code, *(rng.choice(EDGE_CASE_TEXTS) for _ in range(3)), rng.choice(stations))
        for code in codes
    ]
    unused_routes = [
        (f"U{n}-U{n + 1}", text, text, text, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return (
        rows
        + rows[:2]
        + unused_routes
        + [("C-A", "n" * 500, "s" * 200, "m" * 1000, "w" * 500), (), ()]
    )


def _generate_edits(rng: random.Random) -> list[tuple]:
    rows = []
    for edit_id in rng.sample(range(-50, 1000), 200):
        day = FIRST_DAY + dt.timedelta(rng.choice([0, 3, 3, 4, 20, 60]))
        edited_at = (
            f"{day} {_random_time(rng)}{rng.choice(['', '', '.000001', '.999999'])}"
        )
        code = _maybe_edge_case(rng, rng.choice(COMMON_CODES), EDGE_CASE_CODES, 0.3)
        is_deleted = rng.random() < 0.25
        label = rng.choice([None, "", "One", "Two", "Ring Road"])
        rows.append((edit_id, edited_at, is_deleted, code, label, "s" * 201))
    return rows


def _generate_fields(rng: random.Random) -> list[str | None]:
    day = rng.choice(
        [
            "2024-01-05",
            "2024-01-08",
            "2024-01-09",
            "2024-01-11",
            "2024-01-15",
            "2024-01-15",
        ]
    )
    numbers = [
        _maybe_edge_case(rng, rng.choice(["10", "15", "30"]), NUMBER_TEXTS)
        for _ in range(6)
    ]
    code = _maybe_edge_case(rng, rng.choice(COMMON_CODES), EDGE_CASE_CODES)
    date = _maybe_edge_case(rng, day, DATE_TEXTS)
    time = _maybe_edge_case(rng, _random_time(rng), TIME_TEXTS)
    return [date, time, code, *numbers[:5], rng.choice(FLAGS), numbers[5]]


def _generate_feed(rng: random.Random) -> list[tuple]:
    readings = [_generate_fields(rng) for _ in range(900)]
    readings += [
        ["2024-01-15", text, text, text, text, text, text, text, text, text]
        for text in EDGE_CASE_TEXTS
    ]
    readings += [
        ["2024-01-15\n", "08:00:00\n", "A-B", "25\n", "1.5\n"],
        [],
        *rng.sample(readings, 100),
    ]
    arrival_times = [
        "2024-01-09 01:59:59.999999",
        "2024-01-09 02:00:00",
        "2024-01-10 00:00:00",
        "2024-01-16 02:00:00",
    ]
    return [
        (line_id, rng.choice(arrival_times), *fields)
        for line_id, fields in enumerate(readings, -5)
    ]


def _generate_csv_line(rng: random.Random) -> str:
    fields = (_generate_fields(rng) + ["extra"])[
        : _maybe_edge_case(rng, 10, [1, 3, 4, 9, 11])
    ]
    texts = [(field or "").replace("\n", "") for field in fields]
    quoted = [
        _quote(text) if set(text) & set('",') or rng.random() < 0.05 else text
        for text in texts
    ]
    return _maybe_edge_case(
        rng,
        ",".join(quoted),
        ["", "  ", "\t", FEED_HEADER, "," * 9, '""', "#note"],
        0.08,
    )


def _quote(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def _generate_landed_lines(rng: random.Random) -> list[tuple]:
    rows = [
        (7, "2024-01-11", 1, FEED_HEADER),
        (8, "2024-01-18", 2, _generate_csv_line(rng) + ",x"),
        (9, "2024-03-01", 1, ""),
    ]
    for file_id, (day, header) in enumerate(
        [("2024-01-08", FEED_HEADER), ("2024-01-08", "Date"), ("2024-01-09", "")]
    ):
        rows += [
            (file_id, day, n, line)
            for n, line in enumerate(
                [header, *(_generate_csv_line(rng) for _ in range(150))], 1
            )
        ]
    rng.shuffle(rows)
    return rows


def _generate_downloads(rng: random.Random) -> list[tuple]:
    headers = [FEED_HEADER] * 3 + [
        '"date",time,"a,b",,date,time',
        "Date,time",
        ",".join(reversed(FEED_FIELDS)),
        "date",
    ]
    bodies = [
        None,
        "",
        "\ufeff",
        "\n\r\n",
        " ",
        FEED_HEADER,
        "<html>\n</html>",
        "n,d,t\n1,2024-01-15,08:00:00\n-2,,",
    ]
    for header in headers * 3:
        line_ending = rng.choice(["\n", "\r\n"])
        prefix = rng.choice(["", "\ufeff", line_ending, "\ufeff" + line_ending])
        lines = [
            prefix + header,
            *(_generate_csv_line(rng) for _ in range(rng.choice([2, 40]))),
        ]
        bodies.append(line_ending.join(lines) + rng.choice(["", line_ending, "\r"]))
    responses = [(200, "text/csv", body) for body in bodies]
    responses += [
        (status, content_type, bodies[-5])
        for status in (399, 400)
        for content_type in (None, "Text/HTML", "text/html; x")
    ]
    fetched_at = "2024-01-16 06:00:00"
    return [
        (n, f"https://feeds.example.invalid/{n % 9}", fetched_at, *response)
        for n, response in enumerate(responses)
    ]


def _generate_incidents(rng: random.Random) -> list[tuple]:
    rows = []
    for incident_id in range(120):
        day = FIRST_DAY + dt.timedelta(rng.randrange(40))
        start, end = (
            f"{day + dt.timedelta(days)} {_random_time(rng)}"
            for days in (0, rng.choice([0, 0, 1]))
        )
        edge_case_ends = [None, start, start, "9999-12-31 23:59:59"]
        bounds = _maybe_edge_case(rng, start, [None, f"{start}.5"]), _maybe_edge_case(
            rng, end, edge_case_ends
        )
        rows.append(
            (
                incident_id,
                _maybe_edge_case(rng, rng.choice(COMMON_CODES), EDGE_CASE_CODES),
                *bounds,
                rng.choice(EDGE_CASE_TEXTS),
            )
        )
    return rows

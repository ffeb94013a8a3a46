"""A small test dataset covering the edge cases allowed by the tables' loose constraints.

All rows, including the malformed JSON and CSV text, are synthetic.
"""

import json
import math
import random
from datetime import date, timedelta

from sunloom.measures import MEASURES
from sunloom.sources import tables
from tests.support import utc

GRIDS = (-7, 1, 2)
FIRST_DAY = date(2025, 10, 25)
LAST_DAY = date(2025, 10, 26)
REGIONS = (
    "Île",
    "île",
    "Île ",
    "I\N{COMBINING CIRCUMFLEX ACCENT}le",
    "",
    "\N{FULLWIDTH TILDE}",
    "\N{SUNRISE}",
    None,
)
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, -8.0, 0.0, 1_450.0, 250_000.0)
BAD_TIMES = (
    None,
    "",
    "2025-10-25",
    "2025-10-32T10:00",
    "2025-10-25T10:61",
    "25/10/2025 10h00",
    "now",
    7,
)
EDGE_CASE_JSON_VALUES = (None, "12", "NaN", True, [1], {"value": 1}, -3, 1e6)
EDGE_CASE_TEXT_VALUES = (
    "",
    "ND",
    "-",
    "NaN",
    "inf",
    " 12 ",
    "12,5",
    "12d",
    "0x10",
    "+3.",
    "-.5",
    "1.5E-4",
    " N/A",
)
MALFORMED_BODIES = (
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    "17",
    '{"error": true}',
    '{"a": 1} x',
    "{'a': 1}",
    '{"a": [1',
)


def _maybe_edge_case(
    rng: random.Random, default, edge_cases, probability: float = 0.15
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_time_text(rng: random.Random):
    timestamp = utc("2025-10-24T20:00") + timedelta(minutes=30 * rng.randrange(70))
    time_format = rng.choice(
        ["%Y-%m-%dT%H:%M", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S.250"]
    )
    offset = rng.choice(["", "Z", "+02:00", "+01", "-0330"])
    return _maybe_edge_case(rng, timestamp.strftime(time_format) + offset, BAD_TIMES)


def _random_json_value(rng: random.Random):
    return _maybe_edge_case(rng, rng.randrange(2_000) / 4, EDGE_CASE_JSON_VALUES)


def _make_payloads(rng: random.Random, make_body, endpoints: list[list[str]]) -> list:
    bodies = [
        json.dumps(make_body(rng), indent=rng.choice([None, 1])) for _ in range(24)
    ]
    bodies += [
        bodies[0] + "}",
        bodies[1] + "," + bodies[1],
        bodies[2][:-1],
        f" \n{bodies[3]}\n",
        *MALFORMED_BODIES,
    ]
    periods = [
        (FIRST_DAY, LAST_DAY),
        (FIRST_DAY, FIRST_DAY),
        (LAST_DAY, LAST_DAY),
        (LAST_DAY, FIRST_DAY),
    ]
    rows = []
    for payload_id, body in enumerate(bodies):
        fetched_at = utc("2025-10-24T10:00:00.5") + timedelta(days=rng.randrange(2))
        period = rng.choice(periods)
        endpoint = rng.choice(endpoints)
        rows.append(
            (payload_id, rng.choice([*GRIDS, 3]), *period, *endpoint, fetched_at, body)
        )
    return rows


def _make_file_lines(
    rng: random.Random, columns: list[str], separator: str, generators: dict
) -> list[tuple[int, str]]:
    header = separator.join(columns)
    lines = [(1, rng.choice(["", "\N{BYTE ORDER MARK}"]) + header)]
    for line_no in rng.sample(range(2, 90), 80):
        fields = [
            (
                generators[name]()
                if name in generators
                else _maybe_edge_case(
                    rng, rng.randrange(4_000) / 4, EDGE_CASE_TEXT_VALUES
                )
            )
            for name in columns
        ]
        line = separator.join("" if field is None else str(field) for field in fields)
        malformed_lines = [
            "",
            "  ",
            header,
            header + separator,
            line + separator,
            line.rpartition(separator)[0],
        ]
        lines.append((line_no, _maybe_edge_case(rng, line, malformed_lines)))
    return lines


def _make_export_lines(rng: random.Random) -> list:
    columns = ["Région", "Date", "Date - Heure", "Consommation (MW)", "Solaire (MW)"]
    generators = {
        "Région": lambda: rng.choice([*REGIONS, "ND", '"Sud']),
        "Date - Heure": lambda: _random_time_text(rng),
    }
    headers = [
        columns,
        columns[::-1],
        ["Code", *columns, "Solaire (MW)"],
        columns,
        columns[1:-1],
        columns[2:],
    ]
    files = [_make_file_lines(rng, header, ";", generators) for header in headers]
    files += [files[0][1:], files[0][:1], files[4][:1], [(1, "")]]
    return [
        (file_id, line_no, GRIDS[file_id % 3], text)
        for file_id, file in enumerate(files)
        for line_no, text in file
    ]


def _make_dataset_lines(rng: random.Random) -> list:
    columns = ["timestamp", *MEASURES]
    editions = ["origin", "corrected", "corrected", "Corrected, 100%25 *", ""]
    rows = []
    for file_id in range(12):
        header = [columns, columns[::-1], columns, columns[:-1]][file_id % 4]
        for line_no, text in _make_file_lines(
            rng, header, ",", {"timestamp": lambda: _random_time_text(rng)}
        ):
            rows.append(
                (file_id, line_no, GRIDS[file_id % 3], editions[file_id % 5], text)
            )
    return [
        *rows,
        (20, 1, 9, "origin", ",".join(columns)),
        (20, 2, 9, "origin", "2025-05-01 09:00:00+00:00"),
    ]


def _make_feed(
    rng: random.Random, series: list, scales: list[int], statuses: tuple = ((),)
) -> list:
    rows = []
    for reading_id in range(600):
        measured_at = utc("2025-09-01T00:00") + timedelta(
            minutes=15 * rng.randrange(260)
        )
        measured_at += timedelta(microseconds=_maybe_edge_case(rng, 0, [1, -1]))
        delay = timedelta(
            minutes=_maybe_edge_case(
                rng, 5, [-5, 0, 120, 121, 1_440, 1_441, 4_000], 0.4
            )
        )
        values = [
            _maybe_edge_case(rng, rng.randrange(4 * scale) / 4, EDGE_CASE_NUMBERS, 0.25)
            for scale in scales
        ]
        key = [
            rng.choice(GRIDS),
            rng.choice(series),
            _maybe_edge_case(rng, measured_at, [None], 0.05),
        ]
        rows.append(
            (
                reading_id * 2**40 - 5,
                *key,
                *values,
                *rng.choice(statuses),
                measured_at + delay,
            )
        )
    return rows + rng.choices(rows, k=60) + rows[:1] * 300


def _make_regional_feed(rng: random.Random) -> list:
    rows = _make_feed(
        rng, list(REGIONS), [2_000, 9_000], (("final",), ("revised",), (None,))
    )
    arrived_at = utc("2025-09-02T00:00")
    return rows + [
        (
            1,
            5,
            "before the epoch",
            utc("1969-12-30T22:30"),
            1.0,
            None,
            None,
            arrived_at,
        ),
        (
            2,
            5,
            "before the epoch",
            utc("1970-01-02T01:10"),
            52.0,
            None,
            None,
            arrived_at,
        ),
        (3, 6, "never measured", arrived_at, None, math.nan, None, arrived_at),
    ]


def _history(rng: random.Random) -> list:
    def random_measures():
        scales = (20_000, 1_300, 900, 500, 20_000, 90_000)
        return [
            _maybe_edge_case(rng, rng.randrange(4 * scale) / 4, EDGE_CASE_NUMBERS, 0.08)
            for scale in scales
        ]

    hours = [utc("2025-08-29T00:00") + timedelta(hours=hour) for hour in range(110)]
    rows = [
        (grid, hour, *random_measures())
        for grid in GRIDS
        for hour in rng.sample(hours, 100)
    ]
    rows += [(3, hour, *[0.0] * 6) for hour in hours]
    rows += [
        (7, hour, 10.0 * hour.hour * (hour.day != 31), 1.0 * hour.hour, *[1.0] * 4)
        for hour in hours
    ]
    rows += [(4, hour, *[None] * 6) for hour in hours[:3]]
    rows += [(6, hour, None, *random_measures()[1:]) for hour in hours[:30]]
    return [*rows, (5, utc("1969-12-31T23:00"), 1e-7, 2.0, 3.0, 4.0, 0.1 + 0.2, 1e12)]


def _make_parks() -> list:
    positions = [
        (45.0, 4.0),
        (4.0, 45.0),
        (None, 4.0),
        (math.nan, 4.0),
        (-44.5, -170.0),
        (120.0, 44.0),
        (44.0, 4.0),
    ]
    return [
        (park_id, GRIDS[park_id % 3], *position)
        for park_id, position in enumerate(positions, 1)
    ] + [(9, 8, 1.0, 1.0)]


def _make_runs(rng: random.Random) -> list:
    edge_case_dates = [
        None,
        "",
        "2025-02-30",
        "2025-10-5",
        " 2025-10-25",
        "2025-10-25\n",
        "2025-06-01",
        "2025-08-30",
    ]
    rows = []
    for run_id in range(150):
        start, end = (
            _maybe_edge_case(
                rng, str(rng.choice([FIRST_DAY, LAST_DAY])), edge_case_dates, 0.25
            )
            for _ in range(2)
        )
        output_format = _maybe_edge_case(
            rng, rng.choice(["csv", "json", None]), ["", "CSV"], 0.1
        )
        requested_at = utc("2025-10-25T23:30") + timedelta(hours=rng.randrange(60))
        rows.append(
            (
                run_id,
                rng.choice([*GRIDS, 3, 77]),
                requested_at,
                start,
                end,
                output_format,
            )
        )
    return [*rows, (500, 1, utc("2025-10-26T08:00"), "1960-01-01", "9999-12-31", None)]

"""Small input tables of edge-case rows. All data, including the malformed text, is synthetic.

Timestamps cluster around midnight, month end, the report deadline and a daylight-saving transition.
Keys have low cardinality, so ties, duplicates and corrections are common.
"""

import math
import random
from datetime import date, datetime, timedelta

PLANTS = ["North"] * 5 + ["Süd", "Süd", "north", "North ", "NorthE", "", None]
TYPES = ["Emission"] * 9 + ["Water", "emission", "mission", "", None]
TAGS = ["S.SO2"] * 6 + ["S.FLOW", "S.FLOW", "S.NOX"]
TAGS += ["s.so2 ", 'a,"b"\\.c.PH', "plain", ".FLOW", "𝒳.\n", "\uffee.X", "", None]
STATUSES = ["Good"] * 9 + [
    "Bad",
    "Bad",
    "Bad",
    "Uncertain",
    "Calibrating",
    "GOOD",
    "Good ",
    "",
    None,
]
VALUES = [
    1.0,
    9.5,
    9.75,
    10.0,
    10.25,
    12.0,
    12.0,
    30.0,
    0.0,
    -4.0,
    None,
    math.nan,
    math.inf,
    -math.inf,
]
THRESHOLDS = [10.0, 10.0, 11.0, 0.0, -1.0, None, math.nan, math.inf, -math.inf]
SUB_TYPES = ["SO2"] * 4 + ["FLOW", "Waste", "waste ", "", None]

START_TIMES = [
    datetime(2023, 12, 31),
    datetime(2024, 1, 14, 23),
    datetime(2024, 1, 15, 23),
    datetime(2024, 1, 31, 23),
    datetime(2024, 3, 10, 1, 30),
]
OFFSETS = [0, 0, 0, 0.000001, 0.25, 0.9, 59.999999, 60.1, 599.5]
INVALID_TIMESTAMPS = [
    None,
    "",
    "NaT",
    "2024-01-15",
    "2024-01-15 10",
    "2024-02-30 10:00:00",
    "2024-01-15 24:00:00",
    "2024-01-15 10:00:60",
    "2024-01-15T10:00:00",
    "2024-01-15 10:00:00.",
    "2024-01-15 10:00:00.1234567",
    "2024-01-15 10:00:00\n",
    " 2024-01-15 10:00:00",
    "2024-1-5 10:00:00",
    "0000-01-01 00:00:00",
    "10/03/2024 02:30",
]
CONFIG_LINES = [
    "\ufefftype,tag,sub_type,threshold",
    "type,tag,sub_type,threshold",
    "",
    " ",
    ",,,",
    '"","","",""',
    "Emission,S.SO2,SO2,10",
    "Emission,S.SO2,SO2,10",
    '"Emission","a,""b""\\",PH,"-7.25"',
    " Water , Süd № ,x,007",
    "Water,line\r\nbreak,x,1",
    "Water,other\u2028break\x85,x,1",
    "#Water,a,b,1",
    'Water,"unclosed,x,1',
    'Water,in"side,x,1',
    'Water,"a"b,x,1',
    "Water,a,b",
    "Water,a,b,1,",
    "Water,a,b,1e3",
    "Water,a,b,1.",
    "Water,a,b,.5",
    "Water,a,b, 1",
    "Water,a,b,١٢",
    "Water,a,b,NaN",
    'Water,"' + 'long ""remark"", ' * 3000 + '",b,2',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "readings": _with_duplicates(
            rng, _generate_irregular_readings(rng) + _generate_regular_readings(rng)
        ),
        "landed": _with_duplicates(rng, _generate_landed_rows(rng)),
        "waste": _with_duplicates(rng, _generate_waste_rows(rng)),
        "tag_master": _with_duplicates(
            rng,
            [
                ("Emission", "S.SO2", "SO2", 10.0),
                *(_random_setting(rng) for _ in range(14)),
            ],
        ),
        "tag_config": _with_duplicates(
            rng, [(_random_timestamp(rng), *_random_setting(rng)) for _ in range(150)]
        ),
        "config_lines": [
            (line_number, file_name, line)
            for line_number, (file_name, line) in enumerate(
                (name, line)
                for name in ["a.csv", "A.csv", "", "7", "_x/Süd+%~=.csv"]
                for line in CONFIG_LINES
            )
        ],
        "step_outcomes": _with_duplicates(
            rng, [_random_outcome(rng) for _ in range(400)]
        ),
        "plants": [("North", "NOR", 1), ("Süd", "SUD", 2), ("Idle", "IDL", 3)],
    }


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(START_TIMES) + timedelta(
        minutes=10 * rng.randrange(12), seconds=rng.choice(OFFSETS)
    )


def _random_measurement(rng: random.Random) -> tuple:
    return tuple(
        rng.choice(choices) for choices in (PLANTS, TYPES, TAGS, VALUES, STATUSES)
    )


def _random_setting(rng: random.Random) -> tuple:
    return tuple(
        rng.choice(choices) for choices in (TYPES, TAGS, SUB_TYPES, THRESHOLDS)
    )


def _generate_irregular_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(1500):
        ts = _random_timestamp(rng)
        deadline = datetime.combine(ts.date(), datetime.min.time()) + timedelta(
            days=1, minutes=390
        )
        delays = [0, 10, 10, 10, 20, -10, -3000, 390, 391, 1440]
        run_ts = rng.choice(
            [*(ts + timedelta(minutes=delay) for delay in delays), deadline]
        )
        rows.append(
            (None if rng.random() < 0.02 else ts, *_random_measurement(rng), run_ts)
        )
    return rows


def _generate_regular_readings(rng: random.Random) -> list[tuple]:
    """Generate two days of station readings with a spike, a flatline, a constant sensor and chained tag renames."""
    rows = []
    for step in range(96):
        ts = datetime(2024, 1, 14) + timedelta(minutes=30 * step)
        base_value = (
            8.0
            if 20 <= step < 30
            else 90.0 if step == 60 else round(rng.uniform(8, 12), 2)
        )
        values = {
            "T.A": base_value,
            "T.B": round(base_value + rng.random(), 2),
            "T.C": 5.0,
        }
        values |= {
            f"R{(7 * i) % 5}.X": base_value + 100
            for i in range(5)
            if 15 * i <= step < 15 * i + 23
        }
        rows += [
            (ts, "Süd", "Emission", tag, value, "Good", ts)
            for tag, value in values.items()
        ]
    return rows


def _generate_landed_rows(rng: random.Random) -> list[tuple]:
    run_times = [
        datetime(2024, 1, 31, 23, 30) + timedelta(minutes=10 * i) for i in range(7)
    ]
    rows = []
    for run_ts in run_times:
        for _ in range(40):
            raw_ts = _random_timestamp(rng).isoformat(" ")
            rows.append(
                (
                    run_ts,
                    raw_ts.rstrip("0") if "." in raw_ts else raw_ts,
                    *_random_measurement(rng),
                )
            )
        month_end_timestamps = ["2023-12-31 00:00:00", "2024-01-31 00:00:00"]
        rows += [
            (run_ts, raw_ts, *_random_measurement(rng))
            for raw_ts in INVALID_TIMESTAMPS + month_end_timestamps
        ]
    for run_ts in (run_times[0], run_times[1], run_times[3], run_times[5]):
        for _ in range(15):
            plant, _, *measurement_fields = _random_measurement(rng)
            ts = rng.choice([None, "2024-01-15 10:00:00"])
            reading_type = rng.choice(["waste"] * 5 + ["Waste"])
            rows.append((run_ts, ts, plant, reading_type, *measurement_fields))
    return rows


def _generate_waste_rows(rng: random.Random) -> list[tuple]:
    days = [
        date(2022, 12, 31),
        date(2023, 1, 31),
        date(2023, 11, 30),
        date(2023, 12, 15),
        date(2023, 12, 31),
    ]
    return [(rng.choice(days), *_random_measurement(rng)) for _ in range(150)]


def _random_outcome(rng: random.Random) -> tuple:
    run_ts = rng.choice(START_TIMES[1:4]) + timedelta(
        minutes=10 * rng.randrange(9), seconds=rng.choice([0, 0, 0, 0.9])
    )
    return (
        run_ts,
        run_ts.date(),
        rng.choice(["ingest_a"] * 5 + ["ingest/é", "Ingest_a", "report", ""]),
        rng.choice(["North", "North", "Süd", None]),
        rng.choice(["poll", "poll", "poll", ""]),
        rng.choice([None, "", " part "]),
        rng.choice([None, "C:\\in\\"]),
        rng.choice(
            [None, None, None, "", "NA", "code 12", "code 345", 'said "no",\r\nrow ٣']
        ),
        rng.choice([None, "", "at line 1\n" * 800]),
        run_ts + timedelta(seconds=rng.choice([-1, 5, 600, 600.2, 601])),
    )

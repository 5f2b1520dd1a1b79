"""Generate small edge-case tables with ties, duplicates, boundary values and malformed payloads.

All data is synthetic, including the deliberately corrupted text. The data is skewed: one sensor
and one shard hold over a third of the rows.
"""

import gzip
import json
import math
import random
from datetime import timedelta

from sensorlake.plans.throttling import READ_METRIC, WRITE_METRIC
from sensorlake.schemas import HOT_VIEW, MAIN_STREAM
from tests.support import model
from tests.support.tables import Record, at, millis

HOUR, DAY = 3600, 86400
SENSORS = ["hub"] * 5 + [
    "Hub",
    "hub ",
    "",
    "ñandú",
    "\U0001f321",
    "￭",
    "7",
    "x" * 50,
    "x" * 51,
]
SHARDS = ["s0", "s0", "s1", "s2", "S2"]

# Raw JSON values substituted for a well-formed field value.
EDGE_CASE_IDS = [
    "null",
    "7",
    "-7",
    "7.5",
    "7.0",
    "1e2",
    "true",
    '"true"',
    "[]",
    '{"id": "a"}',
    '"\\u00f1\\"\\\\"',
]
EDGE_CASE_NUMBERS = [
    *(
        "null",
        "true",
        "[21]",
        "{}",
        "0",
        "-127",
        "999",
        "3.7",
        "-3.7",
        "40.0",
        "4e1",
        "1e999",
    ),
    *("2147483647", "2147483647.9", "2147483648", "-2147483648", "-2147483649"),
    *(
        '"21.5"',
        '"21"',
        '"-2E+1"',
        '"021"',
        '"+21"',
        '" 21"',
        '"21 "',
        '"21\\n"',
        '"21."',
        '".5"',
    ),
    *(
        '"21,5"',
        '"21d"',
        '"0x15"',
        '"NaN"',
        '"Infinity"',
        '"1e999"',
        '"n/a"',
        '""',
        '"٢١"',
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "",
        " ",
        "soon",
        "2025-01-01",
        "2025-01-01 00:00",
        "2025-1-1 00:00:00",
        "2025-01-01 00:00:00Z",
    ),
    *(
        "2025-01-01T00:00:00",
        "2025-01-01T00:00:00+00:00",
        "2025-01-01 00:00:00.5",
        "2025-01-01T00:00:00.Z",
    ),
    *(
        "2025-01-01t00:00:59.999999999z",
        "2025-01-01T00:00:00.1234567890Z",
        "2025-01-01T00:01:00.5Z",
    ),
    *(
        "2024-02-29 10:00:00",
        "2023-02-29 10:00:00",
        "2024-04-31T10:00:00Z",
        "2024-13-01 10:00:00",
    ),
    *(
        "2024-12-31 24:00:00",
        "2024-12-31 23:59:60",
        "2024-12-31T23:60:00Z",
        "2024-10-06 02:30:00",
    ),
    *("\t 2024-12-31 23:59:59\x00\n", " 2024-12-31 23:59:59", "２024-12-31 23:59:59"),
    *(
        "1970-01-01 00:00:00",
        "1969-12-31 23:59:59",
        "1969-12-31T23:59:59.9999Z",
        "0000-01-01 00:00:00",
    ),
    *(
        "0",
        "-0",
        "-1",
        "+60000",
        "0001735689600000",
        "1735689600",
        "253402300800000",
        "9" * 25,
        "1e3",
    ),
]
NON_OBJECT_PAYLOADS = [
    b"[]",
    b'[{"sensor_id": "a"}]',
    b"null",
    b"21.5",
    b'"text"',
    b" true\n",
]
INVALID_PAYLOADS = [
    *(
        b"",
        b" ",
        b"{",
        b"}",
        b"ping",
        b'{"sensor_id": "a',
        b'{"sensor_id": "a"',
        b"{'sensor_id': 'a'}",
    ),
    *(
        b'{"sensor_id": "a"} ok',
        b'{"sensor_id": "a"}{"sensor_id": "b"}',
        b'{"sensor_id": "a"}}',
    ),
    *(
        b'{"sensor_id": "a"},{"sensor_id": "b"}',
        b'{"sensor_id": "a"}]',
        b'{"sensor_id": "a",}',
    ),
    *(
        b'{"sensor_id": "a", "temperature": NaN}',
        b'{"sensor_id": "a", "x": [-Infinity]}',
        b"1,2",
    ),
    *(
        b'{"sensor_id": "a", "x": 01}',
        b'{sensor_id: "a"}',
        b'{"sensor_id": "a\tb"}',
        b'{"sensor_id": "\\x"}',
    ),
    *(b'{"sensor_id": "a"},{"end":""}]}', b'{"sensor_id": "\xff"}'),
    *(b'{"sensor_id": "\xed\xa0\x80"}', b"\xc0\x80"),
]
EXTRA_FIELDS = {
    "battery": ["87", "12.5", '"87"', "null"],
    "firmware": ['"2.1"', "2.1", '" beta "'],
    "gps": [
        '{"lat": -34.6, "lon": -58}',
        '{"lat": "1", "Lon": 2}',
        "[1, 2]",
        '"{\\"lat\\": 1}"',
    ],
    "note": [
        '"}{"',
        '"{\\"sensor_id\\": \\"inner\\"}"',
        '{"sensor_id": "nested", "temperature": 1}',
    ],
    "sensorId": ['"alias"', "9", "null"],
    "airQualityIndex": ["150", '"150.9"'],
    "Temperature": ["1"],
    " fan\\u0020ok": ["false"],
    "": ["0"],
}


def payload(
    rng: random.Random, sensor: str, seconds: float, odd_share: float = 0.1
) -> bytes:
    """Generate a JSON object where each field is an edge case or missing with probability about ``odd_share``."""
    event_time = at(
        seconds - rng.choice([0] * 8 + [9, 10, 11, 60, 70, 400, -30, 2 * DAY])
    )
    timestamps = [f"{event_time:%Y-%m-%d %H:%M:%S}"] * 3 + [
        f"{event_time.isoformat()}Z",
        millis(event_time),
        str(millis(event_time)),
    ]
    edge_case_timestamps = [
        *map(json.dumps, EDGE_CASE_TIMESTAMPS),
        "null",
        "1735689600000.0",
        "true",
    ]
    choices = {
        "sensor_id": (
            json.dumps(sensor, ensure_ascii=rng.random() < 0.5),
            EDGE_CASE_IDS,
        ),
        "temperature": (
            rng.choice([21.5] * 4 + [15, 38, round(rng.uniform(15, 38), 2)]),
            EDGE_CASE_NUMBERS,
        ),
        "humidity": (round(rng.uniform(30, 90), 1), EDGE_CASE_NUMBERS),
        "air_quality_index": (rng.randint(0, 200), EDGE_CASE_NUMBERS),
        "timestamp": (json.dumps(rng.choice(timestamps)), edge_case_timestamps),
    }
    fields = [
        f'"{name}": {rng.choice(edge_cases) if rng.random() < odd_share else valid_value}'
        for name, (valid_value, edge_cases) in choices.items()
        if rng.random() > odd_share / 3
    ]
    fields += [
        f'"{name}":{rng.choice(values)}'
        for name, values in EXTRA_FIELDS.items()
        if rng.random() < odd_share
    ]
    whitespace = rng.choice(["", "", "", "\r\n\t "])
    return f"{whitespace}{{{f',{whitespace}'.join(fields)}}}{whitespace}".encode()


def _records(
    rng: random.Random, burst_times: list[int], first_number: int
) -> list[Record]:
    """Generate six minutes of records around each of ``burst_times``, coarsely spaced so arrival times tie."""
    arrival_times = sorted(
        burst_time
        + 5 * rng.randint(-36, 36)
        + rng.choice([0, 0, 0, 0.000001, 0.000999])
        for burst_time in burst_times
        for _ in range(130)
    )
    sequence_numbers = dict.fromkeys(SHARDS, first_number)
    records = []
    for seconds in arrival_times:
        sensor = rng.choice(SENSORS)
        shard = rng.choice(SHARDS)
        data = (
            rng.choice(INVALID_PAYLOADS + NON_OBJECT_PAYLOADS)
            if rng.random() < 0.1
            else payload(rng, sensor, seconds)
        )
        for delay in rng.choice(
            [[0]] * 25 + [[0, 0], [0, 60], [0, 60.000001], [0, 50, 100]]
        ):
            sequence_numbers[shard] += rng.choice([1, 1, 10])
            records.append(
                Record(
                    at(seconds + delay), sensor, shard, sequence_numbers[shard], data
                )
            )
    return records


def _duplicate_and_shuffle(rng: random.Random, rows: list) -> list:
    """Return ``rows`` shuffled, with some rows duplicated once and one row duplicated many times."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * 40
    return rng.sample(rows, len(rows))


def _generate_log(rng: random.Random) -> list[Record]:
    records = _records(rng, [0, 12 * HOUR, DAY], first_number=5000)
    now = max(record.arrival for record in records)
    # Add records on both sides of the retention cutoff and the session timeout, plus a fully expired shard.
    for seq_num, seconds in enumerate([DAY, DAY - 0.000001, 60.000001, 60]):
        records.append(
            Record(
                now - timedelta(seconds=seconds), f"edge{seq_num}", "s3", seq_num, b"{}"
            )
        )
    records.append(Record(at(-HOUR), "old", "s4", -1, b""))
    return _duplicate_and_shuffle(rng, records)


def _view(rng: random.Random) -> list[tuple]:
    allowed_errors = (None, "not_object", "no_sensor_id")
    records = _records(rng, [-2 * DAY, -DAY - HOUR, -DAY], first_number=0)
    rows = [
        list(model.view_row(r))
        for r in records
        if model.error_type(r.payload) in allowed_errors
    ]
    for row in rng.sample(rows, 20):
        row[rng.choice([6, 7])] = rng.choice(
            [math.nan, math.inf, -math.inf, -0.0, 1e13]
        )
    return list(map(tuple, rows))


def _generate_aggregates(rng: random.Random) -> list[tuple]:
    rows = []
    for sensor in [*SENSORS[:-3], "x" * 51, "retired"]:
        mean_aqi = rng.uniform(60, 130)
        for hours in (-73, -72, -50, -48, -25, -24, 0):
            window_end = millis(at(hours * HOUR - 60 * rng.choice([2, 3, 31])))
            for _ in range(rng.randint(0, 9)):
                row = [
                    sensor,
                    rng.gauss(22, 1),
                    rng.gauss(mean_aqi, 15),
                    rng.randint(1, 9),
                    window_end,
                ]
                if rng.random() < 0.15:
                    column, edge_cases = rng.choice(
                        [
                            (
                                1,
                                [
                                    math.nan,
                                    math.inf,
                                    -127.0,
                                    0.0,
                                    15.0,
                                    21.5,
                                    38.0,
                                    85.0,
                                ],
                            ),
                            (
                                2,
                                [
                                    math.nan,
                                    -math.inf,
                                    0.0,
                                    100.0,
                                    100.0000004,
                                    200.0,
                                    999.0,
                                ],
                            ),
                            (3, [0, -1]),
                            (
                                4,
                                [
                                    window_end + 1,
                                    window_end - 30_000,
                                    0,
                                    -60_000,
                                    60_000,
                                    253_402_300_800_000,
                                ],
                            ),
                        ]
                    )
                    row[column] = rng.choice(edge_cases)
                rows.append(tuple(row))
                window_end += 60_000 * rng.choice([1] * 8 + [2, 30, 31])
    return _duplicate_and_shuffle(rng, rows)


def _files(rng: random.Random, log: list[Record]) -> list[tuple]:
    records = sorted(set(log))
    files = []
    for start in range(0, len(records) * 3 // 4, 15):
        batch = records[start : start + 15]
        compressed = gzip.compress(b"".join(record.payload for record in batch))
        corrupted = [
            compressed[:-4],
            compressed[:20],
            compressed + b"x",
            compressed[:-8] + bytes(4) + compressed[-4:],
        ]
        prefix = rng.choice(["ingesta"] * 9 + ["ingesta-errores/delivery-failed"])
        key = f"{prefix}/year={batch[-1].arrival.year}/{start}.gz"
        files.append(
            (key, batch[-1].arrival, rng.choice([compressed] * 16 + corrupted))
        )
    content = records[1].payload + records[2].payload
    multi_member_gzip = gzip.compress(content[:9]) + gzip.compress(content[9:])
    edge_case_files = {
        "loose": multi_member_gzip,
        "year=25/blank": gzip.compress(b""),
        "year=2025/zero": b"",
    }
    return files + [
        (f"ingesta/{name}.gz", at(0), compressed)
        for name, compressed in edge_case_files.items()
    ]


def _generate_metrics(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice([MAIN_STREAM, MAIN_STREAM, "Telemetry-Main"]),
            rng.choice([WRITE_METRIC, WRITE_METRIC, READ_METRIC, WRITE_METRIC.lower()]),
            rng.choice([*SHARDS, None]),
            at(
                rng.choice([0, DAY])
                + 30 * rng.randint(-10, 10)
                - rng.choice([0, 0.000001])
            ),
            rng.choice([0.0, 0.0, 1.0, 2.5, 7.0, -1.0, None, math.nan, math.inf]),
        )
        for _ in range(400)
    ]
    return _duplicate_and_shuffle(rng, rows)


def _generate_scan_states(rng: random.Random, log: list[Record]) -> list[tuple]:
    rows = [(MAIN_STREAM, "mv_idle", "s9", at(0), None, None)]
    for view, stalls_at in {
        HOT_VIEW: DAY,
        "mv_street_panels": 0,
        "mv_other": 2 * DAY,
    }.items():
        for scanned_record in rng.sample(
            [record for record in log if record.arrival < at(stalls_at)], 40
        ):
            rows.append(
                (
                    rng.choice([MAIN_STREAM] * 5 + ["other"]),
                    view,
                    scanned_record.shard_id,
                    scanned_record.arrival.replace(second=0)
                    + timedelta(seconds=rng.choice([0, 60, 60.001, 120])),
                    rng.choice(
                        [scanned_record.sequence_number] * 4
                        + [scanned_record.sequence_number - 1, None]
                    ),
                    rng.choice(["ok", "idle", "failed", None]),
                )
            )
    return _duplicate_and_shuffle(rng, rows)


def _generate_refreshes(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice(["city", "city", "City"]),
            rng.choice(["public", ""]),
            rng.choice([HOT_VIEW, HOT_VIEW, "mv_other"]),
            rng.choice(["incremental", "full", None]),
            rng.choice(["ready", "failed", None]),
            rng.choice(
                [at(60 * rng.randint(-9, 9) + rng.choice([0, 0, 0.0009, 0.001]))] * 9
                + [None]
            ),
        )
        for _ in range(150)
    ]
    never_refreshed = "new", "public", HOT_VIEW, None, None, None
    refreshed_once = "one", "public", HOT_VIEW, None, None, at(0)
    return _duplicate_and_shuffle(rng, [*rows, never_refreshed, refreshed_once])


def generate_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    log = _generate_log(rng)
    return {
        "sensor_log": log,
        "stored_telemetry": _view(rng),
        "sensor_aggregates": _generate_aggregates(rng),
        "landed_files": _files(rng, log),
        "stream_metrics": _generate_metrics(rng),
        "scan_states": _generate_scan_states(rng, log),
        "view_refreshes": _generate_refreshes(rng),
    }

"""Check decoding against Python's strict JSON parser on handcrafted and fuzzed payloads."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg

from sensorlake.functions import stock_layout
from sensorlake.functions.measures import MEASUREMENTS
from sensorlake.operators import decode
from sensorlake.plans import drift
from sensorlake.schemas import RECORD_KEY, TELEMETRY_SCHEMA
from sensorlake.sources.datasets import load
from tests.support import awkward, model
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import create_df, millis, reading, record

# Synthetic test data, as are the corrupted payloads below.
HANDCRAFTED_PAYLOADS = [
    b'{"sensor_id": "first", "sensor_id": "last", "temperature": 1, "temperature": "2"}',
    b'{"sensor_id": "first", "sensor_id": null, "sensorId": "alias"}',
    b'{"sensor_id": 1.5, "sensorId": "not reached"}',
    b'{"sensor_id": 123456789012345678901234567890123456789012345}',
    b'{"\\u0073ensor_id": "escaped name", "Sensor_Id": "other"}',
    b'{"sensor_id": "a", "air_quality_index": "n/a", "airQualityIndex": 5}',
    b'{"sensor_id": "ends in \\\\", "note": "\\\\\\"", "end": "", "items": [], "broken": 1}',
    b'{"sensor_id": "\\ud83c\\udf21", "x": {"y": 1, "y": [{"z": 2}]}}',
    b'{"sensor_id": "a", "timestamp": "9999-12-31T23:59:59.999Z"}',
    b'{"sensor_id": "a", "timestamp": 253402300799999}',
    b'{"sensor_id": "a", "diagnostics": "' + b"long " * 20_000 + b'"}',
    b'{"sensor_id": "' + b"\\u00f1a" * 20_000 + b'"}',
    b'\xef\xbb\xbf{"sensor_id": "a"}',
]


def _corrupt_payload(rng: random.Random, payload: bytes) -> bytes:
    position = rng.randrange(len(payload))
    replacement = rng.choice(
        [b"", b"", *(bytes([byte]) for byte in b'"\\{}[],:.e+ \n\x00\xff')]
    )
    return (
        payload[:position]
        + replacement
        + payload[position + rng.choice([0, 1, 1, 9]) :]
    )


def _generate_near_stock_payload(rng: random.Random) -> bytes:
    """Generate a payload that matches or slightly deviates from the stock firmware layout."""
    suffixes = [
        *(
            "",
            "",
            ', "battery": 55, "firmware": "2.0"',
            ',"gps":{"lat":-1.5,"lon":2}',
            ', "bins": [1, 2]',
        ),
        *(
            ', "temperature": 1',
            ', "sensor_id": null',
            ', "sensorId": "alias"',
            ', "\\u0068umidity": 2',
        ),
        *(
            ', "bins": [1, 2,]',
            ', "x": 01',
            ', "note": "}{"',
            ', "x": {"timestamp": "0"}',
            "\n",
            "}\n",
        ),
    ]
    measurement_values = [
        0,
        -0.0,
        21.5,
        -3,
        999_999_999,
        9_999_999_999,
        1e-7,
        "21",
        None,
    ]
    fields = json.loads(
        reading(0, 0, rng.choice([*awkward.SENSORS, "a,b: c", 'a"b', "a\\"])).payload
    )
    fields |= {
        name: rng.choice(measurement_values)
        for name in MEASUREMENTS
        if rng.random() < 0.3
    }
    separators = rng.choice([(", ", ": "), (",", ":")])
    text = json.dumps(fields, separators=separators, ensure_ascii=rng.random() < 0.8)
    return f"{text[:-1]}{rng.choice(suffixes)}}}".encode()


@pytest.fixture(scope="module")
def records():
    rng = random.Random(7)
    payloads = [
        *HANDCRAFTED_PAYLOADS,
        *awkward.INVALID_PAYLOADS,
        *awkward.NON_OBJECT_PAYLOADS,
    ]
    payloads += [
        reading(0, 0, timestamp=text).payload for text in awkward.EDGE_CASE_TIMESTAMPS
    ]
    payloads += [
        awkward.payload(rng, rng.choice(awkward.SENSORS), 0, odd_share=0.5)
        for _ in range(1500)
    ]
    payloads += [
        _corrupt_payload(rng, awkward.payload(rng, "ñ", 0, rng.choice([0, 0.3])))
        for _ in range(5000)
    ]
    payloads += [_generate_near_stock_payload(rng) for _ in range(1500)]
    payloads += [
        _corrupt_payload(
            rng, _generate_near_stock_payload(rng).replace(b"\\ud", b"\\u0")
        )
        for _ in range(5000)
    ]
    return [record(seq, 0.0019, payload) for seq, payload in enumerate(payloads)]


def test_most_sample_payloads_match_stock_layout_fast_path(spark, sample_dir):
    is_stock_layout = stock_layout.matches_layout(decode.payload_text())
    assert (
        load(spark, sample_dir, "sensor_log")
        .agg(avg(is_stock_layout.cast("int")))
        .first()[0]
        > 0.9
    )


def test_decoded_events_match_reference_model(spark, records):
    decodable = [r for r in records if not model.error_type(r.payload)]
    expected = [
        (*r.key, *model.parse_event(r.payload, millis(r.arrival))) for r in decodable
    ]
    events_df = decode.decode_events(create_df(spark, records))
    assert_same_rows(
        events_df.select(*RECORD_KEY, "sensor_id", *MEASUREMENTS, "event_time_millis"),
        expected,
    )


def test_undecodable_records_are_rejected_with_payload_and_error_type(spark, records):
    expected = [(*r, error) for r in records if (error := model.error_type(r.payload))]
    assert {row[-1] for row in expected} == {
        "bad_utf8",
        "bad_json",
        "not_object",
        "no_sensor_id",
    }
    assert_same_rows(decode.find_rejected_records(create_df(spark, records)), expected)


def test_view_rows_match_reference_model(spark, records):
    valid_records = [
        r
        for r in records
        if model.error_type(r.payload) not in ("bad_utf8", "bad_json")
    ]
    assert_same_rows(
        decode.view_rows(create_df(spark, records)), map(model.view_row, valid_records)
    )


def test_attribute_counts_match_reference_model(spark, records):
    counts = Counter(
        (name, model.json_type(value))
        for r in records
        for name, value in (model.members(r.payload) or {}).items()
    )
    counts_df = drift.attribute_census(create_df(spark, records + records[:100]))
    expected = [(*attribute, count) for attribute, count in counts.items()]
    assert_same_rows(
        counts_df.select("attribute", "json_type", "record_count"), expected
    )


def test_promoted_attributes_accept_only_matching_json_types(spark):
    all_attributes = json.dumps(
        {"battery": 87, "firmware": " 2.1", "gps": {"lat": -1.5, "lon": 2}}
    )
    duplicate_keys = (
        '{"battery": 1, "battery": 2, "gps": {"lon": 9}, "gps": {"lat": 3, "lat": 4}}'
    )
    cases = {
        all_attributes: (87.0, " 2.1", -1.5, 2.0),
        json.dumps(
            {"battery": "87", "firmware": 2.1, "gps": {"lat": "1", "lon": None}}
        ): (None,)
        * 4,
        json.dumps({"gps": json.dumps({"lat": 1}), "lat": 1, "Battery": 1}): (None,)
        * 4,
        duplicate_keys: (2.0, None, 4.0, None),
        '{"\\u0062attery": 5}': (5.0, None, None, None),
        '{"battery": 1e999}': (None,) * 4,
        '{"battery": 1} and more': (None,) * 4,
        '[{"battery": 1}]': (None,) * 4,
    }
    view_df = create_df(
        spark,
        [(*record(0, 0, b"")[:4], *[None] * 5, text) for text in cases],
        TELEMETRY_SCHEMA,
    )
    promoted_df = drift.with_attributes(view_df, drift.NEWER_ATTRIBUTES)
    assert promoted_df.columns == [*TELEMETRY_SCHEMA.names, *drift.NEWER_ATTRIBUTES]
    assert {
        row[0]: row[1:]
        for row in collect_rows(promoted_df, "raw_payload", *drift.NEWER_ATTRIBUTES)
    } == cases

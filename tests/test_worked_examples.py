"""Test reports on small datasets against hand-computed results."""

import hashlib

import pytest

from sensorlake.plans import consumers, lateness, reconcile, shards
from sensorlake.schemas import AGGREGATES_SCHEMA, SCAN_STATES_SCHEMA, TELEMETRY_SCHEMA
from tests.support import model
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import at, create_df, millis, reading, record, window

FLEET_SENSOR_IDS = [f"node-{n}" for n in range(300)]


@pytest.mark.parametrize(
    ("senders", "loads"),
    [
        (FLEET_SENSOR_IDS, [37] * 4 + [38] * 4),
        # In hash order, 62 sensor IDs sort before the hot key "relay" and 238 after it.
        (FLEET_SENSOR_IDS + ["relay"] * 200, [31, 31, 47, 47, 48, 48, 48, 200]),
        (FLEET_SENSOR_IDS[:3], [0] * 5 + [1] * 3),
        ([], [0] * 8),
    ],
)
def test_eight_hash_ranges_cover_key_space_and_report_shard_loads(
    spark, senders, loads
):
    log_df = create_df(
        spark,
        [
            record(sequence_number, 0, b"ab", key)
            for sequence_number, key in enumerate(senders)
        ],
    )
    ranges = sorted(collect_rows(shards.even_hash_ranges(log_df)))
    starts = [start for _, start, *_ in ranges]
    assert [shard for shard, *_ in ranges] == list(range(8))
    assert starts == sorted(set(starts)) and starts[0] == "0" * 32
    for (_, start, key_count, record_count, payload_bytes, _), end in zip(
        ranges, [*starts[1:], "g"]
    ):
        routed_keys = [
            key
            for key in senders
            if start <= hashlib.md5(key.encode()).hexdigest() < end
        ]
        assert (key_count, record_count, payload_bytes) == (
            len(set(routed_keys)),
            len(routed_keys),
            2 * len(routed_keys),
        )
    assert sorted(record_count for _, _, _, record_count, *_ in ranges) == loads


def test_outage_requires_15_minute_gap_in_high_volume_fleet(spark):
    rows = [window("a", 60), window("b", 960), window("a", 1920), window("b", 1980)]
    assert (
        collect_rows(reconcile.outages(create_df(spark, rows, AGGREGATES_SCHEMA))) == []
    )
    outages_df = reconcile.outages(create_df(spark, rows * 1440, AGGREGATES_SCHEMA))
    assert collect_rows(outages_df) == [(millis(at(960)), millis(at(1860)), 15, 60.0)]


def test_fast_clock_losses_count_only_otherwise_on_time_events(spark):
    seven_minutes_ahead = reading(2, 100, "relay", timestamp=str(at(520)))
    already_late_timestamp = str(at(5))
    records = [
        reading(1, 90),
        seven_minutes_ahead,
        reading(3, 110),
        reading(4, 120, timestamp=already_late_timestamp),
    ]
    records += [reading(5, 479, "b"), reading(6, 480, "b")]
    losses_df = lateness.losses_to_fast_clocks(create_df(spark, records))
    assert collect_rows(losses_df) == [("relay", 420_000, 2, 2, at(110), at(479))]


def test_window_closes_on_arrival_of_first_event_ten_seconds_past_window_end(spark):
    future_dated_reading = reading(5, 100, "b", timestamp=str(at(130)))
    records = [
        reading(1, 5),
        reading(2, 6, "b"),
        reading(3, 69),
        reading(4, 75),
        future_dated_reading,
    ]
    expected = [
        (millis(at(60)), 2, at(75), 15_000),
        (millis(at(120)), 1, at(100), -20_000),
    ]
    assert_same_rows(lateness.closing_delays(create_df(spark, records)), expected)


def test_clock_status_reflects_majority_of_sensor_events(spark):
    event_times = {
        "ok": [100, 95, 0],
        "slow": [89, 0, 100],
        "fast": [111, 500, 100],
        "unusable": [None, None, 100],
    }
    timestamps = [
        (sensor_id, "junk" if s is None else str(at(s)))
        for sensor_id, seconds in event_times.items()
        for s in seconds
    ]
    records = [
        reading(sequence_number, 100, sensor_id, timestamp=ts)
        for sequence_number, (sensor_id, ts) in enumerate(timestamps)
    ]
    assert_same_rows(
        lateness.clock_health(create_df(spark, records)).select("sensor_id", "status"),
        zip(event_times, event_times),
    )


def test_join_coverage_reports_match_status_for_every_sensor(spark):
    records = [
        reading(1, 0),
        reading(2, 0),
        reading(3, 0, " B"),
        reading(4, 0, "c"),
        record(5, 0, b"{}"),
    ]
    view_df = create_df(spark, map(model.view_row, records), TELEMETRY_SCHEMA)
    coverage_df = reconcile.join_coverage(
        view_df, create_df(spark, [window("a", 60), window("b", 60)], AGGREGATES_SCHEMA)
    )
    expected = [
        ("a", 2, 1, "matched", None),
        ("b", 0, 1, "silent", None),
        (" B", 1, 0, "misspelled", "b"),
        ("c", 1, 0, "no_history", None),
        (None, 1, 0, "no_id", None),
    ]
    assert_same_rows(coverage_df, expected)


def test_consumers_share_per_shard_read_limit(spark):
    duplicate = record(1, 0, b"abc")
    log_df = create_df(
        spark,
        [
            duplicate,
            duplicate,
            record(2, 0.9, b"d"),
            record(3, 1, b"ef"),
            record(4, 60, b""),
        ],
    )
    expected = [("s0", at(0), 18, 12, 2, 2, True), ("s0", at(60), 0, 0, 0, None, False)]
    assert_same_rows(shards.read_peaks(log_df, consumers=3, limit_bytes=10), expected)


def test_preview_returns_latest_scan_states_first(spark):
    scan_states = [
        ("main", "view", "s0", at(seconds), seconds, "ok") for seconds in (2, 9, 4)
    ]
    assert (
        collect_rows(
            consumers.latest_reports(
                create_df(spark, scan_states, SCAN_STATES_SCHEMA), 2
            )
        )
        == scan_states[1:]
    )

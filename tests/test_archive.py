"""Tests that archive reads match a brute-force reference parser applied to each file."""

import gzip
import json
from collections import defaultdict
from datetime import timedelta
from statistics import mean

import pytest

from sensorlake.plans import archive, quarantine
from sensorlake.schemas import AGGREGATES_SCHEMA, LANDED_FILES_SCHEMA
from sensorlake.sources.lake import lakehouse_table
from sensorlake.sources.run_together import iter_json_objects
from tests.support import awkward, model
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.passes import passes
from tests.support.tables import (
    at,
    create_df,
    millis,
    read_records,
    read_table,
    reading,
    window,
)


@pytest.fixture(scope="module")
def files(data_dir):
    return read_table(data_dir, "landed_files")


@pytest.fixture(scope="module")
def objects(files):
    return model.extract_archived_objects(files)


@pytest.fixture(scope="module")
def texts(objects):
    return {text.encode() for file_objects in objects.values() for text in file_objects}


def _make_archive_file(name: str, *payloads: bytes) -> tuple:
    return f"ingesta/year=2025/{name}.gz", at(0), gzip.compress(b"".join(payloads))


@pytest.mark.parametrize("portion", [1, 700, 10**6])
def test_extracts_objects_of_any_length_among_malformed_payloads(portion):
    # Both the objects and the corrupted payloads between them are synthetic.
    sizes = 0, 1, 34, 35, 36, 80, 320
    valid_payloads = [
        json.dumps({"note": "}{" + "ñ " * size, "bins": [1e-7] * size}).encode()
        for size in sizes
    ]
    content = b"".join(
        part
        for parts in zip(awkward.INVALID_PAYLOADS, valid_payloads * 4)
        for part in (*parts, parts[1][:-9])
    )
    chunks = (
        content[start : start + portion] for start in range(0, len(content), portion)
    )
    assert list(iter_json_objects(chunks)) == model.split_json_objects(content)


@pytest.mark.parametrize(
    "core",
    [
        '{"a": [1.5e3, "]", null], "b": {}}, []',
        "1,",
        "NaN",
        "01",
        '{"a" 1}',
        "[}",
        "1 2",
    ],
)
def test_validates_objects_nested_beyond_parser_depth_limit(core):
    nested_json = '{"a": ' + "[" * 100_000 + core + "]" * 100_000 + "}"
    is_valid = model.members(f'{{"a": [{core}]}}'.encode()) is not None
    assert list(iter_json_objects([nested_json.encode(), b'{"b": 1}'])) == [
        nested_json
    ] * is_valid + ['{"b": 1}']


def test_read_back(spark, data_dir, objects):
    expected = [
        (key, position, int(key[13:17]) if key[13:17].isdigit() else None, text)
        for key, file_objects in objects.items()
        for position, text in enumerate(file_objects, 1)
    ]
    assert_same_rows(archive.archive_read_back(spark, data_dir), expected)


def test_file_report(spark, data_dir, files, objects):
    expected, seen = [], set()
    for modified, key, compressed in sorted(
        (f[1], f[0], f[2]) for f in files if f[0].startswith("ingesta/")
    ):
        if key not in objects:
            expected.append((key, modified, "damaged", 0, None, None))
            continue
        total_bytes = len(gzip.decompress(compressed))
        parsed_bytes = len("".join(objects[key]).encode())
        status = (
            "empty"
            if not total_bytes
            else "repeated" if compressed in seen else "intact"
        )
        expected.append(
            (
                key,
                modified,
                status,
                len(objects[key]),
                total_bytes,
                total_bytes - parsed_bytes,
            )
        )
        seen.add(compressed)
    assert_same_rows(archive.archive_file_report(spark, data_dir), expected)


def test_failed_deliveries(spark, data_dir, files, texts):
    expected = [
        (key, position, key.split("/")[1], text)
        for key, file_objects in model.extract_archived_objects(
            files, "ingesta-errores/"
        ).items()
        for position, text in enumerate(file_objects, 1)
        if text.encode() not in texts
    ]
    assert_same_rows(archive.failed_delivery_recovery(spark, data_dir), expected)


def test_missing_records(spark, data_dir, files, texts):
    cutoff = max((modified for _, modified, _ in files), default=at(0)) - timedelta(
        seconds=60
    )
    expected = [
        (*record.key, record.partition_key, record.arrival)
        for record in read_records(data_dir)
        if record.arrival < cutoff
        and model.members(record.payload) is not None
        and record.payload.strip() not in texts
    ]
    assert_same_rows(archive.archive_missing_records(spark, data_dir), expected)


def test_recovers_valid_readings_from_malformed_payloads(spark, data_dir):
    expected = [
        (
            *record.key,
            position,
            *model.parse_event(text.encode(), millis(record.arrival)),
        )
        for record in read_records(data_dir)
        if model.error_type(record.payload) in ("bad_utf8", "bad_json")
        for position, text in enumerate(model.split_json_objects(record.payload), 1)
        if not model.error_type(text.encode())
    ]
    assert_same_rows(quarantine.quarantine_salvage(spark, data_dir), expected)


def test_backfilled_windows(spark, data_dir, texts):
    values_by_window = defaultdict(list)
    events = (
        model.parse_event(text, None) for text in texts if not model.error_type(text)
    )
    for sensor, temperature, _, aqi, event_time in events:
        if event_time is not None:
            values_by_window[sensor, event_time - event_time % 60_000 + 60_000].append(
                (temperature, float(aqi))
            )
    existing_keys = {
        (sensor, window_end)
        for sensor, *_, window_end in read_table(data_dir, "sensor_aggregates")
    }
    expected = [
        (sensor, *map(mean, zip(*values)), len(values), window_end)
        for (sensor, window_end), values in values_by_window.items()
        if (sensor, window_end) not in existing_keys
    ]
    assert_same_rows(archive.archive_backfill_windows(spark, data_dir), expected)


def test_replay_deduplicates_readings_and_assigns_sequence_numbers_per_shard(
    spark, data_dir, texts
):
    records = sorted(
        collect_rows(archive.archive_replay_log(spark, data_dir)),
        key=lambda row: row[2:4],
    )
    readings = [
        (model.sensor_id(text), text) for text in texts if not model.error_type(text)
    ]
    assert_same_rows([(key, payload) for _, key, _, _, payload in records], readings)
    for shard in {row[2] for row in records}:
        arrivals, _, _, sequence_numbers, _ = zip(
            *(row for row in records if row[2] == shard)
        )
        assert list(sequence_numbers) == list(range(1, len(sequence_numbers) + 1))
        assert list(arrivals) == sorted(arrivals)


def test_reports_corruption_and_skipped_bytes_per_file(spark, tmp_path):
    mixed_file, (key, modified, compressed) = _make_archive_file(
        "mixed", b"{}", b"\xffjunk", b'{"a": 1}'
    ), _make_archive_file("cut", b"{}")
    files_df = create_df(
        spark, [mixed_file, (key, modified, compressed[:-1])], LANDED_FILES_SCHEMA
    )
    recovery = archive.recover_archive(files_df, f"{tmp_path}/out")
    report_df = recovery.files.selectExpr(
        "object_key", "object_count", "skipped_bytes", "damage IS NOT NULL"
    )
    assert_same_rows(report_df, [(mixed_file[0], 2, 5, False), (key, 0, None, True)])
    assert (recovery.damaged_files, recovery.skipped_bytes) == (1, 5)


@pytest.mark.parametrize("copies", [0, 2])
def test_counts_corrupt_files_without_extra_spark_actions(spark, tmp_path, copies):
    # A synthetic file, truncated below to corrupt it.
    key, modified, compressed = _make_archive_file("cut", b"{}")
    with passes(spark) as collected_dfs:
        recovery = archive.recover_archive(
            create_df(
                spark, [(key, modified, compressed[:-1])] * copies, LANDED_FILES_SCHEMA
            ),
            f"{tmp_path}/out",
        )
    assert (recovery.damaged_files, recovery.skipped_bytes, collected_dfs) == (
        copies,
        0,
        [],
    )


def test_backfill_preserves_existing_rows_and_is_idempotent(spark, tmp_path):
    existing_row = window("a", 60, temperature=33.0)
    table = lakehouse_table(spark, str(tmp_path))
    table.overwrite(create_df(spark, [existing_row], AGGREGATES_SCHEMA))
    records = [
        reading(1, 5),
        reading(2, 65),
        reading(3, 65),
        reading(4, 125, timestamp="soon"),
    ]
    files_df = create_df(
        spark,
        [_make_archive_file("one", *(record.payload for record in records), b"{}")],
        LANDED_FILES_SCHEMA,
    )

    first_run = archive.backfill(files_df, table)
    assert_same_rows(first_run.appended, [window("a", 120)])
    assert (first_run.damaged_files, first_run.skipped_objects) == (0, 2)
    assert archive.backfill(files_df, table).appended.isEmpty()
    assert_same_rows(table.read(), [existing_row, window("a", 120)])

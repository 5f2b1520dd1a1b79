import gzip
from collections import defaultdict
from statistics import mean

from sensorlake.schemas import LANDED_FILES_SCHEMA
from sensorlake.streaming import cutover, runner
from tests.support import model
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    at,
    create_df,
    millis,
    read_records,
    read_table,
    reading,
    window,
)


def test_archive_and_live_records_are_aggregated_together(spark, data_dir):
    live_records = [
        record
        for record in read_records(data_dir)
        if not model.error_type(record.payload)
    ]
    objects_by_file = model.extract_archived_objects(
        read_table(data_dir, "landed_files")
    )
    archive_only = {
        text.encode() for objects in objects_by_file.values() for text in objects
    } - {r.payload.strip() for r in live_records}
    events = [
        (*model.parse_event(record.payload, millis(record.arrival)), 0)
        for record in live_records
    ]
    events += [
        (*model.parse_event(payload, None), 1)
        for payload in archive_only
        if not model.error_type(payload)
    ]

    windows, max_event_time = defaultdict(list), 0
    for sensor, temperature, _, aqi, event_time, is_archived in events:
        if event_time is not None:
            windows[sensor, event_time - event_time % 60_000 + 60_000].append(
                (temperature, float(aqi), is_archived)
            )
            max_event_time = max(max_event_time, event_time)
    expected = []
    for (sensor, window_end), readings in windows.items():
        temperatures, aqi_values, archived_flags = zip(*readings)
        if window_end <= max_event_time - 10_000:
            expected.append(
                (
                    sensor,
                    mean(temperatures),
                    mean(aqi_values),
                    len(readings),
                    window_end,
                    sum(archived_flags),
                )
            )
    assert_same_rows(cutover.archive_to_live_cutover(spark, data_dir), expected)


def test_mixed_source_window_stays_open_across_restart_and_archive_loads_once(
    spark, log
):
    archive_only = reading(1, 5, temperature=50)
    overlapping = reading(2, 6)
    compressed = gzip.compress(archive_only.payload + overlapping.payload + b"{}")
    # The second file is intentionally truncated.
    files = [
        ("ingesta/year=2025/a.gz", at(9), compressed),
        ("ingesta/year=2025/b.gz", at(9), compressed[:-5]),
    ]
    log.deliver(overlapping)
    runner.finish(
        cutover.start(spark, log.settings, create_df(spark, files, LANDED_FILES_SCHEMA))
    )
    log.deliver(overlapping, reading(3, 7), reading(4, 70))
    runner.finish(cutover.start(spark, log.settings, "/no/longer/there"))

    assert_same_rows(
        cutover.stored_windows(spark, log.lake), [(*window("a", 60, 30.0, count=3), 1)]
    )
    report = cutover.archived_readings_journal(spark, log.lake).note()
    assert [
        report[name] for name in ("damaged_files", "skipped_objects", "overlap")
    ] == [1, 1, 1]

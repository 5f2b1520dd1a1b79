import base64
import json
from dataclasses import replace
from datetime import UTC
from pathlib import Path
from types import SimpleNamespace

import pytest

from sensorlake.functions.measures import MEASUREMENTS
from sensorlake.operators.decode import decode_events
from sensorlake.plans import publishing
from sensorlake.schemas import LOG_SCHEMA, RECORD_KEY
from sensorlake.session import CHECKPOINT_DIR_KEY, new_scratch_path, get_shared_dir
from sensorlake.sources import producer
from sensorlake.sources.lake import hot_view
from sensorlake.sources.log import from_kafka
from sensorlake.streaming import hot_path
from tests.support import model
from tests.support.compare import assert_same_rows
from tests.support.tables import at, millis, read_table, reading


def test_published_readings_decode_to_original_measurements(spark):
    readings = [
        ("b", 21.5, 40.0, 7, at(2.9)),
        ("b", 22.0, 41.5, 0, at(1)),
        ("a", -3.0, 90.0, 200, at(3)),
    ]
    schema = "sensor_id string, temperature double, humidity double, air_quality_index int, at timestamp_ntz"
    log_df = producer.to_log_records(
        producer.to_messages(spark.createDataFrame(readings, schema), "at"), 2, 100
    )
    events_df = decode_events(log_df).select(
        *RECORD_KEY, "sensor_id", *MEASUREMENTS, "event_time_millis"
    )
    assert_same_rows(
        events_df,
        [
            ("shardId-000000000000", 101, "a", -3.0, 90.0, 200, millis(at(3))),
            ("shardId-000000000001", 101, "b", 22.0, 41.5, 0, millis(at(1))),
            ("shardId-000000000001", 102, "b", 21.5, 40.0, 7, millis(at(2))),
        ],
    )


def test_republished_view_decodes_to_original_readings(spark, data_dir):
    expected = []
    view_rows = read_table(data_dir, "stored_telemetry")
    for arrival, *_, sensor_id, timestamp, temperature, humidity, aqi, _ in view_rows:
        event_millis, _ = model.parse_timestamp(timestamp) or (
            millis(arrival),
            "arrival",
        )
        measurements = (
            model.number(temperature) or 0.0,
            model.number(humidity) or 0.0,
            aqi or 0,
        )
        if sensor_id is not None:
            expected.append(
                (sensor_id, *measurements, event_millis - event_millis % 1000)
            )
    log_df = publishing.republish_view_readings(spark, data_dir).dropDuplicates(
        RECORD_KEY
    )
    assert_same_rows(
        decode_events(log_df).select("sensor_id", *MEASUREMENTS, "event_time_millis"),
        expected,
    )


def test_kafka_messages_are_converted_to_log_records(spark):
    messages_df = spark.createDataFrame(
        [
            (b"a", b"\xff", 3, 17, at(1).replace(tzinfo=UTC)),
            (None, None, 0, 0, at(2).replace(tzinfo=UTC)),
        ],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    expected = [
        (at(1), "a", "shardId-000000000003", 17, b"\xff"),
        (at(2), "", "shardId-000000000000", 0, b""),
    ]
    assert_same_rows(from_kafka(messages_df), expected)


def test_json_lines_source_decodes_base64_payloads(spark, log):
    log_record = reading(1, 5)
    encoded_payload = base64.b64encode(log_record.payload).decode()
    json_record = dict(
        zip(
            LOG_SCHEMA.names,
            [log_record.arrival.isoformat(), *log_record[1:4], encoded_payload],
        )
    )
    Path(log.settings.source, "records.json").write_text(json.dumps(json_record))
    hot_path.refresh_view(spark, replace(log.settings, source_format="json"))
    assert_same_rows(hot_view(spark, log.lake).read(), [model.view_row(log_record)])


def _make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub cluster session with only the attributes needed to resolve the shared directory."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_session_requires_configured_shared_dir():
    cluster_session = _make_fake_cluster_session(
        {CHECKPOINT_DIR_KEY: "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "x").startswith("hdfs:///shared/x-")
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(_make_fake_cluster_session({}))

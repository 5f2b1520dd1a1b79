"""Tests that table and journal writes are atomic and applied exactly once."""

import shutil
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, nullif

from sensorlake.schemas import AGGREGATES_SCHEMA, LOG_SCHEMA
from sensorlake.sources.journal import RecordJournal, MicroBatch, TableError
from sensorlake.sources.lake import arrival_date_partitioning, window_date_partitioning
from sensorlake.sources.storage import Storage
from sensorlake.sources.table import Table
from tests.support.compare import assert_same_rows
from tests.support.faults import fail_first_task_attempt
from tests.support.tables import create_df, reading, window

TODAY = window("a", 60)
TOMORROW = window("b", 86_400)


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "a lake" / "windows"),
        AGGREGATES_SCHEMA,
        window_date_partitioning(),
    ).create_if_missing()


@pytest.fixture
def records(spark, tmp_path):
    return RecordJournal(spark, str(tmp_path), LOG_SCHEMA, arrival_date_partitioning())


def _windows(spark, *rows):
    return create_df(spark, rows, AGGREGATES_SCHEMA)


def _reopen_table(table: Table) -> Table:
    return Table(table.spark, table.path, table.schema, table.partitions).existing()


def test_new_table_is_empty_and_rejects_schema_mismatch(spark, table):
    assert table.read().columns == AGGREGATES_SCHEMA.names
    assert table.read().isEmpty()
    with pytest.raises(TableError, match="has columns"):
        Table(spark, table.path, LOG_SCHEMA).create_if_missing()


def test_staged_rows_are_invisible_until_commit_and_readers_keep_their_snapshot(
    spark, table
):
    table.journal.append(_windows(spark, TODAY))
    snapshot_df = table.read()
    base_version = table.settled()
    staged_folders = table.stage(_windows(spark, TOMORROW))
    assert_same_rows(table.read(), [TODAY])
    table.commit(base_version, staged_folders, drop=base_version.folders)
    assert_same_rows(table.read(), [TOMORROW])
    assert_same_rows(snapshot_df, [TODAY])


def test_rows_appended_during_rewrite_are_preserved_and_visible_to_sql(spark, table):
    table_name = f"db_{uuid.uuid4().hex}.windows"
    table.create_if_missing(table_name).journal.append(_windows(spark, TODAY))
    base_version = table.settled()
    _reopen_table(table).journal.append(_windows(spark, TOMORROW))
    table.commit(
        base_version,
        table.stage(_windows(spark, window("new", 60))),
        base_version.folders,
    )
    for df in (table.read(), spark.newSession().table(table_name).drop("window_date")):
        assert_same_rows(df, [window("new", 60), TOMORROW])
    with pytest.raises(TableError, match="is taken"):
        Table(spark, f"{table.path}2", AGGREGATES_SCHEMA).create_if_missing(table_name)


def test_micro_batch_append_is_idempotent_across_writer_restarts(spark, table):
    table.journal.append(_windows(spark, TODAY), MicroBatch("job", 0))
    table.journal.append(_windows(spark, TOMORROW), MicroBatch("other job", 0))
    _reopen_table(table).journal.append(_windows(spark, TODAY), MicroBatch("job", 0))
    assert_same_rows(table.read(), [TODAY, TOMORROW])


def test_retried_task_writes_rows_exactly_once(spark, table):
    table.journal.append(fail_first_task_attempt(_windows(spark, TODAY, TOMORROW)))
    assert_same_rows(table.read(), [TODAY, TOMORROW])


def test_null_in_required_column_fails_entire_write(spark, table):
    invalid_df = _windows(spark, TODAY, TOMORROW).withColumn(
        "sensor_id", nullif("sensor_id", lit("b"))
    )
    with pytest.raises(Exception, match="required column sensor_id is null"):
        table.journal.append(invalid_df)
    assert table.read().isEmpty()


def test_commit_on_stale_base_version_is_rejected(spark, table):
    base_version = table.settled()
    _reopen_table(table).overwrite(_windows(spark, TOMORROW))
    with pytest.raises(TableError, match="another job"):
        table.commit(base_version, table.stage(_windows(spark, TODAY)))
    assert_same_rows(table.read(), [TOMORROW])


def test_concurrent_writers_do_not_lose_acknowledged_commits(table):
    def commit_folders(writer_id: int) -> list[str]:
        writer_table = _reopen_table(table)
        acknowledged = []
        for folder in (f"write={writer_id}-{attempt}" for attempt in range(40)):
            with suppress(TableError):
                writer_table.commit(writer_table.version(), [folder])
                acknowledged.append(folder)
        return acknowledged

    with ThreadPoolExecutor() as pool:
        acknowledged = [
            folder
            for folders in pool.map(commit_folders, range(4))
            for folder in folders
        ]
    assert len(acknowledged) >= 40
    assert sorted(table.version().folders) == sorted(acknowledged)


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_publish_does_not_overwrite_existing_target(spark, tmp_path, scheme):
    mount_id = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.m{mount_id}.link./home", f"file://{tmp_path}"
    )
    root = {"file": str(tmp_path), "viewfs": f"viewfs://m{mount_id}/home"}[scheme]
    storage = Storage(spark, root)
    for staging_dir in ("first", "second"):
        storage.write_text(f"{root}/{staging_dir}/text", staging_dir)
        assert storage.publish(f"{root}/{staging_dir}", f"{root}/target") == (
            staging_dir == "first"
        )
    assert storage.read_text(f"{root}/target/text") == "first"


def test_replace_partitions_keeps_other_partitions_and_lists_superseded_folders(
    spark, table
):
    undated_row = ("c", 1.0, 1.0, 1, -1)
    table.overwrite(_windows(spark, TODAY, TOMORROW, undated_row))
    table.replace_partitions(_windows(spark, window("new", 120)))
    assert_same_rows(table.read(), [window("new", 120), TOMORROW, undated_row])
    assert [Path(path).name for path in table.superseded()] == [
        "window_date=2025-01-01",
        "version=0",
        "version=1",
    ]
    assert [Path(path).name for path in table.superseded(keep_versions=2)] == [
        "version=0"
    ]


def test_stale_writer_loses_no_data_after_superseded_folders_are_deleted(spark, table):
    stale_writer = _reopen_table(table)
    stale_writer.journal.append(_windows(spark, TODAY))
    stale_version = stale_writer.version()
    for _ in range(3):
        table.journal.append(_windows(spark, TODAY))
        table.overwrite(_windows(spark, TODAY))
    for folder in table.superseded():
        shutil.rmtree(folder)
    assert table.journal.numbers() == [3]
    with pytest.raises(TableError, match="another job"):
        stale_writer.commit(stale_version, [])
    stale_writer.journal.append(_windows(spark, TOMORROW))
    assert_same_rows(table.read(), [TODAY, TOMORROW])


def test_unseen_returns_only_new_records_regardless_of_age(spark, records):
    stored_records = [reading(5, 0), reading(9, 86_400)]
    records.append(create_df(spark, stored_records))
    new_records = [reading(1, -86_400), reading(7, 0), reading(5, 0, shard="s1")]
    assert_same_rows(
        records.unseen(create_df(spark, stored_records + new_records + new_records)),
        new_records,
    )


def test_append_new_is_rejected_after_concurrent_append(spark, records):
    def simulate_concurrent_append(df):
        records.append(create_df(spark, [reading(1, 0)]))
        return df

    with pytest.raises(TableError, match="another job"):
        records.append_new(
            create_df(spark, [reading(1, 0)]), typed=simulate_concurrent_append
        )
    assert_same_rows(records.read(), [reading(1, 0)])


def test_keys_scanned_per_batch_do_not_grow_with_out_of_order_backlog(spark, records):
    def create_batch(*shard_hours: tuple[str, int]):
        return create_df(
            spark,
            [
                reading(10 * hour + n, 3600 * hour, shard=s)
                for s, hour in shard_hours
                for n in range(3)
            ],
        )

    for hours in [(5, 0), (2, 7), (6, 1), (3, 4)]:
        batch_df = create_batch(
            *(("s0", hour) for hour in hours), *(("s1", 7 - hour) for hour in hours)
        )
        assert records.unseen(batch_df).inputFiles() == []
        records.append(batch_df)
    unseen_df = records.unseen(create_batch(("s0", 2), ("s1", 9)))
    assert set(unseen_df.inputFiles()) == set(records.read([1]).inputFiles())
    assert_same_rows(unseen_df.select("shard_id"), [("s1",)] * 3)

"""Helpers for building small test tables. All sensors and readings are synthetic."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake import Settings
from sensorlake.schemas import LOG_SCHEMA
from sensorlake.sources.datasets import SCHEMAS, dataset_path

EPOCH = datetime(1970, 1, 1)
START = datetime(2025, 1, 1)


class Record(NamedTuple):
    arrival: datetime
    partition_key: str
    shard_id: str
    sequence_number: int
    payload: bytes

    @property
    def key(self) -> tuple[str, int]:
        return self.shard_id, self.sequence_number


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def record(
    seq_num: int,
    seconds: float,
    payload: bytes,
    partition_key: str = "a",
    shard: str = "s0",
) -> Record:
    return Record(at(seconds), partition_key, shard, seq_num, payload)


def reading(
    seq_num: int, seconds: int, sensor: str = "a", shard: str = "s0", **overrides
) -> Record:
    """Build a well-formed reading whose event time defaults to its arrival time."""
    defaults = {
        "sensor_id": sensor,
        "temperature": 20.0,
        "humidity": 50.0,
        "air_quality_index": 40,
    }
    payload = json.dumps({**defaults, "timestamp": str(at(seconds)), **overrides})
    return record(seq_num, seconds, payload.encode(), sensor, shard)


def window(
    sensor: str, end_seconds: int, temperature=20.0, air_quality=40.0, count=1
) -> tuple:
    """Build a window aggregate row for the lakehouse table."""
    return sensor, temperature, air_quality, count, millis(at(end_seconds))


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType = LOG_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(rows, SCHEMAS[name]), dataset_path(str(data_dir), name)
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[tuple]:
    table = pq.read_table(dataset_path(data_dir, name), columns=SCHEMAS[name].names)
    return [tuple(row.values()) for row in table.to_pylist()]


def read_records(data_dir: str) -> set[Record]:
    return {Record(*row) for row in read_table(data_dir, "sensor_log")}


class LogSourceFixture:
    """A file source directory paired with an empty lake. Each ``deliver`` call adds one Parquet file."""

    def __init__(self, base_dir: Path, schema: StructType = LOG_SCHEMA):
        self._folder = base_dir / "log"
        self._folder.mkdir()
        self._schema = schema
        self._files = 0
        self.lake = str(base_dir / "lake")
        self.settings = Settings(str(self._folder), self.lake)

    def deliver(self, *rows: Sequence) -> None:
        self._files += 1
        temp_path = self._folder / f".{self._files}"
        pq.write_table(_to_arrow_table(rows, self._schema), temp_path)
        # The file stream source orders files by modification time, so each mtime must be unique.
        mtime = temp_path.stat().st_mtime + self._files
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(self._folder / f"{self._files}.parquet")

"""Streaming job configuration and validation."""

import re
from dataclasses import dataclass
from typing import NamedTuple

FILE_FORMATS = ("parquet", "json")
SOURCE_FORMATS = (*FILE_FORMATS, "kafka", "kinesis")
STATE_STORES = ("rocksdb", "memory")


class _AddressFormat(NamedTuple):
    pattern: str
    example: str


_ADDRESSES = {
    "kafka": _AddressFormat(r".+:\d+/[\w.-]+", "host:port/topic"),
    "kinesis": _AddressFormat(
        r"arn:.+:kinesis:.+:\d+:stream/.+", "arn:aws:kinesis:REGION:ACCOUNT:stream/NAME"
    ),
}


class SettingsError(ValueError):
    """Raised when a job's settings are missing or invalid."""


@dataclass(frozen=True)
class Settings:
    """Source, sink, trigger and state settings for a job.

    Attributes:
        source: File or directory to read as a stream; for Kafka, ``host:port[,host:port]/topic``;
            for Kinesis, the stream's ARN.
        lake: Root directory for the job's tables and checkpoint.
        source_format: One of ``SOURCE_FORMATS``.
        continuous: Keep running and commit every ``interval_seconds``. Otherwise the job processes
            the currently available data and stops.
        max_batch_bytes: Maximum bytes of files or Kinesis payloads per micro-batch. Batch limits do not
            affect results. By default, batches are sized to suit the cluster.
        max_batch_records: Maximum records per micro-batch, for Kafka and Kinesis.
        state_store: One of ``STATE_STORES``. The in-memory store is faster, but all open windows must
            fit in memory. Fixed once the checkpoint is created.
        state_partitions: Number of state store partitions, also fixed once the checkpoint is created.
            Defaults to the session's shuffle partition count if set, otherwise one per core;
            higher if the job starts with a large backlog of files.
        database: Catalog database in which the job registers its table.
    """

    source: str
    lake: str
    source_format: str = "parquet"
    continuous: bool = False
    interval_seconds: float = 60
    max_batch_bytes: int | None = None
    max_batch_records: int | None = None
    state_store: str = "rocksdb"
    state_partitions: int | None = None
    database: str | None = None

    def __post_init__(self) -> None:
        missing = [
            name
            for name in ("source", "lake")
            if not (getattr(self, name) or "").strip()
        ]
        if missing:
            raise SettingsError(f"missing settings: {', '.join(missing)}")
        for name, choices in {
            "source_format": SOURCE_FORMATS,
            "state_store": STATE_STORES,
        }.items():
            if getattr(self, name) not in choices:
                raise SettingsError(f"{name} must be one of {', '.join(choices)}")
        address_format = _ADDRESSES.get(self.source_format)
        if address_format and not re.fullmatch(address_format.pattern, self.source):
            raise SettingsError(
                f"a {self.source_format} source is written {address_format.example}"
            )
        if self.path("").startswith(self.source.rstrip("/") + "/"):
            raise SettingsError(
                "the lake lies inside the source, so the job would read its output"
            )
        if (
            self.max_batch_records
            and self.reads_files
            or self.max_batch_bytes
            and self.source_format == "kafka"
        ):
            raise SettingsError(
                "files are bounded by max_batch_bytes, and Kafka by max_batch_records"
            )
        require_positive(
            interval_seconds=self.interval_seconds,
            max_batch_bytes=self.max_batch_bytes,
            max_batch_records=self.max_batch_records,
            state_partitions=self.state_partitions,
        )

    @property
    def reads_files(self) -> bool:
        return self.source_format in FILE_FORMATS

    def path(self, name: str) -> str:
        """Return the path of a table or directory in the lake."""
        return f"{self.lake.rstrip('/')}/{name}"

    def catalog_name(self, table: str) -> str | None:
        return f"{self.database}.{table}" if self.database else None

    def checkpoint(self, job: str) -> str:
        """Return the job's checkpoint location. Each job has its own, so it tracks offsets independently."""
        return self.path(f"checkpoints/{job}")


def require_positive(**values: float | None) -> None:
    """Raise ``SettingsError`` if any of ``values`` is zero or negative. ``None`` is allowed."""
    for name, value in values.items():
        if value is not None and value <= 0:
            raise SettingsError(f"{name} must be positive, not {value}")

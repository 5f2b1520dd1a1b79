"""Deduplication and retention helpers for log records."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, octet_length

from sensorlake.schemas import ARRIVAL_COLUMN, PAYLOAD_COLUMN, RECORD_KEY

RETENTION = timedelta(hours=24)


def deduplicate_records(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the record key and ``columns``, dropping redelivered duplicates.

    Duplicates match on every column, so DISTINCT over the narrow projection is sufficient. It
    deduplicates map-side before the shuffle, and payloads are shuffled only if requested.
    """
    return df.select(*RECORD_KEY, *columns).distinct()


def payload_bytes() -> Column:
    return octet_length(PAYLOAD_COLUMN).cast("long").alias("payload_bytes")


def timestamp_literal(moment: datetime | None) -> Column:
    """Convert a collected timestamp to a literal that Parquet scans can use to skip row groups."""
    return lit(moment and moment.isoformat()).cast("timestamp_ntz")


def is_between(column: str, start: datetime | None, end: datetime | None) -> Column:
    """Check whether a timestamp is within collected bounds, which are null for empty input."""
    return col(column).between(timestamp_literal(start), timestamp_literal(end))


def get_latest_arrival(log_df: DataFrame) -> Column:
    """Return the log's latest arrival time as a literal, or null if the log is empty."""
    return timestamp_literal(log_df.agg(F.max(ARRIVAL_COLUMN)).first()[0])


def is_retained(now: Column, retention: timedelta = RETENTION) -> Column:
    """Check whether a record is still within the retention period at ``now``."""
    return col(ARRIVAL_COLUMN) > now - make_dt_interval(
        secs=lit(retention.total_seconds())
    )

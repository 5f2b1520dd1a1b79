"""Rate-limited catch-up of a stalled consumer from its saved shard positions.

Whenever the job stops, all records up to its saved positions have been read, and a restart resumes
from there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, when
from pyspark.sql.types import LongType, StructType

from sensorlake.functions.clock import utc_time
from sensorlake.operators.lookup import join_lookup
from sensorlake.operators.records import is_retained, timestamp_literal
from sensorlake.plans.consumers import filter_scan_states
from sensorlake.schemas import (
    ARRIVAL_COLUMN,
    LOG_SCHEMA,
    MAIN_STREAM,
    optional,
    required,
)
from sensorlake.settings import Settings
from sensorlake.sources.datasets import load
from sensorlake.sources.journal import Journal
from sensorlake.sources.log import resolve_shard_positions, read_log
from sensorlake.streaming import runner
from sensorlake.streaming.paced import RateLimitedReader, after

STREET_PANELS_VIEW = "mv_street_panels"

_START_POSITIONS_SCHEMA = StructType(
    [
        LOG_SCHEMA["shard_id"],
        optional("start_sequence", LongType()),
        required("lost_records", LongType()),
    ]
)


class CatchUpJob:
    """A single catch-up of the consumer ``view``, with its state stored in the lake under ``name``.

    The start positions and retention cutoff are fixed on the first run. A later stall needs a new name.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        view: str,
        stream: str = MAIN_STREAM,
        name: str | None = None,
    ):
        self._spark = spark
        self._settings = settings
        self._view = view
        self._stream = stream
        name = name or f"catch_up_{view}"
        self._starts = Journal(
            spark, settings.path(f"{name}/starts"), _START_POSITIONS_SCHEMA
        )
        self.reader = RateLimitedReader(spark, settings, name)

    def run(
        self,
        scan_states_df: DataFrame,
        batch_records: int | None = None,
        pause_seconds: float = 0,
    ) -> None:
        """Read the backlog in batches of at most ``batch_records`` records.

        A string ``sequence_number`` in ``scan_states_df`` is treated as the source's native sequence number.
        """
        if self._starts.last() < 0:
            self._settle_starts(scan_states_df)
        as_of = self._starts.note()["now"]
        within_retention = is_retained(timestamp_literal(as_of and utc_time(as_of)))
        positions_df = self._starts.read().withColumnRenamed(
            "start_sequence", "sequence_number"
        )
        runner.finish(
            self.reader.start(
                batch_records,
                lambda log_df: after(log_df.filter(within_retention), positions_df),
                pause_seconds,
            )
        )

    def report(self) -> DataFrame:
        """Return each shard's start position, expired record count, records and bytes read, and current position."""
        read_totals_df = (
            self.reader.batches()
            .groupBy("shard_id")
            .agg(
                F.sum("record_count").alias("read_records"),
                F.sum("payload_bytes").alias("read_bytes"),
                F.max("last_sequence").alias("end_sequence"),
            )
        )
        return (
            self._starts.read()
            .join(read_totals_df, "shard_id", "left")
            .fillna(0, ["read_records", "read_bytes"])
            .withColumn("end_sequence", coalesce("end_sequence", "start_sequence"))
        )

    def _settle_starts(self, scan_states_df: DataFrame) -> None:
        log_df = read_log(self._spark, self._settings, with_payloads=False)
        as_of = log_df.agg(F.max(ARRIVAL_COLUMN)).first()[0]
        positions_df = resolve_shard_positions(
            log_df, filter_scan_states(scan_states_df, self._stream, self._view)
        ).toDF("shard_id", "start_sequence")
        start_sequence = col("start_sequence")
        sequence = col("sequence_number")
        is_lost = (
            start_sequence.isNull() | (sequence > start_sequence)
        ) & ~is_retained(timestamp_literal(as_of))
        shards_df = (
            join_lookup(log_df, positions_df, ["shard_id"], "left")
            .groupBy("shard_id", "start_sequence")
            .agg(count_distinct(when(is_lost, sequence)).alias("lost_records"))
        )
        self._starts.append(shards_df, after=-1, now=as_of and as_of.isoformat())


def backlog_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the stalled street-panel view's backlog and report the records read and lost.

    Returns one row per shard. Unread records are lost if they are at least 24 hours older than the
    latest record in the log.
    """
    job = CatchUpJob(
        spark, runner.build_replay_settings(spark, data_dir), STREET_PANELS_VIEW
    )
    job.run(load(spark, data_dir, "scan_states"))
    return job.report()

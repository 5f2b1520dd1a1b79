"""Two-stage log processing for stateful jobs.

The ingest stage is stateless: it parses each payload once, drops redelivered records and appends
narrow rows to a staging journal. The second stage is an ordinary stateful query over that journal,
so its state holds windows or sessions rather than individual records.

A backlog is ingested in bounded batches before the stateful stage starts and reads it as a single
batch. No backlog record is therefore treated as late, regardless of batch limits or log layout.
"""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sensorlake.schemas import ENVELOPE_SCHEMA, LOG_SORT_KEY
from sensorlake.settings import Settings
from sensorlake.sources.journal import RecordJournal
from sensorlake.sources.log import stream_log
from sensorlake.streaming import runner

# Maximum trigger interval of the stateful stage, so it picks up ingest commits promptly.
_FOLLOW_INTERVAL_SECONDS = 5


def get_staging_journal(
    spark: SparkSession, lake: str, job: str, columns_ddl: str
) -> RecordJournal:
    """Return a job's staging journal, whose schema is the log sort key followed by ``columns_ddl``."""
    schema = StructType(
        [
            *(ENVELOPE_SCHEMA[name] for name in LOG_SORT_KEY),
            *StructType.fromDDL(columns_ddl),
        ]
    )
    return RecordJournal(spark, f"{lake}/staged/{job}", schema)


def start_staged(
    spark: SparkSession,
    settings: Settings,
    job: str,
    parse: Callable[[DataFrame], DataFrame],
    write_batch: runner.BatchHandler,
    start_stateful_stage: Callable[[Settings], StreamingQuery],
) -> list[StreamingQuery]:
    """Ingest the backlog with ``parse`` and ``write_batch``, then start the stateful stage.

    In continuous mode, the ingest stage is also restarted. A failure while ingesting the backlog
    is not raised here; it surfaces through the returned query, as for any other job.
    """

    def start_ingest_stage(stage_settings: Settings) -> StreamingQuery:
        return runner.start_foreach_batch(
            parse(stream_log(spark, stage_settings, job)),
            stage_settings,
            job,
            write_batch,
        )

    backlog_query = start_ingest_stage(
        replace(runner.with_batch_limits(spark, settings), continuous=False)
    )
    with suppress(StreamingQueryException):
        runner.finish(backlog_query)
    if backlog_query.exception():
        return [backlog_query]
    scaled_settings = runner.with_scaled_state_partitions(spark, settings)
    if not settings.continuous:
        return [backlog_query, start_stateful_stage(scaled_settings)]
    return runner.start_all_or_none(
        lambda: start_stateful_stage(
            replace(
                scaled_settings,
                interval_seconds=min(
                    settings.interval_seconds, _FOLLOW_INTERVAL_SECONDS
                ),
            )
        ),
        lambda: start_ingest_stage(runner.with_unbounded_file_batches(settings)),
    )

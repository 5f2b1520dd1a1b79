"""Backfill a lakehouse table from the raw archive, then cut over to the live log.

The log's backlog is staged first. The archive is then loaded once, excluding readings already in
the backlog, and a single stateful query averages both. Payloads are matched by digest, so the two
sources may overlap anywhere and no payload is shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sensorlake.operators import decode
from sensorlake.operators.windows import aggregate_stream_by_minute
from sensorlake.plans.archive import extract_archived_events, payload_digest
from sensorlake.schemas import AGGREGATES_SCHEMA
from sensorlake.session import materialize
from sensorlake.settings import Settings
from sensorlake.sources.archive_reader import read_archive
from sensorlake.sources.datasets import load
from sensorlake.sources.journal import Journal
from sensorlake.streaming import raw_path, runner
from sensorlake.streaming.cold_path import EVENT_DDL
from sensorlake.streaming.staging import get_staging_journal, start_staged

JOB_NAME = "cutover"
TABLE = "cutover_aggregates"

_READINGS_DDL = f"{EVENT_DDL}, digest binary"


def archived_readings_journal(spark: SparkSession, lake: str) -> Journal:
    """Return the journal of backfilled readings. Its metadata has ``damaged_files``, ``skipped_objects`` and ``overlap``."""
    return Journal(
        spark, f"{lake}/staged/{JOB_NAME}_archive", StructType.fromDDL(_READINGS_DDL)
    )


def start(
    spark: SparkSession, settings: Settings, archive: DataFrame | str | None = None
) -> list[StreamingQuery]:
    """Compute one-minute averages over the archive and the log combined, then keep consuming the log.

    ``archive`` is a DataFrame of files or a directory (default: the lake's archive). It is read only on the first run.
    """
    live_journal = get_staging_journal(spark, settings.lake, JOB_NAME, _READINGS_DDL)
    archive_journal = archived_readings_journal(spark, settings.lake)

    def parse_log(log_df: DataFrame) -> DataFrame:
        return decode.decode_events(
            log_df.withColumn("digest", payload_digest()), decode.AVERAGED_MEASUREMENTS
        )

    def start_aggregation(stage_settings: Settings) -> StreamingQuery:
        if archive_journal.last() < 0:
            is_path = not isinstance(archive, DataFrame)
            files_df = (
                read_archive(spark, archive or settings.path(raw_path.ARCHIVE))
                if is_path
                else archive
            )
            _load(files_df, live_journal.read(), archive_journal)
        archived_df = archive_journal.stream().withColumn("archived", lit(True))
        combined_df = archived_df.unionByName(
            live_journal.stream().select(archive_journal.schema.names),
            allowMissingColumns=True,
        )
        windows_df = aggregate_stream_by_minute(
            combined_df, count("archived").alias("archived_count")
        ).drop("minute")
        return runner.start_parquet_sink(
            windows_df,
            stage_settings,
            f"{JOB_NAME}_averages",
            stage_settings.path(TABLE),
        )

    return start_staged(
        spark, settings, JOB_NAME, parse_log, live_journal.append_new, start_aggregation
    )


def _load(files_df: DataFrame, live_df: DataFrame, archive_journal: Journal) -> None:
    extracted = extract_archived_events(files_df)
    archive_only_df = materialize(
        extracted.events.join(
            live_df.select("digest").distinct(), "digest", "left_anti"
        )
    )
    load_stats = {
        "damaged_files": extracted.damaged_files,
        "skipped_objects": extracted.skipped_objects,
        "overlap": extracted.events.count() - archive_only_df.count(),
    }
    archive_journal.append(archive_only_df, after=-1, **load_stats)
    runner.LOGGER.info("loaded the archive: %s", load_stats)


def stored_windows(spark: SparkSession, lake: str) -> DataFrame:
    return spark.read.schema(
        f"{AGGREGATES_SCHEMA.toDDL()}, archived_count long"
    ).parquet(f"{lake}/{TABLE}")


def archive_to_live_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty lakehouse table from the archive and the log, deduplicating their overlap.

    Returns one row per sensor and closed one-minute window, with the count of readings found only in
    the archive. Both sources are processed as a single backlog, so no event is late.
    """
    settings = runner.build_replay_settings(spark, data_dir)
    runner.finish(start(spark, settings, load(spark, data_dir, "landed_files")))
    return stored_windows(spark, settings.lake)

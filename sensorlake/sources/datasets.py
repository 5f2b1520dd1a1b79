"""Read tables from a data directory, where each is stored as a ``NAME.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas

SCHEMAS = {
    "sensor_log": schemas.LOG_SCHEMA,
    "stored_telemetry": schemas.TELEMETRY_SCHEMA,
    "sensor_aggregates": schemas.AGGREGATES_SCHEMA,
    "landed_files": schemas.LANDED_FILES_SCHEMA,
    "stream_metrics": schemas.STREAM_METRICS_SCHEMA,
    "scan_states": schemas.SCAN_STATES_SCHEMA,
    "view_refreshes": schemas.VIEW_REFRESHES_SCHEMA,
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its declared schema, which avoids reading Parquet footers for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))

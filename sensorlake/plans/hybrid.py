"""Introductory analyst queries on the hot view, the lakehouse table, and the join between them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, row_number

from sensorlake.functions.measures import deviation
from sensorlake.operators.lookup import join_lookup
from sensorlake.operators.windows import AVERAGE_COLUMNS
from sensorlake.schemas import ARRIVAL_COLUMN, LOG_SORT_KEY, RECORD_KEY
from sensorlake.session import materialize
from sensorlake.sources.catalog import register_dataset

_WINDOW_SORT_COLUMNS = ["event_time_millis", *AVERAGE_COLUMNS]


def latest_readings(view: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ``count`` rows by arrival. Runs as a per-partition top-N, with no global sort."""
    return view.orderBy(*map(desc, LOG_SORT_KEY)).limit(count)


def latest_deviations(
    view: DataFrame,
    aggregates: DataFrame,
    count: int = 50,
    decimals: int = 2,
    *,
    recent: DataFrame | None = None
) -> DataFrame:
    """Return the latest ``count`` rows of the join between readings and their sensor's lakehouse rows.

    The full join would match every reading with every window of its sensor. The fast path joins
    only the latest ``count`` readings, which scans each table once and almost always yields enough
    rows. The fallback joins the latest ``count`` readings that have at least one matching window.

    ``recent``, if given, must hold all rows of ``view`` from some arrival time onward. It does not
    affect the result, but the fast path then scans only those rows.
    """
    typed_columns = ["sensor_id", "event_timestamp", "temperature", "air_quality_index"]
    readings, recent_readings = (
        df.select(*LOG_SORT_KEY, *typed_columns).filter("sensor_id IS NOT NULL")
        for df in (view, view if recent is None else recent)
    )
    joined = materialize(
        _join_latest_readings(recent_readings, aggregates, count, decimals)
    )
    if joined.count() == count:
        return joined
    readings_with_history = join_lookup(
        readings, aggregates.select("sensor_id").distinct(), ["sensor_id"], "left_semi"
    )
    return _join_latest_readings(readings_with_history, aggregates, count, decimals)


def _join_latest_readings(
    readings: DataFrame, aggregates: DataFrame, count: int, decimals: int
) -> DataFrame:
    """Join the latest ``count`` readings to their sensors' latest windows and return the top ``count`` rows."""
    top_readings = broadcast(materialize(latest_readings(readings, count)))
    latest_first_spec = Window.partitionBy("sensor_id").orderBy(
        *map(desc, _WINDOW_SORT_COLUMNS)
    )
    windows = (
        aggregates.join(top_readings, "sensor_id", "left_semi")
        .withColumn("place", row_number().over(latest_first_spec))
        .filter(col("place") <= count)
    )
    temperature = col("temperature")
    air_quality = col("air_quality_index")
    return (
        windows.join(top_readings, "sensor_id")
        .orderBy(*map(desc, LOG_SORT_KEY + _WINDOW_SORT_COLUMNS))
        .limit(count)
        .select(
            "sensor_id",
            col("event_timestamp").alias("real_time_timestamp"),
            temperature.alias("real_time_temperature"),
            col("avg_temperature").alias("historical_avg_temp"),
            deviation(temperature, col("avg_temperature"), decimals).alias(
                "temp_deviation"
            ),
            air_quality.alias("real_time_aqi"),
            col("avg_air_quality").alias("historical_avg_aqi"),
            deviation(air_quality, col("avg_air_quality"), decimals).alias(
                "aqi_deviation"
            ),
            *RECORD_KEY,
            "event_time_millis",
        )
    )


def _load_from_catalog(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return spark.table(register_dataset(spark, data_dir, table_name))


def hot_path_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest readings in the hot view, to verify ingestion and type conversion."""
    typed_columns = [
        "sensor_id",
        "event_timestamp",
        "temperature",
        "humidity",
        "air_quality_index",
    ]
    view = _load_from_catalog(spark, data_dir, "stored_telemetry")
    return latest_readings(view.select(*typed_columns, ARRIVAL_COLUMN, *RECORD_KEY))


def lakehouse_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary rows of the lakehouse table, to verify that it is readable through the catalog."""
    return _load_from_catalog(spark, data_dir, "sensor_aggregates").limit(10)


def hybrid_deviation_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest deviations of live readings from their sensor's lakehouse windows.

    Each reading is joined to every window of its sensor, latest first, so the 50 rows often come
    from a single reading. Both tables are read by catalog name.
    """
    return latest_deviations(
        _load_from_catalog(spark, data_dir, "stored_telemetry"),
        _load_from_catalog(spark, data_dir, "sensor_aggregates"),
    )

"""Per-sensor multivariate anomaly detection using Mahalanobis distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, covar_samp, var_samp

from sensorlake.functions.measures import MEASUREMENTS, is_finite, is_plausible
from sensorlake.operators.lookup import join_lookup
from sensorlake.schemas import RECORD_KEY
from sensorlake.sources.datasets import load

MIN_TRAINING_ROWS = 10
# Added to each variance to keep the covariance matrix invertible when a measurement is constant.
VARIANCE_FLOOR = 0.01
# The 99.9th percentile of a chi-squared distribution with three degrees of freedom.
ANOMALY_SCORE_THRESHOLD = 16.27


def fit_sensor_models(readings_df: DataFrame) -> DataFrame:
    """Compute each sensor's means and LDL covariance decomposition from its plausible readings.

    Column names use t, h and q for temperature, humidity and air quality index. In ``L D L'``,
    ``h_on_t``, ``q_on_t`` and ``q_on_h`` are the coefficients below the diagonal of L. ``left_t``,
    ``left_h`` and ``left_q`` are the diagonal of D: each measurement's residual variance after
    regressing on the preceding ones.
    """
    t, h, q = MEASUREMENTS
    return (
        readings_df.filter(is_plausible(t) & is_plausible(h) & is_plausible(q))
        .groupBy("sensor_id")
        .agg(
            count("*").alias("training_rows"),
            avg(t).alias("mean_t"),
            avg(h).alias("mean_h"),
            avg(q).alias("mean_q"),
            (var_samp(t) + VARIANCE_FLOOR).alias("tt"),
            (var_samp(h) + VARIANCE_FLOOR).alias("hh"),
            (var_samp(q) + VARIANCE_FLOOR).alias("qq"),
            covar_samp(t, h).alias("th"),
            covar_samp(t, q).alias("tq"),
            covar_samp(h, q).alias("hq"),
        )
        .filter(col("training_rows") >= MIN_TRAINING_ROWS)
        .selectExpr(
            "sensor_id",
            "training_rows",
            "mean_t",
            "mean_h",
            "mean_q",
            "tt AS left_t",
            "th / tt AS h_on_t",
            "tq / tt AS q_on_t",
            "hh - h_on_t * th AS left_h",
            "(hq - q_on_t * th) / left_h AS q_on_h",
            "qq - q_on_t * tq - q_on_h * q_on_h * left_h AS left_q",
        )
    )


def anomaly_scores(
    view: DataFrame, limit: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Score each complete reading by its squared Mahalanobis distance from the sensor's mean."""
    readings_df = (
        view.select(*RECORD_KEY, "sensor_id", *MEASUREMENTS)
        .dropna()
        .filter(is_finite(col("temperature")) & is_finite(col("humidity")))
    )
    return (
        join_lookup(readings_df, fit_sensor_models(readings_df), ["sensor_id"])
        .selectExpr(
            "*",
            "temperature - mean_t AS t",
            "humidity - mean_h - h_on_t * t AS h",
            "air_quality_index - mean_q - q_on_t * t - q_on_h * h AS q",
            "t * t / left_t + h * h / left_h + q * q / left_q AS score",
        )
        .select(*RECORD_KEY, "sensor_id", "training_rows", "score")
        .withColumn("is_anomaly", col("score") > limit)
    )


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a joint anomaly score for each reading's temperature, humidity and air quality.

    Returns one row per complete reading for sensors with at least ten plausible readings.
    ``score`` is the squared Mahalanobis distance.
    """
    return anomaly_scores(load(spark, data_dir, "stored_telemetry"))

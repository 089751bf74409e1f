"""Readers and filters for sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.sources.tables import read_table, stream_rows

SENSOR_KEY = ["id"]
ARRIVAL_ORDER = ["seq"]
EVENT_ORDER = ["ts", "seq"]
READING_COLUMNS = ["seq", "id", "ts", "vc"]


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def stream_readings(spark: SparkSession, landing_path: str) -> DataFrame:
    return stream_rows(spark, landing_path, "sensor_readings")


def filter_level_readings(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return readings with a non-null sensor ID and water level."""
    return readings.filter("id IS NOT NULL AND vc IS NOT NULL").select(
        "seq", "id", "vc", *extra_cols
    )


def filter_timestamped_readings(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return readings with a non-null sensor ID and event time."""
    return readings.filter("id IS NOT NULL AND ts IS NOT NULL").select(
        "seq", "id", "ts", *extra_cols
    )


def events(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null event time. Other columns may be null."""
    return readings.filter("ts IS NOT NULL").select(*READING_COLUMNS)

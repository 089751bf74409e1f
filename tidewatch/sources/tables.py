"""Batch and streaming readers for Parquet tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tidewatch.schemas import TABLE_SCHEMAS

# Session config keys that cap micro-batch size, so a backlog is processed incrementally.
MAX_FILES_CONF = "spark.tidewatch.maxFilesPerTrigger"
MAX_OFFSETS_CONF = "spark.tidewatch.maxOffsetsPerTrigger"


def stream_reader(
    spark: SparkSession, conf_key: str = MAX_FILES_CONF
) -> DataStreamReader:
    """Return a stream reader with the per-trigger rate limit from ``conf_key``, if it is set."""
    limit = spark.conf.get(conf_key, None)
    return (
        spark.readStream.option(conf_key.rpartition(".")[2], limit)
        if limit
        else spark.readStream
    )


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_rows(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the schema of ``table_name``."""
    return (
        spark.read.schema(TABLE_SCHEMAS[table_name])
        .parquet(path)
        .select(*TABLE_SCHEMAS[table_name].names)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_rows(spark, table_path(data_dir, table_name), table_name)


def stream_rows(spark: SparkSession, landing_path: str, table_name: str) -> DataFrame:
    """Stream Parquet files recursively from ``landing_path`` using the schema of ``table_name``."""
    reader = (
        stream_reader(spark)
        .schema(TABLE_SCHEMAS[table_name])
        .option("recursiveFileLookup", True)
    )
    return reader.parquet(landing_path)


def table_as_landing(data_dir: str, table_name: str) -> str:
    """Return a landing path for streaming a stored table in place.

    Spark's streaming file source accepts only directories and globs, so the path is converted to a
    glob that matches only itself. This works whether the table is a single file or a directory.
    """
    path = table_path(data_dir, table_name)
    return f"{path[:-1]}[{path[-1]}]"

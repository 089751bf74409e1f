"""File sink for write-once output directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidewatch.folders import Folder
from tidewatch.sources.files import read_records

BYTE_ORDER_MARK = "\ufeff"
_ROWS_PER_TASK_ID_RANGE = 1 << 33


def save(
    df: DataFrame,
    path: str,
    *,
    file_format: str = "parquet",
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to a directory and return the stored data.

    The directory is published atomically and never overwritten: a rerun with the same rows is a
    no-op, and a rerun with different rows fails. Output is partitioned by the ``split_by`` columns
    into subdirectories that can be read independently. ``file_format`` accepts Spark's formats
    plus ``records``, a text format that allows line breaks inside double quotes.
    """
    is_text = file_format in ("text", "records")
    if split_by and is_text:
        raise ValueError("text files cannot be split into subfolders")
    spark = df.sparkSession
    target = Folder(spark, path)
    output_df = _escape_leading_bom(df) if is_text else df
    writer = output_df.write.format("text" if is_text else file_format)
    writer = writer.partitionBy(*split_by).mode("append")
    already_written = bool(target.names())
    if not target.exists():
        with target.staged() as staging:
            writer.save(staging.path)
    elif not already_written:
        writer.save(target.path)
    if file_format == "records":
        stored_df = read_records(spark, path).toDF(*df.columns)
    else:
        stored_df = (
            spark.read.format(file_format)
            .schema(df.schema)
            .load(path)
            .select(*df.columns)
        )
    if already_written and _checksum(stored_df) != _checksum(df):
        raise FileExistsError(
            f"{path} already holds other rows; choose a new output path"
        )
    return stored_df


def _checksum(df: DataFrame) -> Row:
    hash_inputs = [
        expr for name in df.columns for expr in (F.col(name), F.isnull(name))
    ]
    return df.agg(
        F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(38,0)"))
    ).first()


def _escape_leading_bom(df: DataFrame) -> DataFrame:
    """Double a leading byte order mark in each file's first row, because readers strip one."""
    text_col = df.columns[0]
    is_first_row = F.monotonically_increasing_id() % _ROWS_PER_TASK_ID_RANGE == 0
    bom_prefix = F.when(
        is_first_row & F.col(text_col).startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    return df.withColumn(text_col, F.concat_ws("", bom_prefix, text_col))

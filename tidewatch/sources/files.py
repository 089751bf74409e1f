"""Readers for text files and typed CSV tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.functions.records import decode_csv, select_invalid_rows, valid
from tidewatch.functions.times import event_time
from tidewatch.operators.running import cumulative_max, running, cumulative_count
from tidewatch.plans.scratch import materialize
from tidewatch.sources.tables import stream_reader

SPLIT_COL = "_split"


def read_lines(
    spark: SparkSession,
    path: str,
    *,
    streaming: bool = False,
    line_separator: str | None = None,
) -> DataFrame:
    """Read the UTF-8 files under ``path`` into one row per ``line``."""
    reader = stream_reader(spark) if streaming else spark.read
    text_df = reader.text(path, lineSep=line_separator, recursiveFileLookup=True)
    return text_df.select(F.col("value").alias("line"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read one delimited record per row into ``line``, preserving quoted line breaks.

    A line with an odd number of quotes starts or ends a multiline record. If there are no such
    lines, each line is already a complete record and no ordering is needed.
    """
    lines = read_lines(spark, path, line_separator="\n")
    has_unbalanced_quotes = F.regexp_count("line", F.lit('"')) % 2 == 1
    if lines.filter(F.col("line").contains('"') & has_unbalanced_quotes).isEmpty():
        return lines
    record_id = cumulative_max(
        F.when(F.coalesce("_quotes", F.lit(0)) % 2 == 0, F.col("seq"))
    )
    running_aggs = {"_quotes": cumulative_count(has_unbalanced_quotes).before()}
    tagged_lines = running(
        number_lines(with_split(lines)),
        [],
        ["seq"],
        running_aggs,
        then={"_record": record_id},
    )
    record_lines = F.sort_array(F.collect_list(F.struct("seq", "line")))["line"]
    return (
        tagged_lines.groupBy("_record")
        .agg(F.array_join(record_lines, "\n").alias("line"))
        .select("line")
    )


def read_log(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read log lines with their arrival sequence number ``seq``.

    ``parquet`` input already contains ``seq`` and may have additional columns. ``text`` input is
    numbered in order of file name and position within the file.
    """
    if file_format == "text":
        return number_lines(with_split(read_lines(spark, path)))
    return spark.read.format(file_format).load(path)


def with_split(lines: DataFrame) -> DataFrame:
    """Add each line's input split (file path and block offset) for use by ``number_lines``."""
    metadata = lines.metadataColumn("_metadata")
    return lines.withColumn(
        SPLIT_COL, F.struct(metadata["file_path"], metadata["file_block_start"])
    )


def number_lines(lines: DataFrame, start_seq: int = 0) -> DataFrame:
    """Add ``seq``, counting from ``start_seq`` in file order, without sorting the lines.

    Tasks read each split sequentially, so only a cumulative sum of split row counts is needed.
    The number of splits is bounded by the file listing that Spark already holds. The lines are
    materialized with their row IDs first, because two scans may assign splits to tasks differently.
    """
    lines = materialize(lines.withColumn("_row", F.monotonically_increasing_id()))
    split_window = Window.partitionBy(F.col("_size") > 0).orderBy(SPLIT_COL)
    split_start = F.sum("_size").over(split_window) - F.col("_size") + start_seq
    split_offsets = (
        lines.groupBy(SPLIT_COL)
        .agg(F.count("*").alias("_size"), F.min("_row").alias("_top"))
        .select(SPLIT_COL, (split_start - F.col("_top")).alias("_shift"))
    )
    numbered = lines.join(split_offsets, SPLIT_COL).withColumn(
        "seq", F.col("_row") + F.col("_shift")
    )
    return numbered.drop(SPLIT_COL, "_row", "_shift")


@dataclass(frozen=True)
class CsvTable:
    """A typed table over headerless CSV files.

    If ``time_column`` (an epoch value in ``time_unit``) is set, the table adds an event-time column
    ``t`` in whole seconds and drops rows where it is null. If ``numbered`` is set, it adds
    ``line_no``, each line's position across all files in file order, and cannot be streamed.
    """

    path: str
    schema: StructType
    separator: str = ","
    line_separator: str | None = None
    time_column: str | None = None
    time_unit: str = "milliseconds"
    numbered: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        return self._typed(self._decoded(spark, streaming=False))

    def stream(
        self, spark: SparkSession, watermark_delay: str = "5 seconds"
    ) -> DataFrame:
        """Stream rows as files arrive, with a watermark on ``t`` if ``time_column`` is set."""
        df = self._typed(self._decoded(spark, streaming=True))
        return df.withWatermark("t", watermark_delay) if self.time_column else df

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Return the invalid lines with their rejection reasons."""
        return select_invalid_rows(self._decoded(spark, streaming=False), "line")

    def register(
        self, spark: SparkSession, view_name: str, *, streaming: bool = False
    ) -> None:
        """Register the table as the temporary view ``view_name``."""
        (self.stream(spark) if streaming else self.read(spark)).createOrReplaceTempView(
            view_name
        )

    def _decoded(self, spark: SparkSession, streaming: bool) -> DataFrame:
        lines = read_lines(
            spark, self.path, streaming=streaming, line_separator=self.line_separator
        )
        if self.numbered:
            lines = number_lines(with_split(lines)).withColumnRenamed("seq", "line_no")
        return decode_csv(lines, "line", self.schema, self.separator)

    def _typed(self, decoded_df: DataFrame) -> DataFrame:
        valid_df = valid(decoded_df).select(
            *self.schema.names, *["line_no"] * self.numbered
        )
        if self.time_column is None:
            return valid_df
        event_ts = event_time(
            F.col(self.time_column), self.time_unit, whole_seconds=True
        )
        return valid_df.withColumn("t", event_ts).filter(F.col("t").isNotNull())

"""Jobs that move sensor readings between files, topics and tables."""

from __future__ import annotations

import pkgutil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import user
from tidewatch.functions.records import (
    decode_plain,
    encode_csv,
    encode_json,
    select_invalid_rows,
    valid,
)
from tidewatch.functions.times import utc_date
from tidewatch.operators.routing import assign_round_robin, shard_by
from tidewatch.schemas import READING_SCHEMA, TABLE_SCHEMAS
from tidewatch.sinks.catalog import DailyTable
from tidewatch.sinks.files import save
from tidewatch.sources.files import CsvTable, number_lines, read_lines, with_split
from tidewatch.sources.readings import ARRIVAL_ORDER, READING_COLUMNS, stream_readings
from tidewatch.sources.tables import read_rows, stream_rows
from tidewatch.sources.topics import Topic
from tidewatch.streaming.job import MicroBatch, StreamJob, create_append_job
from tidewatch.streaming.ordered import enforce_arrival_order


def ingest_sensor_lines(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    *,
    file_format: str = "text",
) -> StreamJob:
    """Parse raw ``id,ts,vc`` lines; append valid rows to ``readings``, the rest to ``quarantine``.

    ``text`` input is assigned sequence numbers here; ``parquet`` input already has them. The output
    table includes the processing time and can be the landing directory of any other sensor job.
    """
    is_text = file_format == "text"

    def process_batch(batch: MicroBatch) -> None:
        line_offset = batch.marks.get("lines", 0)
        numbered_df = number_lines(batch.rows, line_offset) if is_text else batch.rows
        decoded_df = batch.cache(decode_plain(numbered_df, "line", READING_SCHEMA))
        batch.output.append(
            "readings",
            valid(decoded_df).select(*TABLE_SCHEMAS["sensor_readings"].names),
        )
        batch.output.append(
            "quarantine", select_invalid_rows(decoded_df, "seq", "line")
        )
        if is_text:
            batch.marks["lines"] = line_offset + decoded_df.count()

    if is_text:
        lines_df = with_split(read_lines(spark, landing, streaming=True))
    else:
        lines_df = stream_rows(spark, landing, "sensor_lines")
    return StreamJob(
        lines_df.withColumn("proc_time", F.now()), process_batch, output, state
    )


def continuous_query(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    *,
    sql: str,
    view: str = "sensor",
) -> StreamJob:
    """Register the readings stream as ``view``; write append-only ``sql`` results to ``rows``."""
    stream_readings(spark, landing).createOrReplaceTempView(view)
    return create_append_job(spark.sql(sql), "rows", output, state)


def query_csv_files(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    sql: str,
    view: str = "sensor",
    separator: str = ",",
    time_column: str | None = "ts",
    aggregates: str = "",
) -> DataFrame:
    """Register ``id,ts,vc`` CSV files as ``view`` and write the output of ``sql`` to ``result``.

    Invalid rows go to ``quarantine``. If ``time_column`` is set, the view includes the event-time
    column ``t`` and excludes rows without an event time. ``aggregates`` is a comma-separated list
    of user-defined aggregates, each in the form ``name=module:object``.
    """
    table = CsvTable(source, READING_SCHEMA, separator, time_column=time_column or None)
    table.register(spark, view)
    for name, _, import_path in (
        entry.partition("=") for entry in aggregates.split(",") if entry
    ):
        user.register_aggregate(spark, name, pkgutil.resolve_name(import_path))
    save(table.rejects(spark), f"{output}/quarantine")
    return save(user.sql(spark, sql), f"{output}/result")


def publish_json(
    spark: SparkSession,
    source: str,
    broker: str,
    *,
    where: str,
    topic: str = "sensor",
    partitions: int = 4,
    delivery: str = "readings",
) -> None:
    """Publish readings matching ``where`` as JSON, round-robin across the topic's partitions.

    Messages are keyed by ``seq``. Publishing to a file-backed topic is idempotent per ``delivery``.
    """
    filtered_df = read_rows(spark, source, "sensor_readings").filter(where)
    Topic(topic, broker).publish(_to_json_messages(filtered_df, partitions), delivery)


def publish_json_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    *,
    where: str,
    topic: str = "sensor",
    partitions: int = 4,
    sink_broker: str | None = None,
) -> StreamJob:
    """Run ``publish_json`` as a stream. Without ``sink_broker``, store the topic in ``output``."""
    sink = Topic(topic, sink_broker or output)

    def process_batch(batch: MicroBatch) -> None:
        enforce_arrival_order(batch, ARRIVAL_ORDER)
        sent_count = batch.marks.get("sent", 0)
        sink.publish(_to_json_messages(batch.rows, partitions, sent_count), batch.name)
        batch.marks["sent"] = sent_count + batch.rows.count()

    return StreamJob(
        stream_readings(spark, landing).filter(where), process_batch, output, state
    )


def export_delimited(
    spark: SparkSession, source: str, output: str, *, delimiter: str = "|"
) -> DataFrame:
    """Export all readings as delimited text files without a header, and return the records."""
    lines_df = _read_stored_readings(spark, source).select(
        encode_csv(READING_SCHEMA.names, delimiter).alias("line")
    )
    return save(lines_df, output, file_format="records")


def split_by_level(
    spark: SparkSession, source: str, output: str, *, above: int = 5
) -> DataFrame:
    """Write readings with ``vc > above`` to partition ``route=side``, others to ``route=main``."""
    route = F.when(F.col("vc") > above, "side").otherwise("main")
    return save(
        _read_stored_readings(spark, source).withColumn("route", route),
        output,
        split_by=["route"],
    )


def shard_readings(
    spark: SparkSession, source: str, output: str, *, by: str = "id", shards: int = 4
) -> DataFrame:
    """Write readings partitioned by shard, using ``by`` as the shard key.

    Sharding by ``id`` co-locates each sensor's readings; ``seq`` distributes them evenly.
    Every task writes to all shards, so there is no shuffle and no limit on shard size.
    """
    sharded_df = _read_stored_readings(spark, source).withColumn(
        "shard", shard_by([by], shards)
    )
    return save(sharded_df, output, split_by=["shard"])


def load_daily_table(
    spark: SparkSession,
    source: str,
    location: str,
    *,
    database: str = "sensors",
    table: str = "readings",
    day: str | None = None,
) -> list[str]:
    """Load readings into a catalog table by UTC arrival date, overwriting affected partitions.

    If ``day`` is set, load only that partition. Return the loaded dates.
    """
    readings_df = read_rows(spark, source, "sensor_readings")
    target_table = DailyTable(spark, database, table, "arrival_day").create(
        readings_df.schema, location
    )
    dated_df = readings_df.withColumn(
        "arrival_day", utc_date(F.unix_seconds("proc_time"))
    )
    filtered_df = (
        dated_df if day is None else dated_df.filter(F.col("arrival_day") == day)
    )
    return [
        partition_date.isoformat() for partition_date in target_table.load(filtered_df)
    ]


def _to_json_messages(
    readings_df: DataFrame, partitions: int, sent_count: int = 0
) -> DataFrame:
    return assign_round_robin(
        readings_df, ARRIVAL_ORDER, partitions, "partition_no", dealt=sent_count
    ).select(
        "partition_no",
        F.col("seq").alias("offset_no"),
        F.col("proc_time").alias("sent_at"),
        F.col("seq").cast("string").alias("key"),
        encode_json(READING_SCHEMA.names).alias("payload"),
    )


def _read_stored_readings(spark: SparkSession, source: str) -> DataFrame:
    return read_rows(spark, source, "sensor_readings").select(*READING_COLUMNS)

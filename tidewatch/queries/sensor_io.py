"""Queries that run the ingest, export and routing jobs on stored readings, lines and messages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.records import decode_csv, valid
from tidewatch.functions.times import event_time, is_valid_epoch
from tidewatch.jobs import sensor_io as jobs
from tidewatch.jobs import topics
from tidewatch.operators.routing import union_all
from tidewatch.plans.scratch import scratch_path
from tidewatch.queries.sql_parts import csv_readings, parse_integer
from tidewatch.schemas import READING_SCHEMA
from tidewatch.sources.files import read_records
from tidewatch.sources.readings import read_readings
from tidewatch.sources.tables import read_table, table_as_landing, table_path
from tidewatch.sources.topics import Topic, TopicTable, is_after_offsets, last_offsets
from tidewatch.streaming.distinct import MESSAGE_KEY
from tidewatch.streaming.job import StreamJob
from tidewatch.streaming.replay import (
    ReplayFeed,
    split_in_order,
    replay,
    replay_in_order,
    run_to_end,
)

FIRST_SENSOR_FILTER = "id = 'sensor_1'"
JSON_TOPIC = "sensor"
CSV_TOPIC = "topic_source_sensor"
SINK_TOPIC = "topic_sink_sensor"
# 2025-03-04 00:00 UTC: when the second archive's consumer group subscribes to the topic.
ARCHIVE_START_TIME = 1_741_046_400

_CSV_MESSAGES = f"(SELECT DISTINCT * FROM sensor_messages WHERE topic = '{CSV_TOPIC}')"

TYPED_SENSOR_LINES_SQL = f"""
    SELECT seq, valid, CASE WHEN valid THEN f[1] END AS id, CASE WHEN valid THEN ts END AS ts,
           CASE WHEN valid THEN vc END AS vc, CASE WHEN NOT valid THEN line END AS bad_line
    FROM (
        SELECT seq, line, string_split(line, ',') AS f, {parse_integer("f[2]", "BIGINT")} AS ts,
               {parse_integer("f[3]", "INTEGER")} AS vc, ts IS NOT NULL AND vc IS NOT NULL AS valid
        FROM sensor_lines)"""


def sensor_line_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw sensor lines and return both parsed readings and quarantined invalid lines."""
    landing_dir = table_as_landing(data_dir, "sensor_lines")
    job = run_to_end(
        spark, jobs.ingest_sensor_lines, landing_dir, file_format="parquet"
    )
    valid_df = job.read("readings").selectExpr(
        "seq", "true AS valid", *READING_SCHEMA.names
    )
    invalid_df = job.read("quarantine").selectExpr(
        "seq", "false AS valid", "line AS bad_line"
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


TYPED_MESSAGES_SQL = f"""
    SELECT partition_no, offset_no, valid, CASE WHEN valid THEN body ->> 'id' END AS id,
           CASE WHEN valid THEN ts END AS ts, CASE WHEN valid THEN vc END AS vc
    FROM (
        SELECT *, {parse_integer("ts_text", "BIGINT")} AS ts, {parse_integer("vc_text", "INTEGER")} AS vc,
               coalesce(json_type(body) = 'OBJECT', false) AND (ts_text = 'null' OR ts IS NOT NULL)
                   AND (vc_text = 'null' OR vc IS NOT NULL) AS valid
        FROM (
            SELECT DISTINCT partition_no, offset_no,
                   CASE WHEN json_valid(payload) THEN payload END AS body,
                   coalesce(CAST(json_extract(body, '$.ts') AS VARCHAR), 'null') AS ts_text,
                   coalesce(CAST(json_extract(body, '$.vc') AS VARCHAR), 'null') AS vc_text
            FROM sensor_messages WHERE topic = 'sensor'))"""


def json_topic_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate JSON messages, returning both parsed readings and quarantined messages."""
    job = replay(topics.ingest_json_topic, [_message_feed(spark, data_dir)])
    valid_df = job.read("readings").selectExpr(
        *MESSAGE_KEY, "true AS valid", *READING_SCHEMA.names
    )
    invalid_df = job.read("quarantine").selectExpr(*MESSAGE_KEY, "false AS valid")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


RELAYED_MESSAGES_SQL = f"""
    SELECT partition_no, offset_no, '{SINK_TOPIC}' AS topic,
           concat(id, ',', ts, ',', vc) AS payload
    FROM ({csv_readings(_CSV_MESSAGES, "payload")})
    WHERE id = 'sensor_1'"""


def csv_topic_relay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay one sensor's CSV messages and return the sink topic, keyed by source partition and offset."""
    sink = TopicTable(
        Topic(SINK_TOPIC, scratch_path(spark)), READING_SCHEMA, "csv", partitions=2
    )
    statement = f"""
        INSERT INTO sink SELECT id, ts, vc, concat_ws(',', partition_no, offset_no)
        FROM csv_readings WHERE {FIRST_SENSOR_FILTER}"""
    _replay_insert(_message_feed(spark, data_dir), {"csv": CSV_TOPIC}, sink, statement)
    origin = F.from_csv("key", "partition_no int, offset_no bigint")
    relayed = sink.topic.published(spark).withColumn("origin", origin)
    return relayed.select("origin.*", "topic", "payload")


HIGH_LEVEL_MESSAGES_SQL = f"""
    SELECT '{JSON_TOPIC}' AS source_topic, partition_no, offset_no, id, ts, vc AS level
    FROM ({TYPED_MESSAGES_SQL}) WHERE vc > 30
    UNION ALL
    SELECT topic, partition_no, offset_no, id, ts, vc
    FROM ({csv_readings(_CSV_MESSAGES, "payload")}) WHERE vc > 30"""


def topic_sql_insert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a JSON sink topic populated via SQL with levels above 30 from a JSON and a CSV topic."""
    origin_ddl = "source_topic string, partition_no int, offset_no bigint"
    sink_ddl = f"{origin_ddl}, id string, ts bigint, level int"
    sink = TopicTable.declare(
        SINK_TOPIC, scratch_path(spark), sink_ddl, "json", partitions=3
    )
    statement = """
        INSERT INTO sink SELECT topic, partition_no, offset_no, id, ts, vc
        FROM (TABLE json_readings UNION ALL TABLE csv_readings) WHERE vc > 30"""
    _replay_insert(
        _message_feed(spark, data_dir),
        {"json": JSON_TOPIC, "csv": CSV_TOPIC},
        sink,
        statement,
    )
    return sink.read(spark)


PUBLISHED_MESSAGES_SQL = """
    SELECT seq, 'sensor' AS topic,
           CAST((row_number() OVER (ORDER BY seq) - 1) % 4 AS INTEGER) AS partition_no,
           CAST(json_object('id', id, 'ts', ts, 'vc', vc) AS VARCHAR) AS payload
    FROM sensor_readings WHERE id = 'sensor_1'"""


def json_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one sensor's readings as JSON to a four-partition topic and return the messages."""
    broker = scratch_path(spark)
    jobs.publish_json(
        spark,
        _readings_path(data_dir),
        broker,
        where=FIRST_SENSOR_FILTER,
        topic="sensor",
    )
    return _key_messages_by_seq(Topic("sensor", broker).published(spark))


def json_topic_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming version of ``json_topic_publish``."""
    readings = read_readings(spark, data_dir)
    job = replay_in_order(
        jobs.publish_json_stream, readings, where=FIRST_SENSOR_FILTER, topic="sensor"
    )
    return _key_messages_by_seq(Topic("sensor", job.output.path).published(spark))


_PIPE_RECORD = """concat(
    CASE WHEN id = '' OR regexp_matches(id, '[|"\\r\\n]')
         THEN '"' || replace(id, '"', '""') || '"' ELSE id END, '|', ts, '|', vc)"""

ARCHIVED_RECORDS_SQL = f"""
    SELECT unnest(CASE WHEN offset_no <= missed THEN ['first'] ELSE ['first', 'latest'] END)
               AS consumer_group, {_PIPE_RECORD} AS line
    FROM ({csv_readings(_CSV_MESSAGES, "payload")}) LEFT JOIN (
        SELECT partition_no, max(offset_no) AS missed FROM {_CSV_MESSAGES}
        WHERE epoch(sent_at) < {ARCHIVE_START_TIME} GROUP BY partition_no) USING (partition_no)"""


def topic_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two consumer groups' archives: one reads the whole topic, one subscribes a day later."""
    messages = read_table(spark, data_dir, "sensor_messages").filter(
        F.col("topic") == CSV_TOPIC
    )
    backlog = messages.filter(F.unix_seconds("sent_at") < ARCHIVE_START_TIME)
    is_new = is_after_offsets(last_offsets(backlog))
    feed = ReplayFeed(messages, [~is_new, is_new])
    output_dir = scratch_path(spark)
    state_dir = scratch_path(spark)
    starting_offsets = {"first": "earliest", "latest": "latest"}
    for batch_id in range(len(feed.deliveries)):
        feed.hand_in(batch_id)
        for group, start in starting_offsets.items():
            job = topics.archive_topic(
                spark, feed.landing, output_dir, state_dir, group=group, start=start
            )
            job.drain()
    return union_all(
        read_records(spark, f"{output_dir}/{group}/records").withColumn(
            "consumer_group", F.lit(group)
        )
        for group in starting_offsets
    ).select("consumer_group", "line")


EXPORTED_LINES_SQL = f"SELECT {_PIPE_RECORD} AS line FROM sensor_readings"


def pipe_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all readings in pipe-delimited format and return the exported lines."""
    return jobs.export_delimited(spark, _readings_path(data_dir), scratch_path(spark))


ROUTED_READINGS_SQL = """
    SELECT seq, id, ts, vc, CASE WHEN vc > 5 THEN 'side' ELSE 'main' END AS route
    FROM sensor_readings"""


def high_level_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route levels above 5 to a side output and return both the main and side outputs."""
    return jobs.split_by_level(spark, _readings_path(data_dir), scratch_path(spark))


def partition_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings to four shards partitioned by sensor and read them back."""
    return jobs.shard_readings(
        spark, _readings_path(data_dir), scratch_path(spark), by="id"
    )


def shuffle_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings to four balanced shards, avoiding hot-key skew, and read them back."""
    return jobs.shard_readings(
        spark, _readings_path(data_dir), scratch_path(spark), by="seq"
    )


DAILY_TOTALS_SQL = """
    SELECT CAST(make_timestamp(epoch_us(proc_time)) AS DATE) AS arrival_day, count(*) AS n,
           count(DISTINCT id) AS n_sensors, CAST(sum(vc) AS BIGINT) AS vc_sum
    FROM sensor_readings GROUP BY arrival_day"""


def catalog_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals from a new catalog table after a full load and a reload of the latest day."""
    source = _readings_path(data_dir)
    location = scratch_path(spark)
    database = f"sensors_{uuid.uuid4().hex}"
    days = jobs.load_daily_table(spark, source, location, database=database)
    if days:
        jobs.load_daily_table(spark, source, location, database=database, day=days[-1])
    return spark.sql(f"""
        SELECT arrival_day, count(*) AS n, count(DISTINCT id) AS n_sensors, sum(vc) AS vc_sum
        FROM {database}.readings GROUP BY arrival_day""")


COMBINED_SOURCES_SQL = f"""
    SELECT 'live' AS source, seq, id, vc, make_timestamp(ts * 1000000) AS event_time
    FROM sensor_readings WHERE ts >= 0 AND ts < 253402300800
    UNION ALL
    SELECT 'file', seq, id, vc, make_timestamp(ts * 1000)
    FROM ({csv_readings("sensor_lines", "line")}) WHERE ts >= 0 AND ts < 253402300800000"""


def sensor_sources_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union live (epoch seconds) and file (epoch milliseconds) readings with normalized event times."""
    file_readings = valid(
        decode_csv(read_table(spark, data_dir, "sensor_lines"), "line", READING_SCHEMA)
    )
    sources = {
        "live": (read_readings(spark, data_dir), "seconds"),
        "file": (file_readings, "milliseconds"),
    }
    return union_all(
        df.filter(is_valid_epoch(F.col("ts"), unit))
        .withColumns(
            {"source": F.lit(source), "event_time": event_time(F.col("ts"), unit)}
        )
        .select("source", "seq", "id", "vc", "event_time")
        for source, (df, unit) in sources.items()
    )


def _replay_insert(
    feed: ReplayFeed, topic_by_format: dict[str, str], sink: TopicTable, sql: str
) -> None:
    """Replay ``feed`` through ``sql``, which inserts from the ``<format>_readings`` tables into ``sink``."""

    def build_job(
        spark: SparkSession, broker: str, output_dir: str, state_dir: str
    ) -> StreamJob:
        tables = {
            f"{fmt}_readings": TopicTable(
                Topic(name, broker, group="relay"), READING_SCHEMA, fmt
            )
            for fmt, name in topic_by_format.items()
        }
        tables["sink"] = sink
        return topics.insert_continuously(
            spark, output_dir, state_dir, tables=tables, sql=sql
        )

    replay(build_job, [feed])


def _key_messages_by_seq(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        "CAST(key AS BIGINT) AS seq", "topic", "partition_no", "payload"
    )


def _readings_path(data_dir: str) -> str:
    return table_path(data_dir, "sensor_readings")


def _message_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    messages = read_table(spark, data_dir, "sensor_messages")
    return ReplayFeed(messages, split_in_order(messages, F.unix_micros("sent_at")))

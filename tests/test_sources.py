from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tests.awkward_rows import TS, at
from tests.helpers import (
    StreamJobHarness,
    make_arrow_table,
    to_multiset,
    make_df,
    with_proc_time,
)
from tidewatch.jobs.sensor_io import publish_json
from tidewatch.jobs.topics import archive_topic, ingest_json_topic, insert_into_topic
from tidewatch.schemas import READING_SCHEMA, TABLE_SCHEMAS
from tidewatch.sources.files import CsvTable, read_log, read_records
from tidewatch.sources.topics import Topic, from_kafka_records, to_kafka_records
from tidewatch.streaming.job import create_append_job


def test_text_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    for name, start in (("b.log", 300), ("a.log", 0), ("c.log", 600)):
        (tmp_path / name).write_text(
            "".join(f"{n}\n" for n in range(start, start + 300))
        )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    small_split_session.conf.set("spark.sql.files.openCostInBytes", 1)
    numbered_df = read_log(small_split_session, str(tmp_path), "text")
    assert to_multiset(numbered_df, "seq", "line") == to_multiset(
        (n, str(n)) for n in range(900)
    )


def test_csv_table_supports_custom_delimiters(spark, tmp_path):
    (tmp_path / "part").write_text('a;1;2#"b;c";;#broken')
    table = CsvTable(str(tmp_path), READING_SCHEMA, separator=";", line_separator="#")
    assert to_multiset(table.read(spark)) == to_multiset(
        [("a", 1, 2), ("b;c", None, None)]
    )
    assert to_multiset(table.rejects(spark), "line") == to_multiset([("broken",)])


def test_streaming_csv_table_supports_windowed_sql(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "part").write_text("a,1000,10\na,1999,20\na,2000,5\na,7000,1\n")
    table = CsvTable(str(tmp_path / "in"), READING_SCHEMA, time_column="ts")
    table.register(spark, "live", streaming=True)
    sums_df = spark.sql(
        "SELECT id, sum(vc) AS total FROM live GROUP BY id, window(t, '2 seconds')"
    )
    job = create_append_job(
        sums_df, "sums", str(tmp_path / "out"), str(tmp_path / "state")
    ).drain()
    assert to_multiset(job.read("sums")) == to_multiset([("a", 30)])


def test_kafka_consumer_options():
    topic = Topic("sensor", "kafka://broker.example:9092", "alerts", "latest")
    assert topic.consumer_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "sensor",
        "startingOffsets": "latest",
        "kafka.group.id": "alerts",
    }
    topic_from_timestamp = Topic("sensor", topic.location, start="17")
    assert topic_from_timestamp.consumer_options()["startingTimestamp"] == "17"


def test_kafka_record_conversion_round_trips(spark):
    schema = (
        "value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = from_kafka_records(
        make_df(spark, [("水".encode(), "sensor", 2, 7, at(0))], schema)
    )
    assert to_multiset(
        messages_df, "partition_no", "offset_no", "payload"
    ) == to_multiset([(2, 7, "水")])
    records_df = to_kafka_records(messages_df.withColumnRenamed("topic", "key"))
    assert records_df.first().asDict() == {
        "key": "sensor",
        "value": "水",
        "partition": 2,
    }


def test_ingest_deduplicates_messages_within_and_across_batches(spark, tmp_path):
    def make_messages(*offsets):
        return [(offset, 0, "sensor", at(offset), "{}") for offset in offsets]

    harness = StreamJobHarness(
        spark,
        tmp_path,
        ingest_json_topic,
        "sensor_messages",
        start=str((TS + 2) * 1000),
    )
    job = harness.run(
        [make_messages(1, 2, 5, 5), make_messages(3, 5, 6), make_messages(2, 3)]
    )
    assert to_multiset(job.read("readings"), "offset_no") == to_multiset(
        [(2,), (3,), (5,), (6,)]
    )


def test_readings_round_trip_through_json_topic(spark, tmp_path):
    readings = [(1, 'q"\n水', None, -1), (2, None, 2**40, None)]
    harness = StreamJobHarness(spark, tmp_path, ingest_json_topic, "sensor_messages")
    pq.write_table(
        make_arrow_table(with_proc_time(readings), TABLE_SCHEMAS["sensor_readings"]),
        tmp_path / "in",
    )
    for _ in range(2):
        publish_json(
            spark, str(tmp_path / "in"), str(tmp_path / "sensor_messages"), where="true"
        )
    consumed_df = harness.job().drain().read("readings")
    assert to_multiset(consumed_df, "offset_no", *READING_SCHEMA.names) == to_multiset(
        readings
    )


def test_start_latest_skips_existing_messages_and_resumes_without_loss(spark, tmp_path):
    def make_messages(*partition_offsets):
        return [
            (offset, partition, "t", at(0), f'"p\n{partition}",{offset},')
            for partition, offset in partition_offsets
        ]

    harness = StreamJobHarness(
        spark, tmp_path, archive_topic, "sensor_messages", topic="t", start="latest"
    )
    harness.deliver(make_messages((0, 1), (0, 3)))
    harness.run(
        [make_messages((0, 2), (0, 3), (0, 4), (1, 0)), make_messages((0, 4), (0, 5))]
    )
    archived_df = read_records(spark, f"{tmp_path}/output/archive/records")
    assert to_multiset(archived_df) == to_multiset(
        zip(['"p\n0"|4|', '"p\n1"|0|', '"p\n0"|5|'])
    )


def test_insert_distributes_rows_across_sink_partitions(spark, tmp_path):
    def build_job(spark, broker, output, state, query):
        tables = {
            "words": {
                "topic": "in",
                "location": broker,
                "columns": "w string",
                "format": "json",
            },
            "sizes": {
                "topic": "out",
                "location": output,
                "columns": "n int",
                "format": "csv",
            },
        }
        tables["sizes"]["partitions"] = 2
        sql = f"insert into sizes {query}"
        return insert_into_topic(
            spark, output, state, tables=json.dumps(tables), sql=sql
        )

    def make_messages(*word_lengths):
        return [
            (length, 7, "in", at(0), json.dumps({"w": "x" * length}))
            for length in word_lengths
        ]

    harness = StreamJobHarness(
        spark,
        tmp_path,
        build_job,
        "sensor_messages",
        query="SELECT length(w) FROM words",
    )
    harness.run([make_messages(1), make_messages(1, 2), make_messages(3)])
    published_df = Topic("out", f"{tmp_path}/output").published(spark)
    assert to_multiset(
        published_df, "partition_no", "offset_no", "payload"
    ) == to_multiset([(0, 0, "1"), (1, 0, "2"), (0, 1, "3")])
    harness.settings["query"] = "SELECT count(*) FROM words"
    with pytest.raises(ValueError, match="on its own"):
        harness.job()

"""Jobs that consume topics, deduplicating redelivered messages so each is processed once."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.records import encode_csv, select_invalid_rows, valid
from tidewatch.operators.routing import union_all
from tidewatch.schemas import READING_SCHEMA
from tidewatch.sinks.files import save
from tidewatch.sources.topics import Topic, TopicTable
from tidewatch.streaming.distinct import MESSAGE_KEY, deduplicate_messages
from tidewatch.streaming.job import MicroBatch, StreamJob

INSERT = re.compile(r"\s*INSERT\s+INTO\s+(\w+)\s+(.*)", re.IGNORECASE | re.DOTALL)
# Logical plan operators whose results would depend on micro-batch boundaries.
MULTI_ROW_PLAN_PATTERN = re.compile(
    r"^\W*(Aggregate|Distinct|Except|GlobalLimit|Intersect|Join|Offset|Window)\b|subquery#|\b"
    r"(list|exists)#",
    re.MULTILINE,
)


def ingest_json_topic(
    spark: SparkSession,
    broker: str,
    output: str,
    state: str,
    *,
    topic: str = "sensor",
    group: str | None = None,
    start: str = "earliest",
) -> StreamJob:
    """Deduplicate JSON messages; append valid ones to ``readings``, the rest to ``quarantine``."""
    table = TopicTable(Topic(topic, broker, group, start), READING_SCHEMA, "json")

    def process_batch(batch: MicroBatch) -> None:
        batch.output.append(
            "readings", _ingest_new_rows(batch, {topic: table})[topic].drop("topic")
        )

    return StreamJob(
        _read_message_stream(spark, {topic: table}, state), process_batch, output, state
    )


def archive_topic(
    spark: SparkSession,
    broker: str,
    output: str,
    state: str,
    *,
    topic: str = "topic_source_sensor",
    group: str = "archive",
    start: str = "earliest",
    delimiter: str = "|",
) -> StreamJob:
    """Archive a topic's CSV readings to ``<group>/records`` as delimited files without a header.

    Each consumer group has its own offsets, archive and ``quarantine``.
    """
    table = TopicTable(Topic(topic, broker, group, start), READING_SCHEMA, "csv")
    output, state = f"{output}/{group}", f"{state}/{group}"

    def process_batch(batch: MicroBatch) -> None:
        csv_line = encode_csv(READING_SCHEMA.names, delimiter).alias("line")
        records_df = _ingest_new_rows(batch, {topic: table})[topic].select(csv_line)
        save(records_df, f"{output}/records/{batch.number:010d}", file_format="records")

    return StreamJob(
        _read_message_stream(spark, {topic: table}, state), process_batch, output, state
    )


def insert_continuously(
    spark: SparkSession,
    output: str,
    state: str,
    *,
    tables: Mapping[str, TopicTable],
    sql: str,
) -> StreamJob:
    """Run a streaming ``INSERT INTO sink SELECT ...`` over the topics declared in ``tables``.

    All tables except the sink are sources and expose the metadata columns ``topic``,
    ``partition_no``, ``offset_no`` and ``sent_at``. The query may filter, project, explode and
    union, but must process each message independently. Invalid messages go to ``quarantine``.
    """
    insert_match = INSERT.fullmatch(sql)
    if not insert_match or insert_match[1] not in tables or len(tables) < 2:
        raise ValueError(
            f"expected INSERT INTO one of {sorted(tables)}, from the others"
        )
    sink_name, query = insert_match.groups()
    sources = {name: table for name, table in tables.items() if name != sink_name}

    def process_batch(batch: MicroBatch) -> None:
        for name, df in _ingest_new_rows(batch, sources).items():
            df.createOrReplaceTempView(name)
        sent_count = batch.marks.get("sent", 0)
        result_df = batch.rows.sparkSession.sql(query)
        batch.marks["sent"] = sent_count + tables[sink_name].insert(
            result_df, batch.name, sent_count
        )

    messages_df = _read_message_stream(spark, sources, state)
    for name, table in sources.items():
        _to_table_rows(table.decode(messages_df), table).createOrReplaceTempView(name)
    if MULTI_ROW_PLAN_PATTERN.search(
        spark.sql(query)._jdf.queryExecution().analyzed().toString()
    ):
        raise ValueError("a continuous insert must treat each message on its own")
    return StreamJob(messages_df, process_batch, output, state)


def insert_into_topic(
    spark: SparkSession, output: str, state: str, *, tables: str, sql: str
) -> StreamJob:
    """Run a streaming ``INSERT INTO sink SELECT ...`` over topic tables declared in JSON.

    ``tables`` is a JSON object mapping each table name to the arguments of ``TopicTable.declare``.
    """
    topic_tables = {
        name: TopicTable.declare(**config)
        for name, config in json.loads(tables).items()
    }
    return insert_continuously(spark, output, state, tables=topic_tables, sql=sql)


def _read_message_stream(
    spark: SparkSession, tables: Mapping[str, TopicTable], state: str
) -> DataFrame:
    """Union the message streams of all tables, adding the table name as the ``source`` column."""
    return union_all(
        table.topic.consume(spark, f"{state}/consumers/{name}").withColumn(
            "source", F.lit(name)
        )
        for name, table in sorted(tables.items())
    )


def _ingest_new_rows(
    batch: MicroBatch, tables: Mapping[str, TopicTable]
) -> dict[str, DataFrame]:
    """Deduplicate across batches, quarantine invalid messages and return valid rows per table."""
    messages_df = deduplicate_messages(batch, batch.rows)
    decoded_dfs = {
        name: batch.cache(table.decode(messages_df.filter(F.col("source") == name)))
        for name, table in tables.items()
    }
    invalid_dfs = (
        select_invalid_rows(df, "topic", *MESSAGE_KEY, "payload")
        for df in decoded_dfs.values()
    )
    batch.output.append("quarantine", union_all(invalid_dfs))
    return {
        name: _to_table_rows(decoded_dfs[name], table) for name, table in tables.items()
    }


def _to_table_rows(decoded_df: DataFrame, table: TopicTable) -> DataFrame:
    return valid(decoded_df).select(
        *table.schema.names, "topic", *MESSAGE_KEY, "sent_at"
    )

"""Message topics backed by a Kafka cluster or by a folder of captured messages."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.folders import Folder
from tidewatch.functions.records import decode_csv, decode_json, encode_csv, encode_json
from tidewatch.operators.running import running, cumulative_count
from tidewatch.plans.scratch import materialize
from tidewatch.schemas import KEYED_MESSAGE_SCHEMA
from tidewatch.sinks.files import save
from tidewatch.sources.tables import MAX_OFFSETS_CONF, stream_reader, stream_rows

KAFKA_SCHEME = "kafka://"
CODECS = {"csv": (decode_csv, encode_csv), "json": (decode_json, encode_json)}


@dataclass(frozen=True)
class Topic:
    """The topic ``name`` at ``location``, which is ``kafka://host:port,...`` or a folder.

    Messages have ``topic``, ``partition_no``, ``offset_no``, ``sent_at`` and ``payload`` columns.
    ``start`` is a new consumer's starting position: ``earliest``, ``latest``, or a timestamp in
    epoch milliseconds. ``group`` is the Kafka consumer group ID. Kafka requires Spark's
    ``spark-sql-kafka-0-10`` package on the classpath.
    """

    name: str
    location: str
    group: str | None = None
    start: str = "earliest"

    @property
    def is_kafka(self) -> bool:
        return self.location.startswith(KAFKA_SCHEME)

    def consumer_options(self) -> dict[str, str]:
        start_option = (
            "startingTimestamp" if self.start.isdigit() else "startingOffsets"
        )
        group_options = {"kafka.group.id": self.group} if self.group else {}
        return {
            **self._servers(),
            "subscribe": self.name,
            start_option: self.start,
            **group_options,
        }

    def consume(self, spark: SparkSession, state_path: str) -> DataFrame:
        """Read the topic as a stream with at-least-once delivery.

        For a folder topic, the ``latest`` offsets are saved under ``state_path`` on first start.
        """
        if self.is_kafka:
            reader = stream_reader(spark, MAX_OFFSETS_CONF).format("kafka")
            return from_kafka_records(reader.options(**self.consumer_options()).load())
        messages = stream_rows(spark, self.location, "sensor_messages")
        messages = messages.filter(F.col("topic") == self.name)
        if self.start.isdigit():
            return messages.filter(F.unix_millis("sent_at") >= int(self.start))
        if self.start == "latest":
            return messages.filter(
                is_after_offsets(self._offsets_on_joining(spark, state_path))
            )
        if self.start != "earliest":
            raise ValueError(
                "a topic starts at 'earliest', at 'latest' or at epoch milliseconds"
            )
        return messages

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Publish ``messages``, which must also have a ``key`` column.

        A folder topic writes each ``delivery_id`` exactly once. Kafka assigns its own offsets and
        may receive duplicates on retry, which consumers can detect by key.
        """
        if self.is_kafka:
            writer = to_kafka_records(messages).write.format("kafka")
            writer.options(**self._servers(), topic=self.name).save()
        else:
            records = messages.withColumn("topic", F.lit(self.name)).select(
                *KEYED_MESSAGE_SCHEMA.names
            )
            save(records, f"{self.location}/{self.name}/{delivery_id}")

    def has_taken(self, spark: SparkSession, delivery_id: str) -> bool:
        """Return whether ``delivery_id`` is known to be published. Always false for Kafka."""
        return (
            not self.is_kafka
            and (Folder(spark, self.location) / self.name / delivery_id).exists()
        )

    def published(self, spark: SparkSession) -> DataFrame:
        """Read the messages published to a folder topic."""
        return _read_stored_messages(spark, f"{self.location}/{self.name}")

    def _offsets_on_joining(
        self, spark: SparkSession, state_path: str
    ) -> dict[str, int]:
        state_dir = Folder(spark, state_path)
        if state_dir.read_note("joined") is None:
            stored_df = _read_stored_messages(spark, self.location).filter(
                F.col("topic") == self.name
            )
            state_dir.write_note("joined", last_offsets(stored_df))
        return state_dir.read_note("joined")

    def _servers(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.location.removeprefix(KAFKA_SCHEME)}


@dataclass(frozen=True)
class TopicTable:
    """A typed table backed by a topic. Payloads are ``csv`` or ``json`` records of ``schema``.

    Inserted rows are distributed round-robin across ``partitions``, the topic's partition count.
    """

    topic: Topic
    schema: StructType
    format: str
    partitions: int = 1

    def __post_init__(self) -> None:
        if self.format not in CODECS or self.partitions < 1:
            raise ValueError(
                f"a topic table needs a partition and a format of {sorted(CODECS)}"
            )

    @classmethod
    def declare(
        cls,
        topic: str,
        location: str,
        columns: str,
        format: str,
        partitions: int = 1,
        **options: str,
    ) -> TopicTable:
        """Define a table from DDL such as ``id string, vc int``, with optional ``group`` and ``start``."""
        return cls(
            Topic(topic, location, **options),
            StructType.fromDDL(columns),
            format,
            partitions,
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        """Parse payloads into the table's columns, adding a ``reason`` for invalid messages."""
        decode, _ = CODECS[self.format]
        return decode(messages, "payload", self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows inserted into a folder topic."""
        return self.decode(self.topic.published(spark).select("payload")).select(
            *self.schema.names
        )

    def insert(self, rows: DataFrame, delivery_id: str, sent_count: int = 0) -> int:
        """Publish ``rows`` after ``sent_count`` earlier rows and return the number inserted.

        Columns are matched by position. An extra trailing column is used as the message key.
        """
        columns, (_, encode) = self.schema.names, CODECS[self.format]
        if len(rows.columns) == len(columns):
            rows = rows.withColumn("_key", F.lit(None))
        typed_df = rows.toDF(*columns, "_key").withColumns(
            {
                field.name: F.col(field.name).cast(field.dataType)
                for field in self.schema
            }
        )
        messages = typed_df.select(F.col("_key").cast("string"), encode(columns)).toDF(
            "key", "payload"
        )
        messages = materialize(
            messages.withColumn("_row", F.monotonically_increasing_id())
        )
        if not self.topic.has_taken(rows.sparkSession, delivery_id):
            records = running(
                messages, [], ["_row"], {"_count": cumulative_count()}
            ).selectExpr(
                "*",
                f"int((_count + {sent_count} - 1) % {self.partitions}) AS partition_no",
                f"(_count + {sent_count} - 1) div {self.partitions} AS offset_no",
                "now() AS sent_at",
            )
            self.topic.publish(records, delivery_id)
        return messages.count()


def last_offsets(messages: DataFrame) -> dict[str, int]:
    """Return the maximum offset in each partition of a single topic."""
    return dict(
        messages.groupBy(F.col("partition_no").cast("string"))
        .max("offset_no")
        .collect()
    )


def is_after_offsets(offsets: dict[str, int]) -> Column:
    """Return whether a message is past its partition's offset, or true if there is none."""
    offset_map = F.from_json(F.lit(json.dumps(offsets)), "map<string, long>")
    last_offset = offset_map[F.col("partition_no").cast("string")]
    return last_offset.isNull() | (F.col("offset_no") > last_offset)


def _read_stored_messages(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(KEYED_MESSAGE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("offset").alias("offset_no"),
        F.col("partition").alias("partition_no"),
        "topic",
        F.col("timestamp").alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        "key", F.col("payload").alias("value"), F.col("partition_no").alias("partition")
    )

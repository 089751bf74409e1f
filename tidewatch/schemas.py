"""Explicit schemas for the jobs' input records and tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Records parsed from text lines or messages. ``vc`` is a sensor's water level.
READING_SCHEMA = build_schema(id=STRING, ts=BIGINT, vc=INT)
SHOP_LOG_SCHEMAS = {
    "behavior": build_schema(
        user_id=BIGINT,
        item_id=BIGINT,
        category_id=INT,
        behavior=STRING,
        event_time=BIGINT,
    ),
    "order": build_schema(
        order_id=BIGINT, event_type=STRING, tx_id=STRING, event_time=BIGINT
    ),
    "receipt": build_schema(tx_id=STRING, pay_channel=STRING, event_time=BIGINT),
}

# Stored tables. ``seq`` is a unique arrival sequence number and ``proc_time`` is the processing
# time (wall-clock time at arrival).
TABLE_SCHEMAS = {
    "sensor_readings": build_schema(
        seq=BIGINT, id=STRING, ts=BIGINT, vc=INT, proc_time=TIMESTAMP
    ),
    "sensor_lines": build_schema(seq=BIGINT, line=STRING),
    "sensor_messages": build_schema(
        offset_no=BIGINT,
        partition_no=INT,
        topic=STRING,
        sent_at=TIMESTAMP,
        payload=STRING,
    ),
    "text_lines": build_schema(
        seq=BIGINT, feed=STRING, line=STRING, proc_time=TIMESTAMP
    ),
    "number_lines": build_schema(seq=BIGINT, feed=STRING, line=STRING),
    "switch_commands": build_schema(seq=BIGINT, command=STRING, proc_time=TIMESTAMP),
    "user_behavior": build_schema(
        user_id=BIGINT, item_id=BIGINT, category_id=INT, behavior=STRING, ts=BIGINT
    ),
    "marketing_events": build_schema(
        user_id=BIGINT, behavior=STRING, channel=STRING, ts=BIGINT
    ),
    "order_events": SHOP_LOG_SCHEMAS["order"],
    "pay_receipts": SHOP_LOG_SCHEMAS["receipt"],
    "shop_log_lines": build_schema(seq=BIGINT, log_name=STRING, line=STRING),
    "login_events": build_schema(
        seq=BIGINT, user_id=BIGINT, ip=STRING, event_type=STRING, event_time=BIGINT
    ),
}
KEYED_MESSAGE_SCHEMA = StructType(
    [*TABLE_SCHEMAS["sensor_messages"], StructField("key", STRING)]
)

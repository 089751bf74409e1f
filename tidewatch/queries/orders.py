"""Queries over orders and their payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.jobs import orders as jobs
from tidewatch.plans.scratch import scratch_path
from tidewatch.sources.tables import read_table
from tidewatch.streaming.replay import (
    DEFAULT_DELIVERY_COUNT,
    ReplayFeed,
    split_unordered,
    replay_unordered,
)

TIMED_OUT_ORDERS_SQL = """
    SELECT order_id, created_at, created_at + 900 AS deadline
    FROM (
        SELECT order_id, min(event_time) AS created_at FROM order_events
        WHERE event_type = 'create' AND order_id IS NOT NULL AND event_time IS NOT NULL
        GROUP BY order_id) o
    WHERE NOT EXISTS (
        FROM order_events p
        WHERE p.order_id = o.order_id AND p.event_type = 'pay'
              AND p.event_time >= created_at AND p.event_time < created_at + 900)"""


def order_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that were not paid within 15 minutes of creation."""
    events, _ = _read_order_tables(spark, data_dir)
    return replay_unordered(jobs.order_timeouts, events).read("timed_out")


RECONCILED_PAYMENTS_SQL = """
    SELECT coalesce(p.tx_id, r.tx_id) AS tx_id,
           CASE WHEN r.tx_id IS NULL THEN 'order_only' WHEN p.tx_id IS NULL THEN 'receipt_only'
                ELSE 'matched' END AS status,
           order_id, p.event_time AS order_time, pay_channel, r.event_time AS receipt_time
    FROM (
        SELECT DISTINCT * FROM order_events
        WHERE event_type = 'pay' AND tx_id <> '' AND event_time IS NOT NULL) p
    FULL JOIN (SELECT DISTINCT * FROM pay_receipts WHERE tx_id <> '' AND event_time IS NOT NULL) r
    ON p.tx_id = r.tx_id AND abs(p.event_time - r.event_time) <= 5"""


def order_reconcile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments to receipts within five seconds, keeping unmatched rows from both sides."""
    return replay_unordered(
        jobs.reconcile_payments, *_read_order_tables(spark, data_dir)
    ).read("report")


ORDER_STATUS_SQL = """
    SELECT order_id, min(event_time) FILTER (event_type = 'create') AS created_at,
           min(event_time) FILTER (event_type = 'pay') AS paid_at,
           CASE WHEN bool_or(event_type = 'pay' AND tx_id <> ''
                             AND tx_id IN (SELECT tx_id FROM pay_receipts)) THEN 'settled'
                WHEN paid_at IS NOT NULL THEN 'paid' ELSE 'created' END AS status
    FROM order_events
    WHERE event_type IN ('create', 'pay') AND order_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY order_id"""


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events and receipts batch by batch and return the final order status table."""
    feeds = [
        ReplayFeed(df, split_unordered(df))
        for df in _read_order_tables(spark, data_dir)
    ]
    output_dir = scratch_path(spark)
    for batch_id in range(DEFAULT_DELIVERY_COUNT):
        orders, receipts = (feed.hand_in(batch_id) for feed in feeds)
        status = jobs.merge_order_delivery(
            spark, orders, receipts, output_dir, str(batch_id)
        )
    return status


def _read_order_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("order_events", "pay_receipts")
    ]

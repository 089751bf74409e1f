"""Queries over raw shop log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.jobs import shop_logs as jobs
from tidewatch.plans.scratch import scratch_path
from tidewatch.queries.sql_parts import parse_integer
from tidewatch.schemas import SHOP_LOG_SCHEMAS
from tidewatch.sources.tables import read_table, table_path
from tidewatch.streaming.replay import replay_in_order

_FIELDS = "SELECT seq, log_name, string_split(line, ',') AS f FROM shop_log_lines"
_LOGS = f"""
    behaviors AS (
        SELECT seq, {parse_integer("f[1]", "BIGINT")} AS user_id, {parse_integer("f[2]", "BIGINT")} AS item_id,
               {parse_integer("f[3]", "INTEGER")} AS category_id, f[4] AS behavior,
               {parse_integer("f[5]", "BIGINT")} AS event_time
        FROM ({_FIELDS})
        WHERE log_name = 'behavior' AND user_id IS NOT NULL AND item_id IS NOT NULL
              AND category_id IS NOT NULL AND event_time IS NOT NULL),
    order_lines AS (
        SELECT seq, {parse_integer("f[1]", "BIGINT")} AS order_id, f[2] AS event_type, f[3] AS tx_id,
               {parse_integer("f[4]", "BIGINT")} AS event_time
        FROM ({_FIELDS})
        WHERE log_name = 'order' AND order_id IS NOT NULL AND event_time IS NOT NULL),
    receipt_lines AS (
        SELECT seq, f[1] AS tx_id, f[2] AS pay_channel, {parse_integer("f[3]", "BIGINT")} AS event_time
        FROM ({_FIELDS})
        WHERE log_name = 'receipt' AND event_time IS NOT NULL)"""

TYPED_LOG_LINES_SQL = f"""
    WITH {_LOGS}
    SELECT l.seq, log_name, r.seq IS NOT NULL AS valid, user_id, item_id, category_id, behavior,
           order_id, event_type, tx_id, pay_channel, event_time
    FROM shop_log_lines l LEFT JOIN (
        FROM behaviors UNION ALL BY NAME FROM order_lines UNION ALL BY NAME FROM receipt_lines) r
    ON l.seq = r.seq"""


def shop_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the logs and return the union of the three typed tables and the quarantine table."""
    tables = jobs.ingest_logs(
        spark, _log_lines_path(data_dir), scratch_path(spark), file_format="parquet"
    )
    lines = tables["quarantine"].select("seq", "log_name", F.lit(False).alias("valid"))
    for name in SHOP_LOG_SCHEMAS:
        valid_lines = tables[name].withColumns(
            {"log_name": F.lit(name), "valid": F.lit(True)}
        )
        lines = lines.unionByName(valid_lines, allowMissingColumns=True)
    return lines.select(
        *(name for name in lines.columns if name != "event_time"), "event_time"
    )


VISITOR_TRACE_SQL = f"""
    WITH {_LOGS}
    SELECT seq, user_id, count(*) FILTER (is_first) OVER (ORDER BY seq) AS visitors
    FROM (
        SELECT seq, user_id, seq = min(seq) OVER (PARTITION BY user_id) AS is_first
        FROM behaviors WHERE behavior = 'pv')"""


def rolling_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page view with the exact cumulative count of distinct visitors."""
    source_path = _log_lines_path(data_dir)
    output_dir = scratch_path(spark)
    return jobs.trace_unique_visitors(
        spark, source_path, output_dir, file_format="parquet"
    )


def rolling_unique_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``rolling_unique_visitors`` as a streaming query."""
    lines = read_table(spark, data_dir, "shop_log_lines")
    job = replay_in_order(jobs.follow_unique_visitors, lines, file_format="parquet")
    return job.read("visitors")


RECONCILED_LOGS_SQL = f"""
    WITH {_LOGS}
    SELECT tx_id,
           CASE WHEN r.n IS NULL THEN 'order_only' WHEN o.n IS NULL THEN 'receipt_only'
                ELSE 'matched' END AS status,
           order_id, order_time, pay_channel, receipt_time,
           coalesce(o.n, 0) AS n_orders, coalesce(r.n, 0) AS n_receipts
    FROM (
        SELECT tx_id, arg_min(order_id, seq) AS order_id, arg_min(event_time, seq) AS order_time,
               count(*) AS n
        FROM order_lines GROUP BY tx_id) o
    FULL JOIN (
        SELECT tx_id, arg_min(pay_channel, seq) AS pay_channel,
               arg_min(event_time, seq) AS receipt_time, count(*) AS n
        FROM receipt_lines GROUP BY tx_id) r USING (tx_id)
    WHERE tx_id <> ''"""


def order_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each transaction id appears in the order log, the receipt log or both."""
    source_path = _log_lines_path(data_dir)
    return jobs.reconcile_logs(
        spark, source_path, source_path, scratch_path(spark), file_format="parquet"
    )


def _log_lines_path(data_dir: str) -> str:
    return table_path(data_dir, "shop_log_lines")

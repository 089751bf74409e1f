"""Jobs that process a shop's raw behaviour, order and receipt logs.

A source is either a directory of plain ``text`` files or a ``parquet`` dataset of all logs, with
the columns ``seq``, ``log_name`` and ``line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.records import (
    REASON_COL,
    decode_plain,
    select_invalid_rows,
    valid,
)
from tidewatch.operators.routing import union_all
from tidewatch.operators.running import running_distinct_count
from tidewatch.plans.scratch import materialize
from tidewatch.schemas import SHOP_LOG_SCHEMAS
from tidewatch.sinks.files import save
from tidewatch.sources.files import number_lines, read_lines, read_log, with_split
from tidewatch.sources.tables import stream_rows
from tidewatch.streaming.job import MicroBatch, StreamJob
from tidewatch.streaming.ordered import enforce_arrival_order

LINE_COLUMNS = ("seq", "log_name", "line")


def ingest_logs(
    spark: SparkSession, source: str, output: str, *, file_format: str = "text"
) -> dict[str, DataFrame]:
    """Write one typed table per log, and all invalid lines to ``quarantine``.

    Text logs are read from ``behavior``, ``order`` and ``receipt`` subdirectories of ``source``.
    """
    is_text = file_format == "text"
    logs = {
        name: _decode_log(
            spark, f"{source}/{name}" if is_text else source, name, file_format
        )
        for name in SHOP_LOG_SCHEMAS
    }
    invalid_dfs = [
        select_invalid_rows(log_df, *LINE_COLUMNS) for log_df in logs.values()
    ]
    if not is_text:
        unknown_logs_df = read_log(spark, source, file_format).filter(
            ~F.col("log_name").isin(*SHOP_LOG_SCHEMAS)
        )
        invalid_dfs.append(
            unknown_logs_df.select(
                *LINE_COLUMNS, F.lit("unknown log").alias(REASON_COL)
            )
        )
    tables = {
        name: valid(log_df).drop("log_name", "line") for name, log_df in logs.items()
    }
    tables["quarantine"] = union_all(invalid_dfs)
    return {name: save(df, f"{output}/{name}") for name, df in tables.items()}


def trace_unique_visitors(
    spark: SparkSession, source: str, output: str, *, file_format: str = "text"
) -> DataFrame:
    """Write each page view to ``visitors`` with the exact running count of distinct users."""
    log_df = _decode_log(spark, source, "behavior", file_format)
    is_page_view = F.col("behavior") == "pv"
    page_views_df = _quarantine_invalid(
        log_df.filter(is_page_view | F.col(REASON_COL).isNotNull()), output, "user_id"
    )
    counts_df = running_distinct_count(
        page_views_df.select("seq", "user_id"), "seq", "user_id", "visitors"
    )
    return save(counts_df, f"{output}/visitors")


def follow_unique_visitors(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    *,
    file_format: str = "text",
) -> StreamJob:
    """Run ``trace_unique_visitors`` as a stream, appending to ``visitors`` and ``quarantine``.

    A stateful aggregation with map-side combine keeps one entry per visitor in Spark's state
    store. It adds a row with a null ``line`` to each batch for every visitor first seen in it.
    """
    is_text = file_format == "text"
    is_page_view = F.col("behavior") == "pv"

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        is_line = F.col("line").isNotNull()
        line_count, new_visitor_count = batch_df.agg(
            F.count_if(is_line), F.count_if(~is_line)
        ).first()
        line_offset = batch.marks.get("lines", 0)
        prior_visitor_count = batch.marks.get("visitors", 0)
        batch.marks.update(
            lines=line_offset + line_count,
            visitors=prior_visitor_count + new_visitor_count,
        )
        lines_df = batch_df.filter(is_line)
        new_visitors_df = batch_df.filter(~is_line).select("user_id")
        batch.rows = number_lines(lines_df, line_offset) if is_text else lines_df
        enforce_arrival_order(batch, ["seq"])
        batch.output.append(
            "quarantine", select_invalid_rows(batch.rows, "seq", "line")
        )
        page_views_df = batch.rows.filter(is_page_view).select("seq", "user_id")
        counts_df = running_distinct_count(
            page_views_df, "seq", "user_id", "visitors", among=new_visitors_df
        )
        batch.output.append(
            "visitors",
            counts_df.withColumn("visitors", F.col("visitors") + prior_visitor_count),
        )

    if is_text:
        lines_df = with_split(read_lines(spark, landing, streaming=True))
    else:
        lines_df = stream_rows(spark, landing, "shop_log_lines").filter(
            "log_name = 'behavior'"
        )
    log_df = decode_plain(lines_df, "line", SHOP_LOG_SCHEMAS["behavior"])
    views_by_user = (
        log_df.filter(is_page_view).withColumn("batch", F.now()).groupBy("user_id")
    )
    is_new = (F.min("batch") == F.max("batch")).alias("is_new")
    new_visitors_df = views_by_user.agg(is_new).filter("is_new").select("user_id")
    combined_df = log_df.unionByName(new_visitors_df, allowMissingColumns=True)
    return StreamJob(combined_df, process_batch, output, state, mode="update")


def reconcile_logs(
    spark: SparkSession,
    orders: str,
    receipts: str,
    output: str,
    *,
    file_format: str = "text",
) -> DataFrame:
    """Reconcile orders and receipts, writing each transaction ID's match status to ``report``.

    The logs are unioned and aggregated rather than joined, so duplicate IDs cause no fan-out.
    """
    combined_df = _decode_log(spark, orders, "order", file_format).unionByName(
        _decode_log(spark, receipts, "receipt", file_format), allowMissingColumns=True
    )
    valid_df = _quarantine_invalid(
        combined_df, output, "tx_id", "order_id", "pay_channel", "event_time"
    )

    def get_first_value(column: str, log_name: str) -> Column:
        return F.min_by(column, F.when(F.col("log_name") == log_name, F.col("seq")))

    n_orders, n_receipts = (
        F.count_if(F.col("log_name") == name) for name in ("order", "receipt")
    )
    status = F.when(n_receipts == 0, "order_only").when(n_orders == 0, "receipt_only")
    report_df = (
        valid_df.filter(F.col("tx_id") != "")
        .groupBy("tx_id")
        .agg(
            status.otherwise("matched").alias("status"),
            get_first_value("order_id", "order").alias("order_id"),
            get_first_value("event_time", "order").alias("order_time"),
            get_first_value("pay_channel", "receipt").alias("pay_channel"),
            get_first_value("event_time", "receipt").alias("receipt_time"),
            n_orders.alias("n_orders"),
            n_receipts.alias("n_receipts"),
        )
    )
    return save(report_df, f"{output}/report")


def _decode_log(
    spark: SparkSession, source: str, log_name: str, file_format: str
) -> DataFrame:
    lines_df = read_log(spark, source, file_format)
    if "log_name" not in lines_df.columns:
        lines_df = lines_df.withColumn("log_name", F.lit(log_name))
    log_df = lines_df.filter(F.col("log_name") == log_name).select(*LINE_COLUMNS)
    return decode_plain(log_df, "line", SHOP_LOG_SCHEMAS[log_name])


def _quarantine_invalid(decoded_df: DataFrame, output: str, *columns: str) -> DataFrame:
    """Parse once, write invalid lines to ``quarantine``, and return valid rows with ``columns``."""
    invalid_line = F.when(F.col(REASON_COL).isNotNull(), F.col("line"))
    parsed_df = materialize(
        decoded_df.select(
            "seq", "log_name", invalid_line.alias("line"), *columns, REASON_COL
        )
    )
    save(select_invalid_rows(parsed_df, *LINE_COLUMNS), f"{output}/quarantine")
    return valid(parsed_df)

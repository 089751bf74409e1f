"""Order and payment jobs. Input may arrive out of order, and late rows are never dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.times import floor_to
from tidewatch.operators.joins import interval_join, join_on_keys
from tidewatch.operators.routing import union_all
from tidewatch.plans.scratch import materialize
from tidewatch.sinks.tables import KeyedTable
from tidewatch.sources.tables import read_rows, stream_rows
from tidewatch.streaming.history import PERIOD_SECONDS, HistoryTable
from tidewatch.streaming.job import MicroBatch, StreamJob

PAYMENT_COLUMNS = ["tx_id", "order_id", "order_time"]
RECEIPT_COLUMNS = ["tx_id", "pay_channel", "receipt_time"]
REPORT_COLUMNS = [
    "tx_id",
    "status",
    "order_id",
    "order_time",
    "pay_channel",
    "receipt_time",
]


def order_timeouts(
    spark: SparkSession, landing: str, output: str, state: str, *, limit: int = 900
) -> StreamJob:
    """Maintain the ``timed_out`` table of orders not paid within ``limit`` seconds of creation.

    An order is upserted once event time reaches its deadline, and deleted if a late event shows
    that it was paid on time.
    """

    def process_batch(batch: MicroBatch) -> None:
        periods_df = batch.cache(batch.rows)
        max_event_time = F.greatest(F.max("latest"), F.lit(batch.marks.get("clock")))
        batch.marks["clock"] = periods_df.agg(max_event_time).first()[0]

        # Only the period of an order's earliest create event counts; payments are never retracted.
        earliest_df = periods_df.filter(F.isnull("period")).select(
            "order_id", "created_at"
        )
        updates_df = periods_df.dropna(subset=["period"]).join(
            earliest_df, earliest_df.columns, "semi"
        )
        updates_df = updates_df.select("order_id", "created_at", "unpaid")
        status_df = batch.cache(
            updates_df.unionByName(batch.carried("waiting", updates_df))
            .groupBy("order_id")
            .agg(F.min(F.struct("created_at", "unpaid")).alias("verdict"))
            .select("order_id", "verdict.*")
        )
        deadline = F.col("created_at") + limit
        is_overdue = F.lit(True) if batch.final else deadline <= batch.marks["clock"]
        batch.carry("waiting", status_df.filter(F.col("unpaid") & ~is_overdue))
        missed_deadline = F.when(F.col("unpaid") & is_overdue, deadline).alias(
            "deadline"
        )
        report_df = status_df.select("order_id", "created_at", missed_deadline)
        batch.output.upsert(
            "timed_out", report_df, ["order_id"], delete=F.isnull("deadline")
        )

    events_df = stream_rows(spark, landing, "order_events").dropna(
        subset=["order_id", "event_time"]
    )
    return StreamJob(
        _summarize_order_periods(events_df, limit),
        process_batch,
        output,
        state,
        mode="update",
        waits=True,
    )


def _summarize_order_periods(events_df: DataFrame, limit: int) -> DataFrame:
    """Compute the earliest creation time and an unpaid flag per order and ``limit``-second period.

    A deadline falls in the period after the order's creation, so only the last payment of one period
    and the first of the next are needed. State size is independent of the number of payments.
    Every event also updates its order's null-period row, which holds the overall earliest creation
    time. Spark's state store therefore supplies everything a batch needs without reading history.
    """
    event_time = F.col("event_time")
    is_payment = F.col("event_type") == "pay"
    event_period = floor_to(event_time, limit)
    target_periods = F.array_distinct(
        F.array(F.lit(None), event_period, F.when(is_payment, event_period - limit))
    )
    created_at = F.min(F.when(F.col("event_type") == "create", event_time))
    last_paid_at = F.max(
        F.when(is_payment & (event_period == F.col("period")), event_time)
    )
    next_paid_at = F.min(F.when(event_period > F.col("period"), event_time))
    is_paid = F.coalesce(
        (last_paid_at >= created_at) | (next_paid_at < created_at + limit), F.lit(False)
    )
    return (
        events_df.withColumn("period", F.explode(target_periods))
        .groupBy("order_id", "period")
        .agg(
            created_at.alias("created_at"),
            (~is_paid).alias("unpaid"),
            F.max(event_time).alias("latest"),
        )
    )


def reconcile_payments(
    spark: SparkSession,
    orders: str,
    receipts: str,
    output: str,
    state: str,
    *,
    tolerance: int = 5,
    period: int = PERIOD_SECONDS,
) -> StreamJob:
    """Match each transaction's payments and receipts within ``tolerance`` seconds.

    Matches are appended to ``report`` as soon as both sides arrive, and unmatched rows when the
    input ends. History is partitioned by ``period``, which must not change between runs, and each
    batch reads only the partitions it needs.
    """

    def match_payments(payments_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
        time_cols = ("order_time", "receipt_time")
        return interval_join(
            payments_df, receipts_df, ["tx_id"], *time_cols, -tolerance, tolerance
        )

    def split_by_source(df: DataFrame) -> list[DataFrame]:
        return [
            df.dropna(subset=columns[-1]).select(*columns)
            for columns in (PAYMENT_COLUMNS, RECEIPT_COLUMNS)
        ]

    def process_batch(batch: MicroBatch) -> None:
        history = HistoryTable(
            batch, "seen", F.coalesce("order_time", "receipt_time"), period
        )
        batch_df = batch.rows.select(*PAYMENT_COLUMNS, *RECEIPT_COLUMNS[1:])
        if batch.final:
            report_df = _find_unmatched(
                *split_by_source(history.everything(batch_df)), tolerance
            )
        else:
            history_df = history.near(batch_df, tolerance)
            new_df = batch.cache(
                join_on_keys(
                    batch_df.distinct(), history_df, batch_df.columns, "left_anti"
                )
            )
            history.add(new_df)
            (new_payments_df, new_receipts_df), (old_payments_df, old_receipts_df) = (
                split_by_source(new_df),
                split_by_source(history_df),
            )
            matched_dfs = [
                match_payments(new_payments_df, new_receipts_df.union(old_receipts_df)),
                match_payments(old_payments_df, new_receipts_df),
            ]
            report_df = union_all(matched_dfs).withColumn("status", F.lit("matched"))
        batch.output.append("report", report_df.select(*REPORT_COLUMNS))

    payments_df = stream_rows(spark, orders, "order_events").filter(
        F.col("event_type") == "pay"
    )
    receipts_df = stream_rows(spark, receipts, "pay_receipts")
    combined_df = payments_df.withColumnRenamed("event_time", "order_time").unionByName(
        receipts_df.withColumnRenamed("event_time", "receipt_time"),
        allowMissingColumns=True,
    )
    return StreamJob(
        combined_df.filter(F.col("tx_id") != ""),
        process_batch,
        output,
        state,
        waits=True,
    )


def _find_unmatched(
    payments: DataFrame, receipts: DataFrame, tolerance: int
) -> DataFrame:
    """Return the payments and receipts that have no match within ``tolerance`` seconds.

    Timestamps are deduplicated before the join to limit fan-out when rows share a transaction ID.
    """
    sources = {
        "order_only": (payments, "order_time"),
        "receipt_only": (receipts, "receipt_time"),
    }
    join_key_dfs = [
        df.select("tx_id", time_col).distinct() for df, time_col in sources.values()
    ]
    matched_df = interval_join(
        *join_key_dfs, ["tx_id"], "order_time", "receipt_time", -tolerance, tolerance
    )
    unmatched_payments_df, unmatched_receipts_df = (
        df.join(matched_df, ["tx_id", time_col], "left_anti").withColumn(
            "status", F.lit(status)
        )
        for status, (df, time_col) in sources.items()
    )
    return unmatched_payments_df.unionByName(
        unmatched_receipts_df, allowMissingColumns=True
    )


def merge_order_delivery(
    spark: SparkSession, orders: str, receipts: str, output: str, delivery: str
) -> DataFrame:
    """Merge one incremental load of order events and receipts into the ``status`` table.

    Payments and receipts are also stored in separate tables because either may arrive first. Those
    tables are merged before ``status``, so retrying the same call completes an interrupted load.
    """
    events_df = read_rows(spark, orders, "order_events").dropna(
        subset=["order_id", "event_time"]
    )
    events_df = events_df.filter(F.col("event_type").isin("create", "pay"))
    has_tx_id = F.col("tx_id") != ""
    new_payments_df = events_df.filter(
        (F.col("event_type") == "pay") & has_tx_id
    ).select("tx_id", "order_id")
    new_receipts_df = (
        read_rows(spark, receipts, "pay_receipts").filter(has_tx_id).select("tx_id")
    )

    payments_table = KeyedTable(spark, f"{output}/payments", new_payments_df.columns)
    receipts_table = KeyedTable(spark, f"{output}/receipts", new_receipts_df.columns)
    payments_table.add(new_payments_df, delivery)
    receipts_table.add(new_receipts_df, delivery)
    receipt_tx_ids_df = new_receipts_df.union(
        receipts_table.read(matching=new_payments_df.select("tx_id"))
    )
    settled_df = payments_table.read(matching=receipt_tx_ids_df).selectExpr(
        "order_id", "'settled' AS status"
    )

    def get_event_time(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("event_time"))

    updates_df = events_df.select(
        "order_id",
        get_event_time("create").alias("created_at"),
        get_event_time("pay").alias("paid_at"),
    ).unionByName(settled_df, allowMissingColumns=True)
    status = (
        F.when(F.bool_or(F.col("status") == "settled"), "settled")
        .when(F.min("paid_at").isNotNull(), "paid")
        .otherwise("created")
    )
    status_table = KeyedTable(spark, f"{output}/status", ["order_id"])
    earliest_times = [F.min(name).alias(name) for name in ("created_at", "paid_at")]
    status_table.merge(
        materialize(updates_df), delivery, *earliest_times, status.alias("status")
    )
    return status_table.read()

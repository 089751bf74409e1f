"""E-commerce jobs for site traffic, marketing channel metrics and login alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.times import floor_to, is_valid_epoch, utc_date
from tidewatch.operators.sketches import build_hll_sketches
from tidewatch.patterns import Pattern, pair_columns
from tidewatch.sinks.files import save
from tidewatch.sources.tables import read_rows, stream_rows
from tidewatch.streaming.job import MicroBatch, StreamJob, create_upsert_job
from tidewatch.streaming.patterns import find_new_matches

SECONDS_PER_HOUR = 3600


def page_views(events: DataFrame) -> DataFrame:
    return events.filter(F.col("behavior") == "pv")


def live_channel_counts(
    spark: SparkSession, landing: str, output: str, state: str
) -> StreamJob:
    """Upsert running counts of marketing events per channel and behaviour into ``counts``."""
    keys = ["channel", "behavior"]
    events = stream_rows(spark, landing, "marketing_events")
    counts = events.groupBy(*keys).agg(F.count("*").alias("n"))
    return create_upsert_job(counts, "counts", keys, output, state)


def live_hourly_traffic(
    spark: SparkSession, landing: str, output: str, state: str
) -> StreamJob:
    """Upsert hourly page views and exact unique visitor counts into ``hours``.

    The state store holds one entry per hour and one per (hour, user). Both use map-side partial
    aggregation, so high-volume users such as crawlers do not cause skew. A user counts as a new
    visitor for an hour in the micro-batch that creates their state entry.
    """
    views = page_views(stream_rows(spark, landing, "user_behavior")).dropna(
        subset=["ts"]
    )
    is_total = F.explode(F.array(F.lit(True), F.lit(False))).alias("is_total")
    view_counts = (
        views.select(
            floor_to(F.col("ts"), SECONDS_PER_HOUR).alias("hour_start"),
            "user_id",
            is_total,
        )
        .withColumns(
            {"user_id": F.when(~F.col("is_total"), F.col("user_id")), "batch": F.now()}
        )
        .groupBy("hour_start", "is_total", "user_id")
        .agg(
            F.count("*").alias("n"), (F.min("batch") == F.max("batch")).alias("is_new")
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        updates = batch.cache(
            batch.rows.groupBy("hour_start").agg(
                F.max(F.when(F.col("is_total"), F.col("n"))).alias("page_views"),
                F.count_if(F.col("is_new") & F.col("user_id").isNotNull()).alias(
                    "visitors"
                ),
            )
        )
        hourly_totals = (
            updates.unionByName(batch.output.lookup("hours", updates, ["hour_start"]))
            .groupBy("hour_start")
            .agg(
                F.max("page_views").alias("page_views"),
                F.sum("visitors").alias("visitors"),
            )
        )
        batch.output.upsert("hours", hourly_totals, ["hour_start"])

    return StreamJob(view_counts, process_batch, output, state, mode="update")


def summarize_visitors(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write page views and a mergeable HyperLogLog sketch of visitors per category and UTC day."""
    views = page_views(read_rows(spark, source, "user_behavior"))
    dated_views = (
        views.dropna(subset=["user_id", "category_id"])
        .filter(is_valid_epoch(F.col("ts")))
        .withColumn("day", utc_date(F.col("ts")))
    )
    return save(
        build_hll_sketches(dated_views, ["category_id", "day"], "user_id"), output
    )


def login_failure_alerts(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    *,
    within: int = 3,
    delay: int = 2,
) -> StreamJob:
    """Append to ``alerts`` when a user fails two consecutive logins in under ``within`` seconds."""
    is_failure = F.col("event_type") == "fail"
    failure_pattern = (
        Pattern.begin("failure", is_failure).times(2).consecutive().within(within)
    )

    def process_batch(batch: MicroBatch) -> None:
        matches = find_new_matches(
            batch, failure_pattern, ["user_id"], "event_time", delay
        )
        time_cols = pair_columns("event_time", "time")
        alerts = matches.select("user_id", *pair_columns("seq"), *time_cols)
        batch.output.append("alerts", alerts)

    attempts = stream_rows(spark, landing, "login_events").dropna(
        subset=["user_id", "event_time"]
    )
    return StreamJob(attempts.drop("ip"), process_batch, output, state, waits=True)

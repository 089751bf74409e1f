"""Streaming jobs that track each sensor's level in arrival order.

Input is Parquet files with the ``sensor_readings`` schema, which must arrive in ``seq`` order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.user import Aggregate
from tidewatch.operators.neighbours import detect_jumps
from tidewatch.operators.running import (
    RunningAggregate,
    changelog,
    cumulative_max,
    cumulative_min,
    cumulative_count,
    total,
)
from tidewatch.sinks.tables import KeyedTable
from tidewatch.sources.readings import (
    ARRIVAL_ORDER,
    SENSOR_KEY,
    filter_level_readings,
    stream_readings,
)
from tidewatch.sources.tables import read_rows
from tidewatch.streaming.aggregates import update_aggregate
from tidewatch.streaming.job import MicroBatch, StreamJob, create_upsert_job
from tidewatch.streaming.ordered import (
    enforce_arrival_order,
    apply_with_lookback,
    update_running_aggregates,
    update_running_top,
)

TOP_THREE_COLUMNS = ["top1", "top2", "top3"]


def mean_aggregates() -> dict[str, RunningAggregate]:
    return {"n": cumulative_count(), "vc_sum": total("vc")}


def select_means(aggregated_df: DataFrame) -> DataFrame:
    return aggregated_df.select(
        "seq", "id", "n", (F.col("vc_sum") / F.col("n")).alias("mean_vc")
    )


def reduction_aggregates() -> dict[str, RunningAggregate]:
    return {"first": cumulative_min(F.struct("seq", "ts")), "vc_sum": total("vc")}


def select_reduction(aggregated_df: DataFrame) -> DataFrame:
    return aggregated_df.select(
        "seq", "id", F.col("first.ts").alias("first_ts"), "vc_sum"
    )


def peak_aggregates() -> dict[str, RunningAggregate]:
    """Return aggregates for a sensor's first reading and the first and last at its running max."""
    return {
        "first": cumulative_min(F.struct("seq", "ts")),
        "first_peak": cumulative_max(
            F.struct("vc", F.bitwise_not("seq").alias("age"), "ts")
        ),
        "last_peak": cumulative_max(F.struct("vc", "seq", "ts")),
    }


def select_peaks(aggregated_df: DataFrame) -> DataFrame:
    return aggregated_df.select(
        "seq",
        "id",
        F.col("last_peak.vc").alias("max_vc"),
        F.col("first.ts").alias("first_ts"),
        F.col("first_peak.ts").alias("first_max_ts"),
        F.col("last_peak.ts").alias("last_max_ts"),
    )


def running_level_sums(
    spark: SparkSession, landing: str, output: str, state: str
) -> StreamJob:
    """Append each reading to ``sums`` with its sensor's running level sum."""

    def transform(batch: MicroBatch) -> DataFrame:
        sums_df = update_running_aggregates(
            batch, batch.rows, SENSOR_KEY, ARRIVAL_ORDER, {"vc_sum": total("vc")}
        )
        return sums_df.drop("vc")

    return _build_trace_job(
        filter_level_readings(stream_readings(spark, landing)),
        transform,
        "sums",
        output,
        state,
    )


def running_level_means(
    spark: SparkSession, landing: str, output: str, state: str
) -> StreamJob:
    """Append each reading to ``means`` with its sensor's running mean level."""

    def transform(batch: MicroBatch) -> DataFrame:
        return select_means(
            update_running_aggregates(
                batch, batch.rows, SENSOR_KEY, ARRIVAL_ORDER, mean_aggregates()
            )
        )

    return _build_trace_job(
        filter_level_readings(stream_readings(spark, landing)),
        transform,
        "means",
        output,
        state,
    )


def running_reduction(
    spark: SparkSession, landing: str, output: str, state: str
) -> StreamJob:
    """Append each reading to ``reduced`` with its sensor's first ``ts`` and running level sum."""

    def transform(batch: MicroBatch) -> DataFrame:
        aggregated_df = update_running_aggregates(
            batch, batch.rows, SENSOR_KEY, ARRIVAL_ORDER, reduction_aggregates()
        )
        return select_reduction(aggregated_df)

    return _build_trace_job(
        filter_level_readings(stream_readings(spark, landing), "ts"),
        transform,
        "reduced",
        output,
        state,
    )


def running_level_peaks(
    spark: SparkSession, landing: str, output: str, state: str
) -> StreamJob:
    """Append each reading to ``peaks`` with its sensor's running maximum level."""

    def transform(batch: MicroBatch) -> DataFrame:
        return select_peaks(
            update_running_aggregates(
                batch, batch.rows, SENSOR_KEY, ARRIVAL_ORDER, peak_aggregates()
            )
        )

    return _build_trace_job(
        filter_level_readings(stream_readings(spark, landing), "ts"),
        transform,
        "peaks",
        output,
        state,
    )


def running_top_levels(
    spark: SparkSession, landing: str, output: str, state: str
) -> StreamJob:
    """Append each reading to ``tops`` with its sensor's running top three levels."""

    def transform(batch: MicroBatch) -> DataFrame:
        return update_running_top(
            batch, batch.rows, SENSOR_KEY, ARRIVAL_ORDER, "vc", TOP_THREE_COLUMNS
        ).drop("vc")

    return _build_trace_job(
        filter_level_readings(stream_readings(spark, landing)),
        transform,
        "tops",
        output,
        state,
    )


def level_sum_changelog(
    spark: SparkSession, landing: str, output: str, state: str
) -> StreamJob:
    """Append each update of a sensor's level sum to ``changelog`` as retract and add records."""

    def transform(batch: MicroBatch) -> DataFrame:
        aggregates = {
            "vc_sum": total("vc"),
            "old_sum": total("vc").before(),
            "n": cumulative_count(),
        }
        sums_df = update_running_aggregates(
            batch, batch.rows, SENSOR_KEY, ARRIVAL_ORDER, aggregates
        )
        changes_df = changelog(sums_df, "vc_sum", "old_sum", is_first=F.col("n") == 1)
        return changes_df.select("seq", "is_add", "id", "vc_sum")

    readings_df = stream_readings(spark, landing).select("seq", "id", "vc")
    return _build_trace_job(readings_df, transform, "changelog", output, state)


def level_jump_alerts(
    spark: SparkSession, landing: str, output: str, state: str, *, threshold: int = 10
) -> StreamJob:
    """Append to ``alerts`` when a sensor's consecutive levels differ by more than ``threshold``."""

    def detect_level_jumps(df: DataFrame) -> DataFrame:
        return detect_jumps(df, SENSOR_KEY, ARRIVAL_ORDER, "vc", threshold)

    def transform(batch: MicroBatch) -> DataFrame:
        alerts_df = apply_with_lookback(
            batch, batch.rows, SENSOR_KEY, ARRIVAL_ORDER, 1, detect_level_jumps
        )
        return alerts_df.select("seq", "id", "prev_vc", "vc")

    return _build_trace_job(
        filter_level_readings(stream_readings(spark, landing)),
        transform,
        "alerts",
        output,
        state,
    )


def reading_per_level(
    spark: SparkSession, landing: str, output: str, state: str, *, keep: str = "last"
) -> StreamJob:
    """Deduplicate by level, upserting the ``first`` or ``last`` arrival into ``readings``."""
    agg_fn = {"first": F.min, "last": F.max}[keep]
    deduplicated_df = (
        stream_readings(spark, landing)
        .dropna(subset=["vc"])
        .groupBy("vc")
        .agg(agg_fn(F.struct("seq", "id", "ts")).alias("reading"))
        .select("vc", "reading.*")
    )
    return create_upsert_job(deduplicated_df, "readings", ["vc"], output, state)


def live_aggregate(
    spark: SparkSession, landing: str, output: str, state: str, *, aggregate: Aggregate
) -> StreamJob:
    """Apply a user-defined ``aggregate`` to each sensor's levels and upsert into ``results``."""

    def process_batch(batch: MicroBatch) -> None:
        updates_df = update_aggregate(
            batch, batch.rows, SENSOR_KEY, "vc", aggregate, "result"
        )
        batch.output.upsert("results", updates_df, SENSOR_KEY)

    return StreamJob(
        stream_readings(spark, landing).select("seq", "id", "vc"),
        process_batch,
        output,
        state,
    )


def merge_reading_delivery(
    spark: SparkSession, source: str, output: str, delivery: str
) -> DataFrame:
    """Merge one delivery of readings into a table of each sensor's totals and latest level."""
    readings_df = read_rows(spark, source, "sensor_readings").dropna(
        subset=["id", "ts", "vc"]
    )
    updates_df = readings_df.select(
        "id",
        F.lit(1).alias("n"),
        F.col("vc").alias("vc_sum"),
        F.col("vc").alias("max_vc"),
        *(F.col(name).alias(f"last_{name}") for name in ("ts", "seq", "vc")),
    )
    latest_columns = ["last_ts", "last_seq", "last_vc"]
    table = KeyedTable(spark, output, SENSOR_KEY)
    table.merge(
        updates_df,
        delivery,
        F.sum("n").alias("n"),
        F.sum("vc_sum").alias("vc_sum"),
        F.max("max_vc").alias("max_vc"),
        *(
            F.max(F.struct(*latest_columns))[name].alias(name)
            for name in latest_columns
        ),
    )
    return table.read()


def _build_trace_job(
    source: DataFrame,
    transform: Callable[[MicroBatch], DataFrame],
    table_name: str,
    output: str,
    state: str,
) -> StreamJob:
    def process_batch(batch: MicroBatch) -> None:
        enforce_arrival_order(batch, ARRIVAL_ORDER)
        batch.output.append(table_name, transform(batch))

    return StreamJob(source, process_batch, output, state)

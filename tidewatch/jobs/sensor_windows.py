"""Jobs that process readings in event time using watermarks. Durations are in seconds.

The streaming jobs read Parquet files with the ``sensor_readings`` schema, which must arrive in
``seq`` order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.joins import join_on_keys
from tidewatch.operators.neighbours import with_trailing_totals
from tidewatch.operators.running import cumulative_max, cumulative_count
from tidewatch.operators.timers import DUE_COL
from tidewatch.operators.watermarks import WATERMARK, WatermarkedRows
from tidewatch.operators.windows import START, TimeWindows, place
from tidewatch.patterns import Pattern
from tidewatch.plans.scratch import materialize
from tidewatch.sinks.files import save
from tidewatch.sinks.tables import KeyedTable
from tidewatch.sources.readings import (
    EVENT_ORDER,
    READING_COLUMNS,
    SENSOR_KEY,
    events,
    stream_readings,
    filter_timestamped_readings,
)
from tidewatch.sources.tables import read_rows
from tidewatch.streaming.event_time import (
    advance_watermark,
    close_sessions,
    fire_window_counts,
    fire_event_time_timers,
    fire_windows,
    emit_in_event_order,
    assign_windows_with_batch_watermark,
)
from tidewatch.streaming.job import MicroBatch, StreamJob
from tidewatch.streaming.ordered import apply_with_lookback
from tidewatch.streaming.patterns import find_new_matches

WINDOW = ["id", START]


def window_counts(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    *,
    size: int = 5,
    slide: int | None = None,
    delay: int = 3,
) -> StreamJob:
    """Append each sensor's count per window to ``counts`` once, after the window closes."""

    def process_batch(batch: MicroBatch, readings: WatermarkedRows) -> None:
        on_time_df = place(readings, TimeWindows(size, slide), fired=0).filter(
            ~F.col("fired")
        )
        batch.output.append(
            "counts",
            fire_windows(batch, on_time_df, SENSOR_KEY, {"n": cumulative_count()}),
        )

    return _build_watermarked_job(
        filter_timestamped_readings(stream_readings(spark, landing)),
        delay,
        process_batch,
        output,
        state,
    )


def periodic_window_counts(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    *,
    size: int = 6,
    slide: int = 3,
    delay: int = 3,
) -> StreamJob:
    """Like ``window_counts``, but advance the watermark per batch, dropping fewer late rows."""

    def process_batch(batch: MicroBatch) -> None:
        on_time_df = assign_windows_with_batch_watermark(
            batch, "ts", delay, TimeWindows(size, slide)
        )
        batch.output.append(
            "counts",
            fire_windows(batch, on_time_df, SENSOR_KEY, {"n": cumulative_count()}),
        )

    return StreamJob(
        filter_timestamped_readings(stream_readings(spark, landing)),
        process_batch,
        output,
        state,
        waits=True,
    )


def window_firings(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    *,
    size: int = 5,
    delay: int = 3,
    lateness: int = 3,
) -> StreamJob:
    """Append each window's on-time count to ``firings``, then an update per accepted late row."""

    def process_batch(batch: MicroBatch, readings: WatermarkedRows) -> None:
        firings_df = fire_window_counts(
            batch, readings, SENSOR_KEY, TimeWindows(size), lateness
        )
        batch.output.append("firings", firings_df)

    return _build_watermarked_job(
        filter_timestamped_readings(stream_readings(spark, landing)),
        delay,
        process_batch,
        output,
        state,
    )


def filter_resends(
    spark: SparkSession, landing: str, output: str, state: str, *, span: int = 3600
) -> StreamJob:
    """Deduplicate readings: append first occurrences to ``readings``, duplicates to ``repeats``.

    State is retained for ``span`` seconds of event time. Older readings, and those with a null
    sensor ID or timestamp, pass through with the status ``unchecked``.
    """
    # The join sorts by these keys in order, and timestamps compare faster than sensor IDs.
    dedup_keys = ["ts", "id", "vc"]
    can_deduplicate = F.col("id").isNotNull() & ~F.col("forgotten")

    def with_status(df: DataFrame, status: str) -> DataFrame:
        first_seq = (
            F.col("first_seq") if status == "repeat" else F.lit(None).cast("bigint")
        )
        status_columns = [F.lit(status).alias("status"), first_seq.alias("first_seq")]
        return df.select(*READING_COLUMNS, *status_columns)

    def process_batch(batch: MicroBatch, readings: WatermarkedRows) -> None:
        flagged_df = batch.cache(readings.flagged("ts", {"forgotten": 1}))
        if not batch.idle:
            # Materialize the cache: both join sides start concurrently and would each compute it.
            flagged_df.count()
        recent_df = events(flagged_df.filter(can_deduplicate))
        batch_keys_df = recent_df.select(*dedup_keys, F.col("seq").alias("first_seq"))
        state_df = batch.carried("firsts", batch_keys_df)
        first_seen_df = (
            batch_keys_df.union(state_df)
            .groupBy(*dedup_keys)
            .agg(F.min("first_seq").alias("first_seq"))
        )
        joined_df = batch.cache(join_on_keys(recent_df, first_seen_df, dedup_keys))
        batch.output.append(
            "repeats", with_status(joined_df.filter("seq != first_seq"), "repeat")
        )
        batch.await_writes()

        new_df = joined_df.filter("seq = first_seq")
        unchecked_df = with_status(
            flagged_df.filter(~can_deduplicate | F.isnull("ts")), "unchecked"
        )
        batch.output.append(
            "readings", unchecked_df.union(with_status(new_df, "first"))
        )
        updated_state_df = state_df.unionByName(new_df.drop("seq"))
        batch.carry(
            "firsts",
            updated_state_df.filter(F.col("ts") >= F.lit(batch.marks[WATERMARK])),
        )

    source_df = stream_readings(spark, landing).select(*READING_COLUMNS)
    return _build_watermarked_job(
        source_df, span, process_batch, output, state, flags_late=True
    )


def window_counts_with_lateness(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    *,
    size: int = 5,
    delay: int = 3,
    lateness: int = 3,
) -> StreamJob:
    """Upsert window counts into ``counts``; send readings beyond ``lateness`` to ``too_late``."""

    def process_batch(batch: MicroBatch, readings: WatermarkedRows) -> None:
        windowed_df = batch.cache(
            place(readings, TimeWindows(size), forgotten=lateness)
        )
        too_late_df = windowed_df.filter("forgotten")
        accepted_df = windowed_df.filter(~F.col("forgotten"))
        batch.output.append(
            "too_late", too_late_df.select("seq", "id", "ts", "vc", START)
        )
        aggregates = {"n": cumulative_count(), "seq": cumulative_max("seq")}
        counts_df = fire_windows(batch, accepted_df, SENSOR_KEY, aggregates, lateness)
        batch.output.upsert("counts", counts_df, WINDOW)

    source_df = filter_timestamped_readings(stream_readings(spark, landing), "vc")
    return _build_watermarked_job(source_df, delay, process_batch, output, state)


def session_counts(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    *,
    gap: int = 3,
    delay: int = 3,
) -> StreamJob:
    """Append each sensor's session windows to ``sessions`` once, after they close."""

    def process_batch(batch: MicroBatch, readings: WatermarkedRows) -> None:
        batch.output.append(
            "sessions", close_sessions(batch, readings, SENSOR_KEY, gap)
        )

    return _build_watermarked_job(
        filter_timestamped_readings(stream_readings(spark, landing)),
        delay,
        process_batch,
        output,
        state,
    )


def event_time_markers(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    *,
    wait: int = 5,
    delay: int = 3,
) -> StreamJob:
    """Append readings with audit columns to ``readings`` and fired timers to ``markers``.

    Each reading sets an event-time timer for ``wait`` seconds after its timestamp.
    """

    def process_batch(batch: MicroBatch, readings: WatermarkedRows) -> None:
        batch.output.append("readings", readings.audited())
        fired_timers_df = fire_event_time_timers(batch, readings, SENSOR_KEY, wait)
        batch.output.append(
            "markers", fired_timers_df.select("seq", "id", F.col(DUE_COL).alias("ts"))
        )

    return _build_watermarked_job(
        filter_timestamped_readings(stream_readings(spark, landing)),
        delay,
        process_batch,
        output,
        state,
    )


def trailing_level_totals(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    *,
    preceding: int = 1,
    delay: int = 5,
) -> StreamJob:
    """Append each reading to ``totals`` with a rolling count and level sum in event-time order."""

    def add_totals(df: DataFrame) -> DataFrame:
        return with_trailing_totals(df, SENSOR_KEY, EVENT_ORDER, "vc", preceding)

    def process_batch(batch: MicroBatch, readings: WatermarkedRows) -> None:
        ready_df = emit_in_event_order(batch, readings)
        # Writing the buffered rows to state populates the cache that ready_df reads from.
        batch.await_writes()
        totals_df = apply_with_lookback(
            batch, ready_df, SENSOR_KEY, EVENT_ORDER, preceding, add_totals
        )
        batch.output.append("totals", totals_df)

    source_df = events(stream_readings(spark, landing))
    return _build_watermarked_job(
        source_df, delay, process_batch, output, state, flags_late=True
    )


def watch_pattern(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    *,
    pattern: Pattern,
    keys: Sequence[str] = (),
    delay: int = 2,
) -> StreamJob:
    """Append each match of ``pattern`` to ``matches`` once no later arrival can invalidate it."""

    def process_batch(batch: MicroBatch) -> None:
        batch.output.append(
            "matches", find_new_matches(batch, pattern, keys, "ts", delay)
        )

    return StreamJob(
        events(stream_readings(spark, landing)),
        process_batch,
        output,
        state,
        waits=True,
    )


def store_live_counts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: int = 5,
    delay: int = 3,
    lateness: int = 3,
) -> DataFrame:
    """Reproduce a streaming job's window counts in batch mode and write them to ``counts``.

    Readings that the streaming job would drop as late are written to ``too_late``.
    """
    readings = WatermarkedRows(
        filter_timestamped_readings(read_rows(spark, source, "sensor_readings")),
        "ts",
        delay,
    )
    windowed_df = place(readings, TimeWindows(size), forgotten=lateness)
    dropped_reading = F.when(F.col("forgotten"), F.struct("seq", "ts")).alias("missed")
    aggregated_df = materialize(
        windowed_df.groupBy(*WINDOW, dropped_reading).agg(F.count("*").alias("n"))
    )
    save(
        aggregated_df.dropna(subset=["missed"]).select(*WINDOW, "missed.*"),
        f"{output}/too_late",
    )
    counts_df = aggregated_df.filter(F.isnull("missed")).select(*WINDOW, "n")
    table = KeyedTable(spark, f"{output}/counts", WINDOW)
    table.upsert(counts_df.withColumn("n_added", F.lit(0).cast("bigint")), version=0)
    return table.read()


def repair_counts(
    spark: SparkSession, too_late: str, counts: str, delivery: str
) -> DataFrame:
    """Merge the readings at ``too_late`` into ``counts``, rewriting only the affected windows."""
    increment = F.lit(1).cast("bigint")
    updates_df = spark.read.parquet(too_late).select(
        *WINDOW, increment.alias("n"), increment.alias("n_added")
    )
    table = KeyedTable(spark, counts, WINDOW)
    table.merge(
        updates_df, delivery, F.sum("n").alias("n"), F.sum("n_added").alias("n_added")
    )
    return table.read()


def _build_watermarked_job(
    source: DataFrame,
    delay: int,
    process_batch: Callable[[MicroBatch, WatermarkedRows], None],
    output: str,
    state: str,
    *,
    flags_late: bool = False,
) -> StreamJob:
    def process_with_watermark(batch: MicroBatch) -> None:
        process_batch(
            batch, advance_watermark(batch, "ts", delay, flags_late=flags_late)
        )

    return StreamJob(source, process_with_watermark, output, state, waits=True)

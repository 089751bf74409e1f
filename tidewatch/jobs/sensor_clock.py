"""Processing-time jobs, driven by either recorded arrival times or the wall clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.timers import DUE_COL
from tidewatch.operators.windows import TimeWindows
from tidewatch.sources.readings import (
    SENSOR_KEY,
    filter_level_readings,
    stream_readings,
)
from tidewatch.sources.tables import stream_rows
from tidewatch.streaming.clock import (
    CLOCK,
    PROCESSING_TIME_ORDER,
    advance_processing_time,
    close_processing_time_windows,
    fire_processing_time_timers,
    fire_rising_alarms,
    with_processing_time,
    track_inactivity_gaps,
)
from tidewatch.streaming.job import MicroBatch, StreamJob


def timers_to_alarms(timers_df: DataFrame) -> DataFrame:
    return timers_df.selectExpr(
        "id", "seq AS armed_seq", "vc AS armed_vc", f"{DUE_COL} AS alarm_time"
    )


def rising_level_alarms(
    spark: SparkSession, landing: str, output: str, state: str, *, seconds: int = 5
) -> StreamJob:
    """Append to ``alarms`` when a level keeps rising for ``seconds`` of recorded processing time.

    Every reading is also appended to ``readings``.
    """

    def process_batch(batch: MicroBatch) -> None:
        _emit_readings_and_alarms(batch, advance_processing_time(batch), seconds)

    return StreamJob(
        stream_readings(spark, landing), process_batch, output, state, waits=True
    )


def sensor_outages(
    spark: SparkSession, landing: str, output: str, state: str, *, seconds: int = 60
) -> StreamJob:
    """Maintain the ``outages`` table of sensors inactive for ``seconds`` of recorded processing time.

    An outage is upserted as soon as other readings advance processing time to the timeout, and is
    closed when the sensor reports again.
    """

    def process_batch(batch: MicroBatch) -> None:
        keyed_df = advance_processing_time(batch).filter(F.col("id").isNotNull())
        batch.output.upsert(
            "outages",
            track_inactivity_gaps(batch, keyed_df, SENSOR_KEY, seconds),
            ["last_seq"],
        )

    return StreamJob(stream_readings(spark, landing), process_batch, output, state)


def live_sensor_clock(
    spark: SparkSession, landing: str, output: str, state: str, *, seconds: int = 5
) -> StreamJob:
    """Emit window counts, timer markers and rising-level alarms based on wall-clock time.

    Windows and timers fire even while the source is idle. Output is appended to ``readings``,
    ``alarms``, ``markers`` and ``counts``.
    """

    def process_batch(batch: MicroBatch) -> None:
        readings_df = advance_processing_time(batch)
        _emit_readings_and_alarms(batch, readings_df, seconds)
        keyed_df = readings_df.filter(F.col("id").isNotNull())
        batch.output.append(
            "markers", fire_processing_time_timers(batch, keyed_df, SENSOR_KEY, seconds)
        )
        batch.output.append(
            "counts",
            close_processing_time_windows(
                batch, keyed_df, SENSOR_KEY, TimeWindows(seconds)
            ),
        )

    timestamped_df = with_processing_time(stream_readings(spark, landing))
    return StreamJob(timestamped_df, process_batch, output, state, waits=True)


def live_line_counts(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    *,
    size: int = 100,
    slide: int = 50,
) -> StreamJob:
    """Append the count of each distinct line to ``counts`` whenever a wall-clock window closes."""

    def process_batch(batch: MicroBatch) -> None:
        lines_df = advance_processing_time(batch)
        batch.output.append(
            "counts",
            close_processing_time_windows(
                batch, lines_df, ["line"], TimeWindows(size, slide)
            ),
        )

    lines_df = stream_rows(spark, landing, "text_lines").select("seq", "line")
    return StreamJob(
        with_processing_time(lines_df), process_batch, output, state, waits=True
    )


def _emit_readings_and_alarms(
    batch: MicroBatch, readings_df: DataFrame, seconds: int
) -> None:
    batch.output.append("readings", readings_df)
    fired_timers_df = fire_rising_alarms(
        batch,
        filter_level_readings(readings_df, CLOCK),
        SENSOR_KEY,
        PROCESSING_TIME_ORDER,
        "vc",
        seconds,
    )
    batch.output.append("alarms", timers_to_alarms(fired_timers_df))

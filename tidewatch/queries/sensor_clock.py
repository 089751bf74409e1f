"""Processing-time queries over sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.times import add_seconds
from tidewatch.jobs import sensor_clock as jobs
from tidewatch.operators.routing import union_all
from tidewatch.operators.timers import (
    DUE_COL,
    find_rising_level_timers,
    register_timers,
)
from tidewatch.operators.windows import END, TimeWindows, count_by_processing_time
from tidewatch.plans.scratch import scratch_path
from tidewatch.queries import sql_parts
from tidewatch.sources.readings import SENSOR_KEY, filter_level_readings, read_readings
from tidewatch.sources.tables import read_table
from tidewatch.streaming.clock import CLOCK, PROCESSING_TIME_ORDER
from tidewatch.streaming.replay import ReplayFeed, split_in_order, replay_live, replay

INTERVAL_SECONDS = 5

PROCESSING_TIME_COUNTS_SQL = f"""
    SELECT id, make_timestamp(start) AS window_start, make_timestamp(start + 5000000) AS window_end,
           count(*) AS n
    FROM (
        SELECT id, {sql_parts.floor_to("epoch_us(proc_time)", 5_000_000)} AS start
        FROM sensor_readings WHERE id IS NOT NULL)
    GROUP BY id, start"""


def clock_tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per sensor in five-second tumbling processing-time windows."""
    return count_by_processing_time(
        _read_readings_with_id(spark, data_dir),
        SENSOR_KEY,
        CLOCK,
        TimeWindows(INTERVAL_SECONDS),
    )


PROCESSING_TIME_MARKERS_SQL = """
    SELECT 'reading' AS kind, seq, id, vc, make_timestamp(epoch_us(proc_time)) AS clock_time
    FROM sensor_readings WHERE id IS NOT NULL
    UNION ALL
    SELECT 'timer', min(seq), id, NULL, make_timestamp(epoch_us(proc_time) + 5000000)
    FROM sensor_readings WHERE id IS NOT NULL GROUP BY id, proc_time"""


def clock_timer_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading, plus a timer marker for its sensor five seconds after its arrival."""
    readings = _read_readings_with_id(spark, data_dir)
    timers = register_timers(
        readings, SENSOR_KEY, add_seconds(F.col(CLOCK), INTERVAL_SECONDS)
    )
    clock_time = F.col(CLOCK).alias("clock_time")
    reading_events = readings.select(
        F.lit("reading").alias("kind"), "seq", "id", "vc", clock_time
    )
    return reading_events.union(
        timers.selectExpr("'timer'", "seq", "id", "NULL", DUE_COL)
    )


RISING_ALARMS_SQL = """
    WITH RECURSIVE steps AS (
        SELECT *, count(*) FILTER (NOT rises) OVER (PARTITION BY id ORDER BY clock, seq) AS climb
        FROM (
            SELECT id, seq, vc, epoch_us(proc_time) AS clock,
                   coalesce(vc > lag(vc) OVER (PARTITION BY id ORDER BY clock, seq), true) AS rises
            FROM sensor_readings WHERE id IS NOT NULL AND vc IS NOT NULL)),
    armed AS (
        SELECT id, climb, seq, vc, clock + 5000000 AS due FROM steps WHERE rises
        QUALIFY row_number() OVER (PARTITION BY id, climb ORDER BY clock, seq) = 1
        UNION ALL
        SELECT s.id, s.climb, s.seq, s.vc, s.clock + 5000000
        FROM armed a JOIN steps s ON s.id = a.id AND s.climb = a.climb AND s.clock >= a.due
        QUALIFY row_number() OVER (PARTITION BY s.id, s.climb ORDER BY s.clock, s.seq) = 1)
    SELECT id, seq AS armed_seq, vc AS armed_vc, make_timestamp(due) AS alarm_time
    FROM armed a
    WHERE NOT EXISTS (
        FROM steps s WHERE s.id = a.id AND s.climb = a.climb + 1 AND s.clock < a.due)"""


def rising_level_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarms for levels that kept rising for five seconds, computed in batch mode."""
    readings = filter_level_readings(read_readings(spark, data_dir), CLOCK)
    return jobs.timers_to_alarms(
        find_rising_level_timers(
            readings, SENSOR_KEY, PROCESSING_TIME_ORDER, "vc", INTERVAL_SECONDS
        )
    )


def rising_level_alarms_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming version of ``rising_level_alarms``, read from the job's side output."""
    feed = _processing_time_feed(spark, data_dir)
    return replay(jobs.rising_level_alarms, [feed], seconds=INTERVAL_SECONDS).read(
        "alarms"
    )


OUTAGES_SQL = """
    SELECT id, seq AS last_seq, make_timestamp(due) AS opened_at, make_timestamp(back) AS closed_at
    FROM (
        SELECT id, seq, epoch_us(proc_time) + 60000000 AS due,
               epoch_us(lead(proc_time) OVER (PARTITION BY id ORDER BY proc_time, seq)) AS back,
               epoch_us(max(proc_time) OVER ()) AS clock
        FROM sensor_readings)
    WHERE id IS NOT NULL AND due <= coalesce(back, clock)"""


def sensor_outages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor outage (no readings for a minute) and its recovery time."""
    return replay(
        jobs.sensor_outages, [_processing_time_feed(spark, data_dir)], seconds=60
    ).read("outages")


def live_clock_timers_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wall-clock jobs' output while readings and lines arrive and once input goes idle.

    The five-second timers, alarms and windows all fire on wall-clock time. Any 100-second line
    count windows still open at that point are closed by the end of their input.
    """
    tables = [
        read_table(spark, data_dir, name) for name in ("sensor_readings", "text_lines")
    ]
    reading_feed, line_feed = (
        ReplayFeed(df, split_in_order(df, F.col("seq"), 3)) for df in tables
    )

    def make_job_paths(feed: ReplayFeed) -> tuple[str, str, str]:
        return feed.landing, scratch_path(spark), scratch_path(spark)

    sensor_job = jobs.live_sensor_clock(
        spark, *make_job_paths(reading_feed), seconds=INTERVAL_SECONDS
    )
    line_job = jobs.live_line_counts(
        spark, *make_job_paths(line_feed), size=100, slide=50
    )
    replay_live(
        {sensor_job: reading_feed, line_job: line_feed}, silence=INTERVAL_SECONDS
    )
    line_job.finish()
    outputs_by_kind = {
        "timer": sensor_job.read("markers").select("id", DUE_COL, F.lit(1)),
        "rising_alarm": sensor_job.read("alarms").select("id", "alarm_time", F.lit(1)),
        "sensor_window": sensor_job.read("counts").select("id", END, "n"),
        "line_window": line_job.read("counts").select("line", END, "n"),
    }
    return union_all(
        df.select(F.lit(kind), "*").toDF("kind", "key", "due", "n")
        for kind, df in outputs_by_kind.items()
    )


def _read_readings_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, data_dir).filter(F.col("id").isNotNull())


def _processing_time_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    readings = read_readings(spark, data_dir)
    return ReplayFeed(readings, split_in_order(readings, F.unix_micros(CLOCK)))

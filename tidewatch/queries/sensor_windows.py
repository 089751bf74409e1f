"""Event-time queries over sensor readings: watermarks, windows, sessions and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.jobs import sensor_windows as jobs
from tidewatch.operators.sessions import count_sessions
from tidewatch.operators.timers import DUE_COL, compute_event_time_timers
from tidewatch.operators.watermarks import WatermarkedRows
from tidewatch.operators.windows import (
    END,
    START,
    TimeWindows,
    aggregate_windows,
    compute_count_firings,
    sweep_lateness_settings,
)
from tidewatch.plans.scratch import scratch_path
from tidewatch.queries.sql_parts import floor_to, stamped
from tidewatch.sources.readings import (
    SENSOR_KEY,
    events,
    read_readings,
    filter_timestamped_readings,
)
from tidewatch.sources.tables import table_path
from tidewatch.streaming.replay import replay_in_order

_WATERMARKED_READINGS = stamped("id IS NOT NULL AND ts IS NOT NULL")
# ``overdue`` is how far event time had advanced past the window end when the reading arrived.
_FIVE_SECOND_WINDOWS = f"""
    SELECT *, {floor_to("ts", 5)} AS window_start, window_start + 5 AS window_end,
           coalesce(newest - window_end, -1) AS overdue
    FROM ({_WATERMARKED_READINGS})"""

WATERMARK_AUDIT_SQL = f"""
    SELECT seq, id, ts, newest - 2 AS watermark, greatest(newest - ts, 0) AS disorder,
           coalesce(ts < watermark, false) AS behind
    FROM ({stamped("ts IS NOT NULL")})"""


def watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's watermark at arrival (two-second delay) and its out-of-orderness."""
    readings = events(read_readings(spark, data_dir)).drop("vc")
    return WatermarkedRows(readings, "ts", delay=2).audited()


TOLERANCE_SWEEP_SQL = f"""
    SELECT delay_seconds, lateness_seconds,
           count(*) FILTER (overdue < delay_seconds) AS n_on_time,
           count(*) FILTER (overdue - delay_seconds BETWEEN 0 AND lateness_seconds - 1) AS n_late,
           count(*) FILTER (overdue >= delay_seconds + lateness_seconds) AS n_dropped
    FROM (
        SELECT delay_seconds, unnest([0, 3]) AS lateness_seconds
        FROM (SELECT unnest([0, 2, 3, 5]) AS delay_seconds))
    LEFT JOIN ({_FIVE_SECOND_WINDOWS}) ON true
    GROUP BY delay_seconds, lateness_seconds"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and dropped readings for each watermark delay and allowed lateness."""
    readings = _read_watermarked(spark, data_dir, delay=0)
    outcomes = sweep_lateness_settings(
        readings, TimeWindows(5), delays=(0, 2, 3, 5), latenesses=(0, 3)
    )
    return outcomes.withColumnsRenamed(
        {"delay": "delay_seconds", "lateness": "lateness_seconds"}
    )


STRICT_WINDOW_COUNTS_SQL = f"""
    SELECT id, window_start, window_end, count(*) AS n,
           printf('%s [%d, %d): %d readings', id, window_start, window_end, n) AS summary
    FROM ({_FIVE_SECOND_WINDOWS}) WHERE overdue < 0 GROUP BY id, window_start, window_end"""


def tumbling_count_no_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and summarize readings per sensor in five-second windows with no watermark delay."""
    reading_count = F.count("*")
    summary = F.format_string(
        "%s [%d, %d): %d readings", "id", START, END, reading_count
    )
    readings = _read_watermarked(spark, data_dir, delay=0)
    return aggregate_windows(
        readings,
        SENSOR_KEY,
        TimeWindows(5),
        reading_count.alias("n"),
        summary.alias("summary"),
    )


TUMBLING_COUNTS_SQL = f"""
    SELECT id, window_start, window_end, count(*) AS n
    FROM ({_FIVE_SECOND_WINDOWS}) WHERE overdue < 3 GROUP BY id, window_start, window_end"""


def tumbling_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream per-sensor counts in five-second windows with a three-second watermark delay."""
    readings = read_readings(spark, data_dir)
    return replay_in_order(jobs.window_counts, readings, size=5, delay=3).read("counts")


SLIDING_COUNTS_SQL = f"""
    SELECT id, window_start, window_start + 6 AS window_end, count(*) AS n
    FROM (SELECT *, {floor_to("ts", 3)} - unnest([0, 3]) AS window_start FROM ({_WATERMARKED_READINGS}))
    WHERE newest IS NULL OR newest - 3 < window_start + 6
    GROUP BY id, window_start"""


def sliding_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per sensor in six-second windows (three-second slide and watermark delay)."""
    readings = _read_watermarked(spark, data_dir, delay=3)
    return aggregate_windows(
        readings, SENSOR_KEY, TimeWindows(6, 3), F.count("*").alias("n")
    )


def sliding_count_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``sliding_count`` with one watermark update per micro-batch, which drops fewer rows."""
    readings = read_readings(spark, data_dir)
    job = replay_in_order(
        jobs.periodic_window_counts, readings, size=6, slide=3, delay=3
    )
    return job.read("counts")


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per sensor in session windows (three-second gap and watermark delay)."""
    return count_sessions(
        _read_watermarked(spark, data_dir, delay=3), SENSOR_KEY, gap=3
    )


def session_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``session_count`` as a streaming query."""
    readings = read_readings(spark, data_dir)
    return replay_in_order(jobs.session_counts, readings, gap=3, delay=3).read(
        "sessions"
    )


WINDOW_FIRINGS_SQL = f"""
    SELECT id, window_start, window_end, count(*) AS n, 'on_time' AS kind, NULL AS late_seq
    FROM ({_FIVE_SECOND_WINDOWS}) WHERE overdue < 3 GROUP BY id, window_start, window_end
    UNION ALL
    SELECT id, window_start, window_end, count(*) OVER (PARTITION BY id, window_start ORDER BY seq),
           'late', seq
    FROM ({_FIVE_SECOND_WINDOWS}) WHERE overdue < 6 QUALIFY overdue >= 3"""


def allowed_lateness_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit on-time five-second window counts and an update per reading up to three seconds late."""
    return compute_count_firings(
        _read_watermarked(spark, data_dir, delay=3),
        SENSOR_KEY,
        TimeWindows(5),
        lateness=3,
    )


def allowed_lateness_firings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``allowed_lateness_firings`` as a streaming query."""
    readings = read_readings(spark, data_dir)
    job = replay_in_order(jobs.window_firings, readings, size=5, delay=3, lateness=3)
    return job.read("firings")


DUPLICATE_STATUS_SQL = f"""
    SELECT seq, id, ts, vc,
           CASE WHEN unchecked THEN 'unchecked' WHEN earliest < seq THEN 'repeat' ELSE 'first' END
               AS status,
           CASE WHEN status = 'repeat' THEN earliest END AS first_seq
    FROM (
        SELECT *, id IS NULL OR ts IS NULL OR ts < newest - 3600 AS unchecked,
               min(seq) OVER (PARTITION BY id, ts, vc) AS earliest
        FROM ({stamped("true")}))"""


def resend_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream within an hour of event time, returning retained and duplicate rows."""
    job = replay_in_order(
        jobs.filter_resends, read_readings(spark, data_dir), span=3600
    )
    return job.read("readings").union(job.read("repeats"))


COUNTS_AND_TOO_LATE_SQL = f"""
    SELECT 'window' AS kind, id, window_start, count(*) AS n, max(seq) AS seq, NULL AS ts,
           NULL AS vc
    FROM ({_FIVE_SECOND_WINDOWS}) WHERE overdue < 6 GROUP BY id, window_start
    UNION ALL
    SELECT 'too_late', id, window_start, 1, seq, ts, vc FROM ({_FIVE_SECOND_WINDOWS}) WHERE overdue >= 6"""


def late_side_output_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window counts and the side output of readings beyond the allowed lateness."""
    readings = read_readings(spark, data_dir)
    job = replay_in_order(
        jobs.window_counts_with_lateness, readings, size=5, delay=3, lateness=3
    )
    window_counts = job.read("counts").select(
        F.lit("window").alias("kind"), "id", START, "n", "seq"
    )
    too_late = job.read("too_late").withColumns(
        {"kind": F.lit("too_late"), "n": F.lit(1)}
    )
    return window_counts.unionByName(too_late, allowMissingColumns=True)


REPAIRED_COUNTS_SQL = f"""
    SELECT id, window_start, count(*) AS n, count(*) FILTER (overdue >= 6) AS n_added,
           CASE n_added WHEN 0 THEN 'kept' WHEN n THEN 'inserted' ELSE 'updated' END AS outcome
    FROM ({_FIVE_SECOND_WINDOWS}) GROUP BY id, window_start"""


def late_window_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored window counts after merging in readings beyond the allowed lateness."""
    output_dir = scratch_path(spark)
    jobs.store_live_counts(spark, table_path(data_dir, "sensor_readings"), output_dir)
    repaired = jobs.repair_counts(
        spark, f"{output_dir}/too_late", f"{output_dir}/counts", "backlog"
    )
    outcome = F.when(F.col("n_added") == 0, "kept").when(
        F.col("n_added") == F.col("n"), "inserted"
    )
    return repaired.withColumn("outcome", outcome.otherwise("updated"))


EVENT_MARKERS_SQL = f"""
    WITH readings AS ({_WATERMARKED_READINGS})
    SELECT 'reading' AS kind, seq, id, ts, NULL AS fired_seq FROM readings
    UNION ALL
    SELECT 'timer', t.seq, t.id, due, CASE WHEN r.seq IS NOT NULL THEN greatest(r.seq, t.seq) END
    FROM (SELECT id, ts + 5 AS due, min(seq) AS seq FROM readings GROUP BY id, ts) t
    ASOF LEFT JOIN (
        SELECT seq, ts - 3 AS watermark FROM readings WHERE newest IS NULL OR ts > newest) r
    ON due < watermark"""


def event_timer_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each reading, and a timer marker once the watermark passes ``ts`` plus five seconds."""
    readings = filter_timestamped_readings(read_readings(spark, data_dir))
    timers = compute_event_time_timers(
        WatermarkedRows(readings, "ts", delay=3), SENSOR_KEY, wait=5
    )
    tagged_readings = readings.selectExpr(
        "'reading' AS kind", "seq", "id", "ts", "NULL AS fired_seq"
    )
    return tagged_readings.union(
        timers.selectExpr("'timer'", "seq", "id", DUE_COL, "fired_seq")
    )


FIRED_MARKERS_SQL = """
    SELECT min(seq) AS seq, id, ts + 5 AS ts FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY id, sensor_readings.ts"""


def event_timer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the timer markers of ``event_timer_markers`` with a streaming query."""
    return replay_in_order(
        jobs.event_time_markers, read_readings(spark, data_dir)
    ).read("markers")


TRAILING_TOTALS_SQL = f"""
    SELECT seq, id, ts, vc, count(vc) OVER w AS n_vc, CAST(sum(vc) OVER w AS BIGINT) AS sum_vc
    FROM ({stamped("ts IS NOT NULL")}) WHERE newest IS NULL OR ts >= newest - 5
    WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)"""


def over_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each sensor's current and previous level in event time on an out-of-order stream."""
    readings = read_readings(spark, data_dir)
    return replay_in_order(jobs.trailing_level_totals, readings, delay=5).read("totals")


def _read_watermarked(
    spark: SparkSession, data_dir: str, delay: int
) -> WatermarkedRows:
    return WatermarkedRows(
        filter_timestamped_readings(read_readings(spark, data_dir)), "ts", delay
    )

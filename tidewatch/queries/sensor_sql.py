"""Spark SQL queries using CSV-backed tables, streams and user-defined functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import sensors, user
from tidewatch.jobs import sensor_io, sensor_levels
from tidewatch.operators.running import running, cumulative_count
from tidewatch.plans.scratch import materialize, scratch_path
from tidewatch.plans.slicing import OWN_COL, SLICE_COL, SliceBoundaries
from tidewatch.queries.sql_parts import csv_readings, seconds_to_timestamp, tokens
from tidewatch.schemas import READING_SCHEMA
from tidewatch.sinks.files import save
from tidewatch.sources.files import CsvTable
from tidewatch.sources.readings import SENSOR_KEY, read_readings
from tidewatch.sources.tables import read_table
from tidewatch.streaming.replay import replay_unordered

_VALID_LINES = csv_readings("sensor_lines", "line")
_TIMED_LINES = f"""
    SELECT *, ts // 1000 AS t FROM ({_VALID_LINES}) WHERE ts >= 0 AND ts < 253402300800000"""

CSV_LEVEL_SUMS_SQL = f"""
    SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum FROM ({_VALID_LINES}) GROUP BY id"""


def csv_table_level_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum levels per sensor, reading the sensor lines from a directory of CSV files."""
    csv_dir = _write_csv_files(_read_sensor_lines(spark, data_dir))
    output_dir = scratch_path(spark)
    sql = "SELECT id, sum(vc) AS vc_sum FROM sensor GROUP BY id"
    return sensor_io.query_csv_files(
        spark, csv_dir, output_dir, sql=sql, time_column=None
    )


MINUTE_REPORT_SQL = f"""
    SELECT id, {seconds_to_timestamp("minute * 60")} AS minute_start, count(*) AS n, avg(vc) AS mean_vc,
           max(max(vc)) OVER (PARTITION BY id ORDER BY minute RANGE 59 PRECEDING) AS hour_max
    FROM (SELECT *, t // 60 AS minute FROM ({_TIMED_LINES})) GROUP BY id, minute"""


def csv_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, mean level (via a UDAF) and trailing-hour max per sensor and minute.

    Each minute is replicated into the next clock hour so the window can be partitioned by sensor
    and hour.
    """
    sql = """
        WITH minutes AS (
            SELECT id, unix_seconds(t) div 60 AS minute, count(*) AS n, max(vc) AS peak
            FROM sensor GROUP BY ALL),
        peaks AS (
            SELECT *, max(peak) OVER (PARTITION BY id, hour ORDER BY minute RANGE 59 PRECEDING)
                      AS hour_max
            FROM (SELECT *, explode(array(minute div 60, minute div 60 + 1)) AS hour FROM minutes))
        SELECT p.id, timestamp_seconds(p.minute * 60) AS minute_start, n, mean_level AS mean_vc,
               hour_max
        FROM {mean_level(vc) FROM sensor GROUP BY id, unix_seconds(t) div 60 AS minute} m
        JOIN peaks p ON p.id <=> m.id AND p.minute = m.minute
        WHERE hour = p.minute div 60"""
    csv_dir = _write_csv_files(_read_sensor_lines(spark, data_dir))
    output_dir = scratch_path(spark)
    udaf_spec = "mean_level=tidewatch.functions.sensors:MEAN_LEVEL"
    return sensor_io.query_csv_files(
        spark, csv_dir, output_dir, sql=sql, aggregates=udaf_spec
    )


TUMBLING_SUMS_SQL = f"""
    SELECT id, {seconds_to_timestamp("t - t % 2")} AS window_start, {seconds_to_timestamp("t - t % 2 + 2")} AS window_end,
           CAST(sum(vc) AS BIGINT) AS sum_vc
    FROM ({_TIMED_LINES}) GROUP BY id, window_start, window_end"""


def sql_tumble_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum levels per sensor in two-second tumbling event-time windows."""
    _event_time_table(spark, data_dir).register(spark, "sensor")
    return spark.sql("""
        SELECT id, window.start AS window_start, window.end AS window_end, sum(vc) AS sum_vc
        FROM sensor GROUP BY id, window(t, '2 seconds')""")


HOPPING_SUMS_SQL = f"""
    SELECT id, {seconds_to_timestamp("start")} AS window_start, {seconds_to_timestamp("start + 3")} AS window_end,
           CAST(sum(vc) AS BIGINT) AS sum_vc
    FROM (SELECT *, t - unnest([0, 1, 2]) AS start FROM ({_TIMED_LINES}))
    WHERE start % 2 = 0 GROUP BY id, start"""


def sql_hop_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum levels per sensor in three-second hopping windows with a two-second slide."""
    _event_time_table(spark, data_dir).register(spark, "sensor")
    return spark.sql("""
        SELECT id, window.start AS window_start, window.end AS window_end, sum(vc) AS sum_vc
        FROM sensor GROUP BY id, window(t, '3 seconds', '2 seconds')""")


SESSION_SUMS_SQL = f"""
    SELECT id, {seconds_to_timestamp("min(t)")} AS window_start, {seconds_to_timestamp("max(t) + 2")} AS window_end,
           CAST(sum(vc) AS BIGINT) AS sum_vc
    FROM (
        SELECT *, count(*) FILTER (pause > 2) OVER (PARTITION BY id ORDER BY t) AS session
        FROM (
            SELECT *, t - lag(t) OVER (PARTITION BY id ORDER BY t) AS pause FROM ({_TIMED_LINES})))
    GROUP BY id, session"""


def sql_session_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum levels per sensor in session windows with a two-second gap.

    Levels are pre-aggregated per second and sessionized per sensor and day, which caps each group
    at 86,400 rows. Only partial sessions at a day boundary are then merged per sensor.
    """
    _event_time_table(spark, data_dir).register(spark, "sensor")
    return spark.sql("""
        WITH seconds AS (
            SELECT id, t, unix_seconds(t) div 86400 AS day, sum(vc) AS vc FROM sensor GROUP BY ALL),
        fragments AS (
            SELECT id, day, unix_seconds(session_window.start) AS first,
                   unix_seconds(session_window.end) AS last, sum(vc) AS vc
            FROM seconds GROUP BY id, day, session_window(t, '2 seconds')),
        placed AS (
            SELECT id, vc, timestamp_seconds(first) AS t,
                   make_interval(0, 0, 0, 0, 0, 0, last - first) AS span,
                   IF(first - 2 >= day * 86400 AND last < (day + 1) * 86400, day, NULL) AS day
            FROM fragments)
        SELECT id, session_window.start AS window_start, session_window.end AS window_end,
               sum(vc) AS sum_vc
        FROM placed GROUP BY id, day, session_window(t, span)""")


CSV_TRAILING_TOTALS_SQL = f"""
    SELECT seq, id, ts, vc, count(vc) OVER w AS n_vc, CAST(sum(vc) OVER w AS BIGINT) AS sum_vc
    FROM ({_TIMED_LINES})
    WINDOW w AS (PARTITION BY id ORDER BY t, seq ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)"""


def sql_over_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum levels over each sensor's current and previous reading in event time.

    Lines are written in arrival order, so the line number breaks ties and maps back to ``seq``.
    The window could run directly on ``sensor``, but overlapping slices mitigate skew by spreading
    a hot key across tasks.
    """
    lines = _read_sensor_lines(spark, data_dir)
    table = CsvTable(
        _write_csv_files(lines.orderBy("seq")),
        READING_SCHEMA,
        time_column="ts",
        numbered=True,
    )
    table.register(spark, "sensor")
    readings = materialize(spark.table("sensor"))
    return spark.sql(
        f"""
        SELECT seq, id, ts, vc, n_vc, sum_vc
        FROM (
            SELECT *, count(vc) OVER w AS n_vc, sum(vc) OVER w AS sum_vc FROM {{sliced}}
            WINDOW w AS (PARTITION BY id, {SLICE_COL} ORDER BY t, line_no ROWS 1 PRECEDING))
        JOIN {{arrivals}} ON line_no + 1 = place
        WHERE {OWN_COL}""",
        sliced=SliceBoundaries.plan(readings, SENSOR_KEY, ["t", "line_no"]).overlap(
            readings, before=1
        ),
        arrivals=running(
            lines.select("seq"), [], ["seq"], {"place": cumulative_count()}
        ),
    )


ONE_SENSOR_SQL = "SELECT seq, id, ts, vc FROM sensor_readings WHERE id = 'sensor_1'"


def sensor_view_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows appended by a streaming SQL query that filters for ``sensor_1``."""
    readings = read_readings(spark, data_dir)
    sql = "SELECT seq, id, ts, vc FROM sensor WHERE id = 'sensor_1'"
    return replay_unordered(sensor_io.continuous_query, readings, sql=sql).read("rows")


ID_LENGTHS_SQL = (
    "SELECT seq, id, CAST(length(id) AS INTEGER) AS id_length FROM sensor_readings"
)


def udf_id_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of each reading's sensor id with a scalar UDF."""
    user.register_scalar(spark, "id_length", sensors.id_length, "int")
    read_readings(spark, data_dir).createOrReplaceTempView("sensor")
    return spark.sql("SELECT seq, id, id_length(id) AS id_length FROM sensor")


ID_WORDS_SQL = f"""
    SELECT seq, id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS word
    FROM (SELECT seq, id, {tokens("id", "_")} AS parts FROM sensor_readings)"""


def udtf_id_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each reading's sensor id into one row per token using a lateral join with a UDTF."""
    user.register_table_function(
        spark, "id_words", sensors.id_words, "pos int, word string"
    )
    return user.join_lateral(
        read_readings(spark, data_dir).select("seq", "id"), "id_words", "id"
    )


MEAN_LEVELS_SQL = (
    "SELECT id, sum(vc) / count(vc) AS mean_vc FROM sensor_readings GROUP BY id"
)


def udaf_mean_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean level per sensor with a UDAF."""
    user.register_aggregate(spark, "mean_level", sensors.MEAN_LEVEL)
    read_readings(spark, data_dir).createOrReplaceTempView("sensor")
    sql = (
        "SELECT id, mean_level AS mean_vc FROM {mean_level(vc) FROM sensor GROUP BY id}"
    )
    return user.sql(spark, sql)


TOP_TWO_LEVELS_SQL = """
    SELECT id, ['first', 'second'][row_number() OVER (PARTITION BY id ORDER BY vc DESC)] AS place,
           vc
    FROM sensor_readings WHERE vc IS NOT NULL QUALIFY place IS NOT NULL"""


def udtaf_top_two_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's two highest levels using a user-defined table aggregate (UDTAF)."""
    return user.flat_aggregate(
        read_readings(spark, data_dir), SENSOR_KEY, "vc", sensors.TOP_TWO_LEVELS
    )


def udtaf_top_two_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``udtaf_top_two_levels`` as a streaming query."""
    readings = read_readings(spark, data_dir)
    aggregate = sensors.TOP_TWO_LEVELS
    job = replay_unordered(sensor_levels.live_aggregate, readings, aggregate=aggregate)
    return job.read("results").select("id", F.inline("result"))


def _read_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_lines")


def _write_csv_files(lines: DataFrame) -> str:
    csv_dir = scratch_path(lines.sparkSession)
    save(lines.select("line"), csv_dir, file_format="text")
    return csv_dir


def _event_time_table(spark: SparkSession, data_dir: str) -> CsvTable:
    return CsvTable(
        _write_csv_files(_read_sensor_lines(spark, data_dir)),
        READING_SCHEMA,
        time_column="ts",
    )

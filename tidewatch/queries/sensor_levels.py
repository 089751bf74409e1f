"""Queries over each sensor's level readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.jobs import sensor_levels as jobs
from tidewatch.operators.forecast import fit_autoregression
from tidewatch.operators.running import running, running_top_n
from tidewatch.operators.sketches import estimate_quantiles
from tidewatch.plans.scratch import scratch_path
from tidewatch.sources.readings import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    SENSOR_KEY,
    filter_level_readings,
    read_readings,
    filter_timestamped_readings,
)
from tidewatch.streaming.replay import (
    DEFAULT_DELIVERY_COUNT,
    ReplayFeed,
    split_unordered,
    replay_in_order,
)

# 2025-03-05 00:00 UTC: the forecast is trained on readings before this time and tested on the rest.
FORECAST_CUTOFF = 1_741_132_800

_RUNNING_WINDOW_SQL = """
    FROM sensor_readings WHERE id IS NOT NULL AND vc IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY seq)"""

LEVEL_REDUCE_SQL = f"""
    SELECT seq, id, first_value(ts) OVER w AS first_ts, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum
    {_RUNNING_WINDOW_SQL}"""


def rolling_level_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor's first timestamp and running level sum for each reading."""
    readings = filter_level_readings(read_readings(spark, data_dir), "ts")
    return jobs.select_reduction(
        running(readings, SENSOR_KEY, ARRIVAL_ORDER, jobs.reduction_aggregates())
    )


def rolling_level_reduce_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming version of ``rolling_level_reduce``."""
    return replay_in_order(jobs.running_reduction, read_readings(spark, data_dir)).read(
        "reduced"
    )


LEVEL_PEAKS_SQL = f"""
    SELECT seq, id, max(vc) OVER w AS max_vc, first_value(ts) OVER w AS first_ts,
           (max({{'vc': vc, 'rank': -seq, 'ts': ts}}) OVER w).ts AS first_max_ts,
           (max({{'vc': vc, 'rank': seq, 'ts': ts}}) OVER w).ts AS last_max_ts
    {_RUNNING_WINDOW_SQL}"""


def rolling_level_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor's running maximum level, and when it was reached, for each reading."""
    readings = filter_level_readings(read_readings(spark, data_dir), "ts")
    return jobs.select_peaks(
        running(readings, SENSOR_KEY, ARRIVAL_ORDER, jobs.peak_aggregates())
    )


def rolling_level_max_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming version of ``rolling_level_max``."""
    return replay_in_order(
        jobs.running_level_peaks, read_readings(spark, data_dir)
    ).read("peaks")


RUNNING_SUMS_SQL = (
    f"SELECT seq, id, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum {_RUNNING_WINDOW_SQL}"
)


def running_level_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor's running level sum for each reading in a stream."""
    return replay_in_order(
        jobs.running_level_sums, read_readings(spark, data_dir)
    ).read("sums")


RUNNING_MEANS_SQL = f"SELECT seq, id, count(*) OVER w AS n, sum(vc) OVER w / n AS mean_vc {_RUNNING_WINDOW_SQL}"


def running_level_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor's running mean level for each reading."""
    readings = filter_level_readings(read_readings(spark, data_dir))
    return jobs.select_means(
        running(readings, SENSOR_KEY, ARRIVAL_ORDER, jobs.mean_aggregates())
    )


def running_level_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming version of ``running_level_mean``."""
    return replay_in_order(
        jobs.running_level_means, read_readings(spark, data_dir)
    ).read("means")


TOP_THREE_LEVELS_SQL = f"""
    SELECT seq, id, top[1] AS top1, top[2] AS top2, top[3] AS top3
    FROM (SELECT seq, id, max(vc, 3) OVER w AS top {_RUNNING_WINDOW_SQL})"""


def rolling_top_three_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor's running top three levels for each reading."""
    readings = filter_level_readings(read_readings(spark, data_dir))
    return running_top_n(
        readings, SENSOR_KEY, ARRIVAL_ORDER, "vc", jobs.TOP_THREE_COLUMNS
    ).drop("vc")


def rolling_top_three_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming version of ``rolling_top_three_levels``."""
    return replay_in_order(
        jobs.running_top_levels, read_readings(spark, data_dir)
    ).read("tops")


LEVEL_JUMPS_SQL = f"""
    SELECT seq, id, lag(vc) OVER w AS prev_vc, vc {_RUNNING_WINDOW_SQL}
    QUALIFY abs(CAST(vc AS BIGINT) - prev_vc) > 10"""


def level_jump_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose level differs from the sensor's previous level by more than 10."""
    return replay_in_order(jobs.level_jump_alerts, read_readings(spark, data_dir)).read(
        "alerts"
    )


LEVEL_SUM_CHANGELOG_SQL = """
    WITH sums AS (
        SELECT seq, id, row_number() OVER w = 1 AS is_first,
               CAST(sum(vc) OVER w AS BIGINT) AS new_sum,
               CAST(sum(vc) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT)
                   AS old_sum
        FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY seq))
    SELECT seq, true AS is_add, id, new_sum AS vc_sum
    FROM sums WHERE is_first OR new_sum IS DISTINCT FROM old_sum
    UNION ALL
    SELECT seq, false, id, old_sum
    FROM sums WHERE NOT is_first AND new_sum IS DISTINCT FROM old_sum"""


def level_sum_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of each sensor's running level sum, as additions and retractions."""
    job = replay_in_order(jobs.level_sum_changelog, read_readings(spark, data_dir))
    return job.read("changelog")


LATEST_PER_LEVEL_SQL = """
    SELECT vc, seq, id, ts FROM sensor_readings WHERE vc IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY vc)"""


def latest_reading_per_level_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each level across all sensors."""
    return replay_in_order(jobs.reading_per_level, read_readings(spark, data_dir)).read(
        "readings"
    )


SENSOR_SUMMARIES_SQL = """
    SELECT id, count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum, max(vc) AS max_vc,
           max(ts) AS last_ts, last(vc ORDER BY ts, seq) AS last_vc
    FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL GROUP BY id"""


def sensor_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's totals and current level, upserted batch by batch."""
    readings = read_readings(spark, data_dir)
    feed = ReplayFeed(readings, split_unordered(readings))
    output_dir = scratch_path(spark)
    for batch_id in range(DEFAULT_DELIVERY_COUNT):
        summary = jobs.merge_reading_delivery(
            spark, feed.hand_in(batch_id), output_dir, str(batch_id)
        )
    return summary.drop("last_seq")


def approx_level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's p50, p95 and p99 levels, for choosing alert thresholds."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return estimate_quantiles(
        filter_level_readings(read_readings(spark, data_dir)),
        SENSOR_KEY,
        "vc",
        quantiles,
    )


LEVEL_FORECAST_SQL = f"""
    WITH pairs AS (
        SELECT id, ts < {FORECAST_CUTOFF} AS trains, vc AS y,
               lag(vc) OVER (PARTITION BY id ORDER BY ts, seq) AS x
        FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND vc BETWEEN 0 AND 1000
        QUALIFY x IS NOT NULL),
    models AS (
        SELECT id, count(*) AS n_train, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
        FROM pairs WHERE trains GROUP BY id HAVING n_train >= 10 AND min(x) < max(x))
    SELECT id, n_train, count(y) AS n_test, slope, intercept,
           avg(abs(y - intercept - slope * x)) AS test_mae
    FROM models LEFT JOIN (FROM pairs WHERE NOT trains) USING (id)
    GROUP BY id, n_train, slope, intercept"""


def sensor_level_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model to each sensor's in-range levels and return its coefficients and test MAE."""
    valid_df = filter_timestamped_readings(read_readings(spark, data_dir), "vc").filter(
        F.col("vc").between(0, 1000)
    )
    return fit_autoregression(
        valid_df, SENSOR_KEY, EVENT_ORDER, "vc", F.col("ts") < FORECAST_CUTOFF
    )

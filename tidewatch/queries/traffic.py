"""Queries over e-commerce traffic, marketing channels and logins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.times import floor_div, floor_to
from tidewatch.jobs import traffic as jobs
from tidewatch.operators.components import link_groups
from tidewatch.operators.funnels import compute_funnel
from tidewatch.operators.joins import asof_join, interval_join
from tidewatch.operators.sessions import SESSION_END, with_session_end
from tidewatch.operators.sketches import estimate_distinct
from tidewatch.operators.windows import END, START, TimeWindows, top_items_per_window
from tidewatch.plans.scratch import materialize, scratch_path
from tidewatch.queries import sql_parts
from tidewatch.sources.tables import read_table, table_path
from tidewatch.streaming.replay import replay_in_order, replay_unordered

SESSION_GAP_SECONDS = 1800

PAGE_VIEW_TOTALS_SQL = """
    SELECT count(*) AS page_views, count(DISTINCT user_id) AS visitors
    FROM user_behavior WHERE behavior = 'pv'"""


def page_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total page views and the exact number of unique visitors."""
    return jobs.page_views(_read_behavior(spark, data_dir)).agg(
        F.count("*").alias("page_views"), F.count_distinct("user_id").alias("visitors")
    )


HOURLY_TRAFFIC_SQL = f"""
    SELECT {sql_parts.floor_to("ts", 3600)} AS hour_start, count(*) AS page_views,
           count(DISTINCT user_id) AS visitors
    FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL GROUP BY hour_start"""


def hourly_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly page views and exact unique visitor counts from a stream."""
    return replay_unordered(
        jobs.live_hourly_traffic, _read_behavior(spark, data_dir)
    ).read("hours")


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per category from stored sketches, daily and overall (``all``)."""
    input_path = table_path(data_dir, "user_behavior")
    sketches = jobs.summarize_visitors(spark, input_path, scratch_path(spark))
    periods = F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    by_period = sketches.withColumn("period", periods)
    estimates = estimate_distinct(by_period, ["category_id", "period"])
    return estimates.withColumnsRenamed({"n": "page_views", "n_distinct": "visitors"})


HOT_ITEMS_SQL = f"""
    SELECT window_start, window_start + 3600 AS window_end,
           CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, item_id)
                AS INTEGER) AS place,
           item_id, count(*) AS views
    FROM (
        SELECT item_id,
               {sql_parts.floor_to("ts", 300)} - unnest(range(0, 3600, 300)) AS window_start
        FROM user_behavior WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL)
    GROUP BY window_start, item_id QUALIFY place <= 3"""


def hot_items_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per one-hour window, sliding every five minutes."""
    views = jobs.page_views(_read_behavior(spark, data_dir)).dropna(
        subset=["item_id", "ts"]
    )
    top_items = top_items_per_window(
        views, "item_id", "ts", TimeWindows(jobs.SECONDS_PER_HOUR, 300), 3
    )
    return top_items.select(START, END, "place", "item_id", F.col("n").alias("views"))


VISITS_SQL = """
    SELECT user_id, min(ts) AS visit_start, max(ts) + 1800 AS visit_end, count(*) AS n_events,
           count(*) FILTER (behavior = 'pv') AS n_views,
           count(*) FILTER (behavior = 'buy') AS n_buys,
           count(DISTINCT item_id) AS n_items
    FROM (
        SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS visit
        FROM (
            SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause
            FROM user_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL))
    GROUP BY user_id, visit"""


def user_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps longer than 30 minutes.

    A user's events in the same 30-minute bucket always share a session, so they are
    pre-aggregated per item.
    """
    count_exprs = {
        "n_events": F.count("*"),
        "n_views": F.count_if(_is_behavior("pv")),
        "n_buys": F.count_if(_is_behavior("buy")),
    }
    buckets = materialize(
        _read_behavior(spark, data_dir)
        .dropna(subset=["user_id", "ts"])
        .groupBy(
            "user_id",
            "item_id",
            floor_to(F.col("ts"), SESSION_GAP_SECONDS).alias("half_hour"),
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
        .drop("half_hour")
    ).withColumn("item_hash", F.xxhash64("item_id"))
    lookback_start = F.col("first_ts") - SESSION_GAP_SECONDS
    return (
        with_session_end(
            buckets,
            ["user_id"],
            ["last_ts", "item_hash"],
            SESSION_GAP_SECONDS,
            lookback_start,
        )
        .groupBy("user_id", F.col(SESSION_END).alias("visit_end"))
        .agg(
            F.min("first_ts").alias("visit_start"),
            *(F.sum(name).alias(name) for name in count_exprs),
            F.count_distinct("item_id").alias("n_items"),
        )
        .select("user_id", "visit_start", "visit_end", *count_exprs, "n_items")
    )


FUNNEL_SQL = """
    WITH steps AS (
        FROM user_behavior WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL)
    SELECT v.item_id, count(DISTINCT v.user_id) AS viewers, count(DISTINCT c.user_id) AS carters,
           count(DISTINCT b.user_id) AS buyers
    FROM (FROM steps WHERE behavior = 'pv') v
    LEFT JOIN (FROM steps WHERE behavior = 'cart') c
        ON c.user_id = v.user_id AND c.item_id = v.item_id AND c.ts >= v.ts
    LEFT JOIN (FROM steps WHERE behavior = 'buy') b
        ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts >= c.ts
    GROUP BY v.item_id"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users per item who reach each funnel step: view, add to cart, then purchase."""
    steps = {
        "viewers": _is_behavior("pv"),
        "carters": _is_behavior("cart"),
        "buyers": _is_behavior("buy"),
    }
    funnel = compute_funnel(
        _read_valid_behavior(spark, data_dir), ["user_id", "item_id"], "ts", steps
    )
    return funnel.groupBy("item_id").agg(
        *(F.count_if(name).alias(name) for name in steps)
    )


VIEWS_BEFORE_PURCHASES_SQL = """
    SELECT DISTINCT user_id, item_id, v.ts AS view_ts, b.ts AS buy_ts, b.ts - v.ts AS wait_seconds
    FROM user_behavior v JOIN user_behavior b USING (user_id, item_id)
    WHERE v.behavior = 'pv' AND b.behavior = 'buy' AND b.ts - v.ts BETWEEN 1 AND 3599"""


def views_before_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each page view to the same user's purchases of that item within the next hour."""
    events = _read_valid_behavior(spark, data_dir)
    join_keys = ["user_id", "item_id"]
    views = _distinct_event_times(events, "pv", "view_ts")
    purchases = _distinct_event_times(events, "buy", "buy_ts")
    pairs = interval_join(
        views, purchases, join_keys, "view_ts", "buy_ts", 1, jobs.SECONDS_PER_HOUR - 1
    )
    return pairs.withColumn("wait_seconds", F.col("buy_ts") - F.col("view_ts"))


ATTRIBUTED_PURCHASES_SQL = """
    SELECT p.user_id, p.item_id, p.ts AS buy_ts, i.channel, i.ts AS install_ts
    FROM (
        SELECT DISTINCT user_id, item_id, ts FROM user_behavior
        WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL) p
    ASOF LEFT JOIN (
        SELECT user_id, ts, min(channel) AS channel FROM marketing_events
        WHERE behavior = 'install' AND channel IS NOT NULL AND ts IS NOT NULL
        GROUP BY user_id, ts) i
    ON p.user_id = i.user_id AND p.ts * 1000 >= i.ts"""


def channel_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the channel of the user's latest app install as of that time."""
    installs = (
        _read_marketing_events(spark, data_dir)
        .filter(_is_behavior("install"))
        .dropna(subset=["user_id", "channel", "ts"])
        .groupBy("user_id", F.col("ts").alias("install_ts"))
        .agg(F.min("channel").alias("channel"))
        # Round milliseconds up to whole seconds so an install never matches an earlier purchase.
        .withColumn("buy_ts", floor_div(F.col("install_ts") - 1, 1000) + 1)
    )
    purchases = _distinct_event_times(
        _read_valid_behavior(spark, data_dir), "buy", "buy_ts"
    )
    attributed = asof_join(
        purchases, installs, ["user_id"], "buy_ts", ["install_ts", "channel"]
    )
    return attributed.select("user_id", "item_id", "buy_ts", "channel", "install_ts")


CHANNEL_COUNTS_SQL = """
    SELECT channel, count(*) AS n, count(DISTINCT user_id) AS n_users
    FROM marketing_events GROUP BY channel"""


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marketing events and distinct users per channel."""
    by_channel = _read_marketing_events(spark, data_dir).groupBy("channel")
    return by_channel.agg(
        F.count("*").alias("n"), F.count_distinct("user_id").alias("n_users")
    )


CHANNEL_BEHAVIOR_COUNTS_SQL = """
    SELECT channel, behavior, count(*) AS n FROM marketing_events GROUP BY channel, behavior"""


def channel_behavior_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marketing events per channel and behavior from a stream."""
    return replay_unordered(
        jobs.live_channel_counts, _read_marketing_events(spark, data_dir)
    ).read("counts")


LOGIN_ALERTS_SQL = f"""
    SELECT user_id, seq AS first_seq, lead(seq) OVER w AS second_seq,
           event_time AS first_time, lead(event_time) OVER w AS second_time
    FROM ({sql_parts.stamped("user_id + event_time IS NOT NULL", "login_events", "event_time")})
    WHERE newest IS NULL OR event_time >= newest - 2
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq)
    QUALIFY event_type = 'fail' AND lead(event_type) OVER w = 'fail'
            AND second_time - first_time < 3"""


def login_failure_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two consecutive failed logins by the same user less than three seconds apart."""
    logins = read_table(spark, data_dir, "login_events")
    return replay_in_order(jobs.login_failure_alerts, logins).read("alerts")


LOGIN_GROUPS_SQL = """
    WITH RECURSIVE failures AS (
        SELECT DISTINCT user_id, ip FROM login_events
        WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip <> ''),
    links AS (
        SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM failures a JOIN failures b USING (ip)),
    reach AS (
        SELECT DISTINCT user_id AS origin, user_id FROM failures
        UNION SELECT origin, b FROM reach JOIN links ON user_id = a WHERE b > origin),
    members AS (SELECT user_id, min(origin) AS group_id FROM reach GROUP BY user_id)
    SELECT user_id, group_id, n_users, n_addresses
    FROM members JOIN (
        SELECT group_id, count(DISTINCT user_id) AS n_users, count(DISTINCT ip) AS n_addresses
        FROM members JOIN failures USING (user_id) GROUP BY group_id) USING (group_id)"""


def login_failure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users sharing failed-login IPs, so an attack is one incident."""
    failures = read_table(spark, data_dir, "login_events").filter(
        (F.col("event_type") == "fail")
        & F.col("user_id").isNotNull()
        & (F.col("ip") != "")
    )
    components = link_groups(failures, "user_id", "ip")
    return components.withColumnsRenamed(
        {"n_members": "n_users", "n_shared": "n_addresses"}
    )


def _read_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_behavior")


def _read_valid_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_behavior(spark, data_dir).dropna(subset=["user_id", "item_id", "ts"])


def _read_marketing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "marketing_events")


def _is_behavior(behavior: str) -> Column:
    return F.col("behavior") == behavior


def _distinct_event_times(events: DataFrame, behavior: str, ts_alias: str) -> DataFrame:
    """Return the distinct (user, item, timestamp) rows for the given behavior."""
    matching_events = events.filter(_is_behavior(behavior))
    return matching_events.select(
        "user_id", "item_id", F.col("ts").alias(ts_alias)
    ).distinct()

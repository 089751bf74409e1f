"""Compare each SQL-expressible query against its reference SQL."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tidewatch.queries import (
    orders,
    sensor_clock,
    sensor_io,
    sensor_levels,
    sensor_patterns,
    sensor_sql,
    sensor_windows,
    shop_logs,
    text,
    traffic,
)

REFERENCE_SQL = {
    text.word_count_files: text.WORD_COUNTS_SQL,
    text.word_count_stream: text.WORD_COUNTS_SQL,
    text.rolling_word_count: text.WORD_COUNT_TRACE_SQL,
    text.rolling_word_count_stream: text.WORD_COUNT_TRACE_SQL,
    text.line_count_sliding_clock: text.LINE_COUNTS_BY_PROCESSING_TIME_SQL,
    text.feed_connect_suffix: text.SUFFIXED_FEEDS_SQL,
    text.feed_connect_stream: text.SUFFIXED_FEEDS_SQL,
    text.broadcast_switch_stream: text.SWITCHED_LINES_SQL,
    text.even_number_filter: text.EVEN_NUMBERS_SQL,
    text.rolling_sum_by_parity: text.PARITY_SUMS_SQL,
    text.rolling_sum_by_parity_stream: text.PARITY_SUMS_SQL,
    text.feed_union_stream: text.MERGED_FEEDS_SQL,
    shop_logs.shop_log_ingest: shop_logs.TYPED_LOG_LINES_SQL,
    shop_logs.rolling_unique_visitors: shop_logs.VISITOR_TRACE_SQL,
    shop_logs.rolling_unique_visitors_stream: shop_logs.VISITOR_TRACE_SQL,
    shop_logs.order_log_reconcile: shop_logs.RECONCILED_LOGS_SQL,
    traffic.page_view_count: traffic.PAGE_VIEW_TOTALS_SQL,
    traffic.hourly_traffic_stream: traffic.HOURLY_TRAFFIC_SQL,
    traffic.hot_items_sliding: traffic.HOT_ITEMS_SQL,
    traffic.user_visit_sessions: traffic.VISITS_SQL,
    traffic.purchase_funnel: traffic.FUNNEL_SQL,
    traffic.views_before_purchases: traffic.VIEWS_BEFORE_PURCHASES_SQL,
    traffic.channel_purchase_attribution: traffic.ATTRIBUTED_PURCHASES_SQL,
    traffic.channel_counts: traffic.CHANNEL_COUNTS_SQL,
    traffic.channel_behavior_counts_stream: traffic.CHANNEL_BEHAVIOR_COUNTS_SQL,
    traffic.login_failure_alerts_stream: traffic.LOGIN_ALERTS_SQL,
    traffic.login_failure_groups: traffic.LOGIN_GROUPS_SQL,
    orders.order_timeout_stream: orders.TIMED_OUT_ORDERS_SQL,
    orders.order_reconcile_stream: orders.RECONCILED_PAYMENTS_SQL,
    orders.order_status_upsert: orders.ORDER_STATUS_SQL,
    sensor_levels.rolling_level_reduce: sensor_levels.LEVEL_REDUCE_SQL,
    sensor_levels.rolling_level_reduce_stream: sensor_levels.LEVEL_REDUCE_SQL,
    sensor_levels.rolling_level_max: sensor_levels.LEVEL_PEAKS_SQL,
    sensor_levels.rolling_level_max_stream: sensor_levels.LEVEL_PEAKS_SQL,
    sensor_levels.running_level_sum_stream: sensor_levels.RUNNING_SUMS_SQL,
    sensor_levels.running_level_mean: sensor_levels.RUNNING_MEANS_SQL,
    sensor_levels.running_level_mean_stream: sensor_levels.RUNNING_MEANS_SQL,
    sensor_levels.rolling_top_three_levels: sensor_levels.TOP_THREE_LEVELS_SQL,
    sensor_levels.rolling_top_three_stream: sensor_levels.TOP_THREE_LEVELS_SQL,
    sensor_levels.level_jump_alerts_stream: sensor_levels.LEVEL_JUMPS_SQL,
    sensor_levels.level_sum_changelog_stream: sensor_levels.LEVEL_SUM_CHANGELOG_SQL,
    sensor_levels.latest_reading_per_level_stream: sensor_levels.LATEST_PER_LEVEL_SQL,
    sensor_levels.sensor_summary_upsert: sensor_levels.SENSOR_SUMMARIES_SQL,
    sensor_levels.sensor_level_forecast: sensor_levels.LEVEL_FORECAST_SQL,
    sensor_clock.clock_tumbling_count: sensor_clock.PROCESSING_TIME_COUNTS_SQL,
    sensor_clock.clock_timer_markers: sensor_clock.PROCESSING_TIME_MARKERS_SQL,
    sensor_clock.rising_level_alarms: sensor_clock.RISING_ALARMS_SQL,
    sensor_clock.rising_level_alarms_stream: sensor_clock.RISING_ALARMS_SQL,
    sensor_clock.sensor_outages_stream: sensor_clock.OUTAGES_SQL,
    sensor_windows.watermark_audit: sensor_windows.WATERMARK_AUDIT_SQL,
    sensor_windows.watermark_delay_sweep: sensor_windows.TOLERANCE_SWEEP_SQL,
    sensor_windows.tumbling_count_no_delay: sensor_windows.STRICT_WINDOW_COUNTS_SQL,
    sensor_windows.tumbling_count_stream: sensor_windows.TUMBLING_COUNTS_SQL,
    sensor_windows.sliding_count: sensor_windows.SLIDING_COUNTS_SQL,
    sensor_windows.allowed_lateness_firings: sensor_windows.WINDOW_FIRINGS_SQL,
    sensor_windows.allowed_lateness_firings_stream: sensor_windows.WINDOW_FIRINGS_SQL,
    sensor_windows.late_side_output_stream: sensor_windows.COUNTS_AND_TOO_LATE_SQL,
    sensor_windows.late_window_repair: sensor_windows.REPAIRED_COUNTS_SQL,
    sensor_windows.resend_filter_stream: sensor_windows.DUPLICATE_STATUS_SQL,
    sensor_windows.event_timer_markers: sensor_windows.EVENT_MARKERS_SQL,
    sensor_windows.event_timer_stream: sensor_windows.FIRED_MARKERS_SQL,
    sensor_windows.over_rows_stream: sensor_windows.TRAILING_TOTALS_SQL,
    sensor_sql.csv_table_level_sum: sensor_sql.CSV_LEVEL_SUMS_SQL,
    sensor_sql.csv_sql_report: sensor_sql.MINUTE_REPORT_SQL,
    sensor_sql.sql_tumble_sum: sensor_sql.TUMBLING_SUMS_SQL,
    sensor_sql.sql_hop_sum: sensor_sql.HOPPING_SUMS_SQL,
    sensor_sql.sql_session_sum: sensor_sql.SESSION_SUMS_SQL,
    sensor_sql.sql_over_rows: sensor_sql.CSV_TRAILING_TOTALS_SQL,
    sensor_sql.sensor_view_filter_stream: sensor_sql.ONE_SENSOR_SQL,
    sensor_sql.udf_id_length: sensor_sql.ID_LENGTHS_SQL,
    sensor_sql.udtf_id_words: sensor_sql.ID_WORDS_SQL,
    sensor_sql.udaf_mean_level: sensor_sql.MEAN_LEVELS_SQL,
    sensor_sql.udtaf_top_two_levels: sensor_sql.TOP_TWO_LEVELS_SQL,
    sensor_sql.udtaf_top_two_stream: sensor_sql.TOP_TWO_LEVELS_SQL,
    sensor_io.sensor_line_ingest_stream: sensor_io.TYPED_SENSOR_LINES_SQL,
    sensor_io.json_topic_ingest_stream: sensor_io.TYPED_MESSAGES_SQL,
    sensor_io.csv_topic_relay_stream: sensor_io.RELAYED_MESSAGES_SQL,
    sensor_io.topic_sql_insert_stream: sensor_io.HIGH_LEVEL_MESSAGES_SQL,
    sensor_io.topic_archive_stream: sensor_io.ARCHIVED_RECORDS_SQL,
    sensor_io.json_topic_publish: sensor_io.PUBLISHED_MESSAGES_SQL,
    sensor_io.json_topic_publish_stream: sensor_io.PUBLISHED_MESSAGES_SQL,
    sensor_io.pipe_file_export: sensor_io.EXPORTED_LINES_SQL,
    sensor_io.high_level_side_output: sensor_io.ROUTED_READINGS_SQL,
    sensor_io.catalog_daily_table: sensor_io.DAILY_TOTALS_SQL,
    sensor_io.sensor_sources_union: sensor_io.COMBINED_SOURCES_SQL,
    sensor_patterns.pattern_single: sensor_patterns.SINGLE_STAGE_SQL,
    sensor_patterns.pattern_and_or: sensor_patterns.HIGH_OR_RECENT_SQL,
    sensor_patterns.pattern_times: sensor_patterns.SUCCESSIVE_PAIRS_SQL,
    sensor_patterns.pattern_consecutive: sensor_patterns.ADJACENT_PAIRS_SQL,
    sensor_patterns.pattern_next: sensor_patterns.SENSOR_TRANSITIONS_SQL,
    sensor_patterns.pattern_followed_by: sensor_patterns.FIRST_FOLLOWERS_SQL,
    sensor_patterns.pattern_times_range: sensor_patterns.CLOSED_REPETITIONS_SQL,
    sensor_patterns.pattern_greedy: sensor_patterns.GREEDY_REPETITIONS_SQL,
    sensor_patterns.pattern_optional: sensor_patterns.OPTIONAL_PREFIXES_SQL,
    sensor_patterns.pattern_group: sensor_patterns.REPEATED_GROUPS_SQL,
    sensor_patterns.pattern_times_or_more: sensor_patterns.RUNS_BY_START_SQL,
    sensor_patterns.pattern_until: sensor_patterns.UNINTERRUPTED_RUNS_SQL,
    sensor_patterns.pattern_until_by_start: sensor_patterns.UNINTERRUPTED_RUNS_BY_START_SQL,
    sensor_patterns.pattern_stage_events: sensor_patterns.LEVEL_CROSSINGS_SQL,
    sensor_patterns.pattern_within_stream: sensor_patterns.TIME_BOUNDED_PAIRS_SQL,
}


def normalise_rows(table: pa.Table) -> list[tuple]:
    """Return rows with timestamps cast to integers, sorted by their non-float values."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, duck, data_dir, query):
    actual = query(spark, data_dir).toArrow()
    expected = pa.table(duck.sql(REFERENCE_SQL[query]))

    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected) > 0
    for actual_row, expected_row in zip(
        normalise_rows(actual), normalise_rows(expected)
    ):
        assert actual_row == tuple(
            pytest.approx(value, abs=1e-7) if isinstance(value, float) else value
            for value in expected_row
        )

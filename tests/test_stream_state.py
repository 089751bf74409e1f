"""Tests for streaming output, state retained between batches and pruning of state reads."""

from __future__ import annotations

from tests.awkward_rows import TS, at
from tests.helpers import (
    StreamJobHarness,
    to_multiset,
    make_df,
    split_rows,
    random_readings,
    with_proc_time,
)
from tests.test_streaming import fail_after_writing, make_single_sensor_readings
from tidewatch.functions.times import LONG_MAX, LONG_MIN
from tidewatch.jobs import (
    orders,
    sensor_clock,
    sensor_windows,
    shop_logs,
    text,
    traffic,
)
from tidewatch.operators.watermarks import WatermarkedRows
from tidewatch.operators.windows import TimeWindows, compute_count_firings
from tidewatch.streaming.history import PERIOD_SECONDS

PERIOD_STARTS = [period * PERIOD_SECONDS for period in range(20)]


def test_periodic_watermark_closes_windows_and_handles_extreme_event_times(
    spark, tmp_path
):
    epoch_micros = 1_741_000_000_000_002
    harness = StreamJobHarness(spark, tmp_path, sensor_windows.periodic_window_counts)
    job = harness.deliver(make_single_sensor_readings(1, epoch_micros))
    assert to_multiset(job.read("counts"), "window_start") == to_multiset([(-3,), (0,)])
    assert harness.carried("windows") == 2
    counts_df = harness.run([make_single_sensor_readings(2, first_seq=2)]).read(
        "counts"
    )
    assert to_multiset(counts_df, "window_start") == to_multiset(
        zip([-3, 0, epoch_micros - 3, epoch_micros])
    )


def test_rows_are_buffered_only_for_watermark_delay_at_extreme_event_times(
    spark, tmp_path
):
    harness = StreamJobHarness(spark, tmp_path, sensor_windows.trailing_level_totals)
    job = harness.deliver(make_single_sensor_readings(LONG_MIN, 1, 2, 9, 8))
    assert to_multiset(job.read("totals"), "ts", "n_vc") == to_multiset(
        [(LONG_MIN, 1), (1, 2), (2, 2)]
    )
    assert harness.carried("unordered") == 2
    assert (
        harness.deliver(make_single_sensor_readings(LONG_MAX, first_seq=5))
        .read("totals")
        .count()
        == 5
    )


def test_login_alerts_are_emitted_incrementally_and_old_attempts_are_evicted(
    spark, tmp_path
):
    harness = StreamJobHarness(
        spark, tmp_path, traffic.login_failure_alerts, "login_events"
    )
    job = harness.deliver(
        (seq, 7, "", "fail", time) for seq, time in enumerate([1, 2, 50, 97, 100])
    )
    assert to_multiset(job.read("alerts"), "first_time", "second_time") == to_multiset(
        [(1, 2)]
    )
    assert (harness.carried("recent"), harness.carried("unordered")) == (1, 1)


def test_timer_fires_once_and_late_timer_reads_only_its_period(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, sensor_windows.event_time_markers)
    assert (
        harness.deliver(make_single_sensor_readings(*PERIOD_STARTS))
        .read("markers")
        .count()
        == 19
    )
    assert harness.carried("timers") == 1
    harness.spoil_history("timers", but=[0])
    markers_df = harness.deliver(make_single_sensor_readings(0, 1, first_seq=20)).read(
        "markers"
    )
    assert to_multiset(markers_df.filter("ts < 10"), "seq", "ts") == to_multiset(
        [(0, 5), (21, 6)]
    )


def test_reconciliation_reads_only_nearby_periods_and_recovers_from_failure(
    spark, tmp_path
):
    harness = StreamJobHarness(
        spark, tmp_path, orders.reconcile_payments, "order_events", "pay_receipts"
    )
    fail_after_writing(
        harness.land([(1, "pay", "x", time) for time in PERIOD_STARTS], [])
    )
    harness.job().drain()
    harness.spoil_history("seen", but=[4, 5])
    job = harness.deliver(
        [(1, "pay", "x", PERIOD_STARTS[5])], [("x", "card", PERIOD_STARTS[5] - 5)]
    )
    assert to_multiset(job.read("report"), "order_time", "status") == to_multiset(
        [(PERIOD_STARTS[5], "matched")]
    )


def test_order_timeouts_use_earliest_create_event_without_state_table(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, orders.order_timeouts, "order_events")
    harness.deliver(
        [
            (order_id, event_type, "", 5000)
            for order_id in (1, 2)
            for event_type in ("create", "pay")
        ]
    )
    job = harness.run([[(1, "create", "", 9000), (2, "create", "", 0)]])
    assert to_multiset(job.read("timed_out")) == to_multiset([(2, 0, 900)])
    assert not (tmp_path / "state" / "tables").exists()


def test_late_command_reroutes_only_affected_lines(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, text.switch_lines, "text_lines", "switch_commands"
    )
    times = [at(start - TS) for start in PERIOD_STARTS]
    harness.deliver(
        [(seq, "a", "x", time) for seq, time in enumerate(times)], [(1, "2", times[7])]
    )
    harness.spoil_history("lines", but=[5, 6, 7])
    routed_df = harness.deliver([], [(2, "1", times[5])]).read("routed")
    assert to_multiset(routed_df, "seq", "branch") == to_multiset(
        enumerate([3] * 5 + [1] * 2 + [2] * 13)
    )


def test_late_firings_are_independent_of_batch_boundaries(spark, tmp_path):
    rows = [
        row
        for row in random_readings(seed=5, count=200, disorder=12)
        if row[1] is not None
    ]
    harness = StreamJobHarness(spark, tmp_path, sensor_windows.window_firings)
    first_batch, *remaining_batches = split_rows(with_proc_time(rows), 70, 74)
    assert to_multiset(harness.deliver(first_batch).read("firings"), "kind").keys() == {
        ("on_time",),
        ("late",),
    }
    assert harness.carried("windows") <= 9
    expected = compute_count_firings(
        WatermarkedRows(make_df(spark, rows), "ts", 3), ["id"], TimeWindows(5), 3
    )
    assert to_multiset(harness.run(remaining_batches).read("firings")) == to_multiset(
        expected
    )


def test_deduplication_state_expires_after_span(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, sensor_windows.filter_resends, span=10)
    harness.deliver(make_single_sensor_readings(9, 10, 20))
    assert harness.carried("firsts") == 2
    job = harness.deliver(make_single_sensor_readings(9, 10, None, first_seq=3))
    assert to_multiset(job.read("repeats"), "seq", "first_seq") == to_multiset([(4, 1)])
    assert to_multiset(job.read("readings"), "status") == {
        ("first",): 3,
        ("unchecked",): 2,
    }


def test_open_outage_is_stored_and_closed_when_sensor_recovers(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, sensor_clock.sensor_outages)
    job = harness.deliver(
        [(1, "a", 0, 0, at(0)), (2, "b", 0, 0, at(1)), (3, None, 0, 0, at(60))]
    )
    assert to_multiset(job.read("outages"), "id", "closed_at") == to_multiset(
        [("a", None)]
    )
    outages_df = harness.deliver(
        [(4, "b", 0, 0, at(60.5)), (5, "a", 0, 0, at(70))]
    ).read("outages")
    assert to_multiset(
        outages_df.selectExpr("id", "unix_seconds(closed_at)")
    ) == to_multiset([("a", TS + 70)])


def test_unique_visitor_counts_from_text_logs_recover_from_failure(spark, tmp_path):
    def write_log(filename, *user_ids):
        (tmp_path / "logs" / filename).write_text(
            "".join(f"{user_id},1,1,pv,1\n" for user_id in user_ids)
        )
        return harness

    harness = StreamJobHarness(
        spark, tmp_path, shop_logs.follow_unique_visitors, "logs"
    )
    write_log("1.log", 7, 8, 7).job().drain()
    fail_after_writing(write_log("2.log", 8, "nobody", 9, 9))
    job = harness.job().drain()
    assert to_multiset(job.read("visitors"), "seq", "visitors") == to_multiset(
        [(0, 1), (1, 2), (2, 2), (3, 2), (5, 3), (6, 3)]
    )
    assert to_multiset(job.read("quarantine"), "seq") == to_multiset([(4,)])

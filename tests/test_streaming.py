"""Tests for streaming jobs with uneven micro-batches, restarts and failures.

``StreamJobHarness.deliver`` starts a new job for every delivery, so each test also covers checkpoint recovery.
"""

from __future__ import annotations

import itertools

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import models
from tests.awkward_rows import TS, at
from tests.helpers import (
    StreamJobHarness,
    to_multiset,
    split_rows,
    random_readings,
    with_proc_time,
)
from tidewatch.jobs import (
    orders,
    sensor_clock,
    sensor_levels,
    sensor_windows,
    text,
    traffic,
)
from tidewatch.sources.tables import MAX_FILES_CONF

ROWS = [row for row in random_readings(seed=9, count=200) if None not in row]


def make_single_sensor_readings(*event_times, first_seq=0):
    return with_proc_time(
        (seq, "a", ts, 0) for seq, ts in enumerate(event_times, first_seq)
    )


def fail_after_writing(harness):
    """Run the job and inject a failure after the micro-batch has written all its tables."""
    job = harness.job()
    original_step = job.step

    def failing_step(batch):
        original_step(batch)
        raise RuntimeError("made-up failure")

    job.step = failing_step
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.drain()


def test_running_sums_handle_empty_batches_and_failure(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, sensor_levels.running_level_sums)
    empty_batch, batch1, batch2, batch3 = split_rows(with_proc_time(ROWS), 0, 60, 61)
    harness.deliver(empty_batch)
    harness.deliver(batch1)
    fail_after_writing(harness.land(batch2))
    expected = [
        pair
        for sensor_rows in models.group_by_sensor(ROWS).values()
        for pair in zip(
            (row[0] for row in sensor_rows),
            itertools.accumulate(row[3] for row in sensor_rows),
        )
    ]
    assert to_multiset(
        harness.deliver(batch3).read("sums"), "seq", "vc_sum"
    ) == to_multiset(expected)


def test_hourly_visitors_are_not_double_counted_after_failure(spark, tmp_path):
    def make_page_views(*user_ids):
        return [(user_id, 1, 1, "pv", 10) for user_id in user_ids]

    harness = StreamJobHarness(
        spark, tmp_path, traffic.live_hourly_traffic, "user_behavior"
    )
    harness.deliver(make_page_views(1, 1, None))
    fail_after_writing(harness.land(make_page_views(1, 2)))
    assert to_multiset(
        harness.deliver(make_page_views(2, 3)).read("hours")
    ) == to_multiset([(0, 7, 3)])


def test_out_of_order_rows_are_routed_to_side_output(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, sensor_levels.running_level_sums)
    harness.deliver(make_single_sensor_readings(1, first_seq=5))
    job = harness.deliver(
        make_single_sensor_readings(1, first_seq=4)
        + make_single_sensor_readings(1, first_seq=6)
    )
    assert to_multiset(job.read("sums"), "seq") == to_multiset([(5,), (6,)])
    assert to_multiset(job.read("out_of_order"), "seq") == to_multiset([(4,)])


def test_max_files_limit_splits_backlog_into_micro_batches(spark, tmp_path):
    rate_limited_session = spark.newSession()
    rate_limited_session.conf.set(MAX_FILES_CONF, 1)
    harness = StreamJobHarness(
        rate_limited_session, tmp_path, text.merge_feeds, "number_lines", feeds="a,b"
    )
    job = harness.land([(1, "a", "1")]).deliver([(2, "b", "1")])
    assert to_multiset(job.read("merged"), "seq") == to_multiset([(1,), (2,)])
    assert len((job.output / "merged").names()) == 2


def test_finish_is_idempotent_and_prevents_restart(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, sensor_windows.window_counts)
    assert harness.job().finish().finish().read("counts").isEmpty()
    with pytest.raises(RuntimeError, match="ended"):
        harness.job().drain()


def test_new_state_dir_cannot_reuse_existing_output(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, sensor_windows.window_counts)
    previous_job = harness.job().drain()
    landing_dir = str(tmp_path / "sensor_readings")
    new_state_dir = str(tmp_path / "fresh")
    with pytest.raises(FileExistsError, match="other state"):
        sensor_windows.window_counts(
            spark, landing_dir, previous_job.output.path, new_state_dir
        ).drain()


def test_sliding_windows_are_independent_of_batch_boundaries(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, sensor_windows.window_counts, size=6, slide=3, delay=2
    )
    job = harness.run(split_rows(with_proc_time(ROWS), 70, 95))
    assert to_multiset(job.read("counts")) == to_multiset(
        models.window_counts(ROWS, 6, 3, delay=2)
    )


def test_fired_window_is_updated_until_allowed_lateness_expires(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, sensor_windows.window_counts_with_lateness
    )
    job = harness.deliver(make_single_sensor_readings(1, 7, 2, 8))
    assert to_multiset(job.read("counts"), "window_start", "n") == to_multiset([(0, 2)])
    job = harness.deliver(make_single_sensor_readings(3, 11, 4, first_seq=4))
    assert to_multiset(job.read("counts"), "window_start", "n") == to_multiset([(0, 3)])
    assert to_multiset(job.read("too_late"), "ts") == to_multiset([(4,)])


def test_open_session_merges_late_rows_from_next_batch(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, sensor_windows.session_counts)
    job = harness.deliver(make_single_sensor_readings(90, 100, 103, 106))
    assert to_multiset(job.read("sessions")) == to_multiset([("a", 90, 93, 1)])
    job = harness.run([make_single_sensor_readings(94, 97, 95, 92, 109, first_seq=4)])
    assert to_multiset(job.read("sessions")) == to_multiset(
        [("a", 90, 93, 1), ("a", 92, 112, 7)]
    )


def test_pending_alarm_is_retained_fired_or_cancelled_by_later_batches(spark, tmp_path):
    samples = [(0, 1), (2, 2), (6, 3), (8, 3), (9, 4)]
    rows = [
        (seq, "a", None, level, at(seconds))
        for seq, (seconds, level) in enumerate(samples)
    ]
    harness = StreamJobHarness(spark, tmp_path, sensor_clock.rising_level_alarms)
    assert harness.deliver(rows[:2]).read("alarms").isEmpty()
    job = harness.run([rows[2:3], rows[3:]])
    assert to_multiset(
        job.read("alarms").select(F.unix_seconds("alarm_time") - TS)
    ) == to_multiset([(5,), (14,)])
    assert job.read("readings").count() == len(rows)


def test_switch_command_applies_until_next_command(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, text.switch_lines, "text_lines", "switch_commands"
    )
    harness.deliver([(1, "a", "x", at(0))], [(1, "2", at(1))])
    job = harness.deliver(
        [(2, "a", "x", at(2)), (3, "a", "x", at(3))], [(2, "1", at(3))]
    )
    assert to_multiset(job.read("routed"), "seq", "branch") == to_multiset(
        [(1, 3), (2, 2), (3, 1)]
    )


def test_timeout_is_emitted_when_due_and_retracted_by_late_payment(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, orders.order_timeouts, "order_events")
    job = harness.deliver(
        [(1, "create", "", 0), (2, "create", "", 500), (3, "create", "", 900)]
    )
    assert to_multiset(job.read("timed_out"), "order_id") == to_multiset([(1,)])
    job = harness.deliver([(1, "pay", "x", 899), (4, "modify", "", 1400)])
    assert to_multiset(job.read("timed_out"), "order_id") == to_multiset([(2,)])
    assert to_multiset(
        harness.job().finish().read("timed_out"), "order_id"
    ) == to_multiset([(2,), (3,)])


def test_reconciliation_emits_matches_incrementally_and_unmatched_rows_on_finish(
    spark, tmp_path
):
    harness = StreamJobHarness(
        spark, tmp_path, orders.reconcile_payments, "order_events", "pay_receipts"
    )
    harness.deliver([(1, "pay", "x", 10), (2, "pay", "y", 10)], [])
    job = harness.deliver([(1, "pay", "x", 10)], [("x", "card", 5), ("y", "card", 16)])
    assert to_multiset(job.read("report"), "tx_id", "status") == to_multiset(
        [("x", "matched")]
    )
    assert to_multiset(
        harness.job().finish().read("report"), "tx_id", "status"
    ) == to_multiset([("x", "matched"), ("y", "order_only"), ("y", "receipt_only")])

"""Idempotency tests for batch job reruns."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.helpers import make_arrow_table, to_multiset, with_proc_time
from tidewatch.jobs import orders, sensor_io, sensor_levels, sensor_windows
from tidewatch.schemas import TABLE_SCHEMAS


@pytest.fixture
def stored(tmp_path):
    def write_parquet(filename, table_name, rows):
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[table_name]), tmp_path / filename
        )
        return str(tmp_path / filename)

    return write_parquet


def test_order_merge_handles_receipt_arriving_before_order(spark, stored, tmp_path):
    deliveries = {
        "receipt": ([(2, "create", "", 1)], [("x", "card", 9)]),
        "payment": ([(1, "pay", "x", 5), (2, "pay", "y", 6)], []),
    }
    for name in ("receipt", "payment", "receipt"):
        events_path = stored(f"{name}-events", "order_events", deliveries[name][0])
        receipts_path = stored(f"{name}-receipts", "pay_receipts", deliveries[name][1])
        status_df = orders.merge_order_delivery(
            spark, events_path, receipts_path, f"{tmp_path}/out", name
        )
    assert to_multiset(status_df) == to_multiset(
        [(1, None, 5, "settled"), (2, 1, 6, "paid")]
    )


def test_late_delivery_updates_totals_once_and_preserves_latest_level(
    spark, stored, tmp_path
):
    deliveries = {"new": (1, "a", 9, 10), "old": (2, "a", 3, 70)}
    for name in ("new", "old", "old"):
        source_path = stored(
            name, "sensor_readings", with_proc_time([deliveries[name]])
        )
        summary_df = sensor_levels.merge_reading_delivery(
            spark, source_path, f"{tmp_path}/out", name
        )
    assert to_multiset(summary_df, "n", "vc_sum", "max_vc", "last_vc") == to_multiset(
        [(2, 80, 70, 10)]
    )


def test_repair_counts_is_idempotent(spark, stored, tmp_path):
    readings = with_proc_time((seq, "a", ts, 0) for seq, ts in enumerate([1, 30, 2, 7]))
    output_dir = f"{tmp_path}/out"
    sensor_windows.store_live_counts(
        spark, stored("in", "sensor_readings", readings), output_dir
    )
    for _ in range(2):
        counts_df = sensor_windows.repair_counts(
            spark, f"{output_dir}/too_late", f"{output_dir}/counts", "backlog"
        )
        assert to_multiset(counts_df) == to_multiset(
            [("a", 0, 2, 1), ("a", 5, 1, 1), ("a", 30, 1, 0)]
        )


def test_export_delimited_is_idempotent(spark, stored, tmp_path):
    ids = ["a;b", "a\nb", "c\rd", '"\r\n\n"', "\n", "\n"]
    source_path = stored(
        "in",
        "sensor_readings",
        with_proc_time((1, sensor_id, None, 2) for sensor_id in ids),
    )
    for _ in range(2):
        lines_df = sensor_io.export_delimited(
            spark, source_path, f"{tmp_path}/out", delimiter=";"
        )
        assert to_multiset(lines_df) == to_multiset(
            ('"' + sensor_id.replace('"', '""') + '";;2',) for sensor_id in ids
        )

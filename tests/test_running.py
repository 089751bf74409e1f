from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import models
from tests.helpers import to_multiset, make_df, random_readings
from tidewatch.operators.neighbours import (
    detect_jumps,
    with_trailing_totals,
    with_bounded_window_columns,
)
from tidewatch.operators.running import (
    changelog,
    cumulative_max,
    cumulative_min,
    running,
    running_distinct_count,
    running_top_n,
    cumulative_count,
    total,
)
from tidewatch.plans import slicing

ROWS = random_readings(seed=1, count=300)


@pytest.fixture(params=[10, 10**6], ids=["many slices", "few slices"])
def readings(spark, monkeypatch, request):
    monkeypatch.setattr(slicing, "ROWS_PER_SLICE", request.param)
    return make_df(spark, ROWS[::-1])


def iter_level_prefixes(rows, keyed=True):
    """Yield each row with its exclusive and inclusive prefixes of non-null levels, per sensor if ``keyed``."""
    for group in models.group_by_sensor(rows).values() if keyed else [rows]:
        levels = []
        for row in group:
            prior_levels = levels
            levels = levels + [row[3]] * (row[3] is not None)
            yield row, prior_levels, levels


@pytest.mark.parametrize(("keys", "descending"), [(["id"], False), ([], True)])
def test_running_aggregates(readings, keys, descending):
    aggregates = {
        "sum": total("vc"),
        "n": cumulative_count(F.col("vc").isNotNull()),
        "low": cumulative_min("vc"),
        "high_before": cumulative_max("vc").before(),
    }
    expected = [
        (
            row[0],
            sum(levels) if levels else None,
            len(levels),
            min(levels, default=None),
            max(prior_levels, default=None),
        )
        for row, prior_levels, levels in iter_level_prefixes(
            ROWS[::-1] if descending else ROWS, bool(keys)
        )
    ]
    result = running(readings, keys, ["seq"], aggregates, descending=descending)
    assert to_multiset(result, "seq", *aggregates) == to_multiset(expected)


def test_chained_aggregates_can_reference_earlier_results(readings):
    result = running(
        readings,
        ["id"],
        ["seq"],
        {"n": cumulative_count()},
        then={"triangle": total("n")},
    )
    assert all(row.triangle == row.n * (row.n + 1) // 2 for row in result.collect())


def test_running_top_n(readings):
    expected = [
        (row[0], *(sorted(levels, reverse=True) + [None] * 4)[:4])
        for row, _, levels in iter_level_prefixes(ROWS)
    ]
    result = running_top_n(readings, ["id"], ["seq"], "vc", ["a", "b", "c", "d"])
    assert to_multiset(result, "seq", "a", "b", "c", "d") == to_multiset(expected)


def test_running_distinct_count(readings):
    expected = [
        (row[0], len(set(levels)))
        for row, _, levels in iter_level_prefixes(ROWS, keyed=False)
    ]
    assert to_multiset(
        running_distinct_count(readings, "seq", "vc", "n"), "seq", "n"
    ) == to_multiset(expected)


def test_lag_and_lead_cross_slice_boundaries(readings):
    def build_window_columns(window):
        return {
            "back": F.lag("seq", 3).over(window),
            "ahead": F.lead("seq", 2).over(window),
        }

    expected = []
    for sensor_rows in models.group_by_sensor(models.sort_by_event_time(ROWS)).values():
        seqs = [row[0] for row in sensor_rows]
        expected += zip(seqs, [None] * 3 + seqs, seqs[2:] + [None] * 2)
    result = with_bounded_window_columns(
        readings, ["id"], ["ts", "seq"], build_window_columns, before=3, after=2
    )
    assert to_multiset(result, "seq", "back", "ahead") == to_multiset(expected)


def test_changelog_skips_unchanged_sums_and_retracts_null(spark):
    df = make_df(
        spark, [(1, "a", 0, None), (2, "a", 0, 10), (3, "a", 0, 0), (4, "a", 0, 5)]
    )
    aggregates = {
        "sum": total("vc"),
        "old": total("vc").before(),
        "n": cumulative_count(),
    }
    changes_df = changelog(
        running(df, ["id"], ["seq"], aggregates), "sum", "old", F.col("n") == 1
    )
    assert to_multiset(changes_df, "seq", "is_add", "sum") == to_multiset(
        [
            (1, True, None),
            (2, False, None),
            (2, True, 10),
            (4, False, 10),
            (4, True, 15),
        ]
    )


def test_detect_jumps_uses_exclusive_threshold_without_overflow(spark):
    levels = [10, 20, 31, 2**31 - 1, -(2**31)]
    df = make_df(spark, [(seq, "a", 0, level) for seq, level in enumerate(levels)])
    assert to_multiset(
        detect_jumps(df, ["id"], ["seq"], "vc", 10), "seq"
    ) == to_multiset([(2,), (3,), (4,)])


def test_empty_input_returns_empty_output(spark):
    empty_df = make_df(spark, [])
    assert running(
        empty_df, [], ["seq"], {"n": cumulative_count()}, then={"m": total("n")}
    ).isEmpty()
    assert running_top_n(empty_df, ["id"], ["seq"], "vc", ["top"]).isEmpty()
    assert with_trailing_totals(empty_df, ["id"], ["seq"], "vc", 2).isEmpty()

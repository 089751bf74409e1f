from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.awkward_rows import at
from tests.helpers import to_multiset, make_df, random_readings
from tidewatch.operators.components import link_groups
from tidewatch.operators.funnels import compute_funnel
from tidewatch.operators.joins import asof_join, interval_join, asof_join_controls

LEFT = random_readings(seed=5, count=120)
RIGHT = random_readings(seed=6, count=60)
RIGHT_SCHEMA_TEMPLATE = "other bigint, id string, {} bigint, level int"


def test_asof_join_selects_latest_record_and_breaks_ties_by_value(spark):
    def get_latest_value(sensor, ts):
        candidates = [
            (row[2], row[0]) for row in RIGHT if row[1] == sensor and row[2] <= ts
        ]
        return max(candidates)[1] if candidates else None

    right_df = make_df(spark, RIGHT, RIGHT_SCHEMA_TEMPLATE.format("ts"))
    joined_df = asof_join(
        make_df(spark, LEFT + LEFT[:5]), right_df, ["id"], "ts", ["other"]
    )
    expected = [(row[0], get_latest_value(*row[1:3])) for row in LEFT + LEFT[:5]]
    assert to_multiset(joined_df, "seq", "other") == to_multiset(expected)


@pytest.mark.parametrize(("lower", "upper"), [(-3, 3), (1, 7), (0, 0)])
def test_interval_join_finds_each_pair_once(spark, lower, upper):
    right_df = make_df(spark, RIGHT, RIGHT_SCHEMA_TEMPLATE.format("at"))
    pairs_df = interval_join(
        make_df(spark, LEFT), right_df, ["id"], "ts", "at", lower, upper
    )
    assert to_multiset(pairs_df, "seq", "other") == to_multiset(
        (a[0], b[0])
        for a in LEFT
        for b in RIGHT
        if a[1] is not None and a[1] == b[1] and lower <= b[2] - a[2] <= upper
    )


@pytest.mark.parametrize("broadcast_limit", [100, 1], ids=["broadcast", "shuffled"])
def test_control_applies_at_and_after_its_timestamp(spark, broadcast_limit):
    events_df = make_df(
        spark, enumerate(map(at, (0.999999, 1, 2, 3, 9))), "row int, clock timestamp"
    )
    controls_df = make_df(
        spark, [(at(1), 7), (at(3), 5), (at(3), 6)], "clock timestamp, control int"
    )
    joined_df = asof_join_controls(
        events_df, controls_df, "clock", ["control"], broadcast_limit=broadcast_limit
    )
    assert to_multiset(joined_df, "row", "control") == to_multiset(
        enumerate([None, 7, 7, 6, 6])
    )


def test_funnel_steps_must_occur_in_order(spark):
    histories = {"all": "abcd", "swapped": "acbd", "retried": "dcbabcd", "never": "bcd"}
    events = [
        (user, step, ts)
        for user, path in histories.items()
        for ts, step in enumerate(path)
    ]
    steps = {step: F.col("step") == step for step in "abcd"}
    events_df = make_df(spark, events, "user string, step string, ts int")
    steps_completed = {
        row.user: sum(row[1:])
        for row in compute_funnel(events_df, ["user"], "ts", steps).collect()
    }
    assert steps_completed == {"all": 4, "swapped": 2, "retried": 4}


def test_chain_and_star_graphs_each_form_one_connected_component(spark):
    members = random.Random(7).sample(range(40), 40)
    chain_edges = [
        (member, index + offset)
        for index, member in enumerate(members)
        for offset in (0, 1)
    ]
    star_edges = [(member, 500) for member in range(100, 130)]
    edges_df = make_df(
        spark,
        [*chain_edges, *star_edges, *star_edges, (200, 600)],
        "member bigint, shared int",
    )
    components = to_multiset(
        link_groups(edges_df, "member", "shared"), "group_id", "n_members", "n_shared"
    )
    assert components == {(0, 40, 41): 40, (100, 30, 1): 30, (200, 1, 1): 1}

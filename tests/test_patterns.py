from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import models
from tests.helpers import (
    StreamJobHarness,
    to_multiset,
    make_df,
    split_rows,
    random_readings,
    with_proc_time,
)
from tidewatch.jobs.sensor_windows import watch_pattern
from tidewatch.operators.joins import join_on_keys
from tidewatch.patterns import Pattern, find_matches
from tidewatch.patterns.runs import find_run_spans, count_runs_by_start

ORDER = ["ts", "seq"]
ROWS = random_readings(seed=4, count=120)
LEVEL_RANGES = {"a": (0, 25), "b": (20, 45), "c": (40, 55), "stop": (25, 35)}
STAGE_PREDICATES = {
    name: lambda row, low=low, high=high: row[3] is not None and low <= row[3] <= high
    for name, (low, high) in LEVEL_RANGES.items()
}


def stage(name):
    return name, F.col("vc").between(*LEVEL_RANGES[name])


def begin(name):
    return Pattern.begin(*stage(name))


PATTERNS = {
    "adjacent": lambda: begin("a")
    .times(1, 3)
    .consecutive()
    .next(*stage("b"))
    .within(4),
    "optional ends": lambda: begin("a")
    .optional()
    .next(*stage("b"))
    .next(*stage("c"))
    .optional(),
    "one stage": lambda: begin("a").times(2, 3),
    "first fitting": lambda: begin("a")
    .followed_by(*stage("c"))
    .followed_by(*stage("b")),
    "any later": lambda: begin("a")
    .followed_by_any(*stage("b"))
    .next(*stage("c"))
    .within(6),
    "optional middle": lambda: begin("a")
    .next(*stage("b"))
    .optional()
    .followed_by(*stage("c")),
    "greedy": lambda: begin("a").times(1, 3).greedy().followed_by(*stage("b")),
    "open loop": lambda: begin("a").times_or_more(1).consecutive().next(*stage("c")),
    "open until": lambda: begin("a").times_or_more(2).until(stage("stop")[1]),
    "open middle": lambda: (
        begin("c")
        .next(*stage("a"))
        .times_or_more(2)
        .greedy()
        .followed_by(*stage("b"))
        .within(12)
    ),
    "two open loops": lambda: (
        begin("a")
        .times_or_more(1)
        .until(stage("stop")[1])
        .next(*stage("c"))
        .times_or_more(1)
        .consecutive()
        .optional()
    ),
    "open loop in a group": lambda: (
        Pattern.begin(begin("a").times_or_more(1).consecutive()).times(2)
    ),
    "until": lambda: begin("a").times(2, 3).until(stage("stop")[1]),
    "relaxed group": lambda: begin("c")
    .followed_by(begin("a").next(*stage("b")))
    .times(1, 2),
    "ambiguous group": lambda: Pattern.begin(begin("c").times(1, 2)).times(2),
    "open group": lambda: Pattern.begin(begin("a").next(*stage("b")))
    .times_or_more(1)
    .within(9),
}


def collect_matches(matches_df):
    return to_multiset(
        tuple((event.stage, event.seq) for event in row.events)
        for row in matches_df.collect()
    )


def expected(rows, pattern, keys):
    sequences = models.group_by_sensor(rows).values() if keys else [rows]
    return to_multiset(
        match
        for sequence in sequences
        for match in models.matches(sequence, pattern, STAGE_PREDICATES)
    )


@pytest.mark.parametrize("keys", [[], ["id"]], ids=["unkeyed", "keyed"])
@pytest.mark.parametrize("name", PATTERNS)
def test_matches_equal_brute_force(spark, name, keys):
    pattern = PATTERNS[name]()
    expected_matches = expected(ROWS, pattern, keys)
    assert expected_matches
    assert (
        collect_matches(find_matches(make_df(spark, ROWS), pattern, keys, ORDER))
        == expected_matches
    )


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("adjacent", ["id"]),
        ("optional ends", []),
        ("one stage", ["id"]),
        ("greedy", ["id"]),
        ("open loop", []),
    ],
)
def test_streaming_matches_equal_brute_force(spark, tmp_path, name, keys):
    pattern = PATTERNS[name]()
    harness = StreamJobHarness(
        spark, tmp_path, watch_pattern, pattern=pattern, keys=keys, delay=2
    )
    job = harness.run(split_rows(with_proc_time(ROWS), 41, 43))
    assert collect_matches(job.read("matches")) == expected(
        models.without_late(ROWS, 2), pattern, keys
    )


def test_stream_retains_state_only_for_partial_matches(spark, tmp_path):
    pattern = begin("a").times(2).next(*stage("c"))
    harness = StreamJobHarness(spark, tmp_path, watch_pattern, pattern=pattern, delay=0)
    levels = [0, 50, 30] * 100 + [0] + [30] * 100
    harness.deliver(
        with_proc_time((seq, "s", seq, level) for seq, level in enumerate(levels))
    )
    assert harness.carried("unfinished") == 2


def test_unbounded_loop_job_count_does_not_scale_with_run_length(spark):
    def count_spark_jobs(length):
        spark.sparkContext.setJobGroup(f"run of {length}", "")
        df = make_df(spark, [(seq, "s", seq, 0) for seq in range(length)])
        matches_df = find_matches(df, begin("a").times_or_more(2), [], ORDER)
        assert len(matches_df.collect()) == length * (length - 1) // 2
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"run of {length}")
        )

    assert count_spark_jobs(60) <= count_spark_jobs(8) + 2


def test_long_runs_are_not_materialized_as_arrays_in_join_inputs(spark, monkeypatch):
    join_inputs = []

    def spy_join(left, right, keys):
        join_inputs.extend((left, right))
        return join_on_keys(left, right, keys)

    monkeypatch.setattr("tidewatch.patterns.linked.join_on_keys", spy_join)
    rows = [(seq, "s", seq, level) for seq, level in enumerate([50, *[0] * 200, 30])]
    pattern = begin("c").next(*stage("a")).times_or_more(2).next(*stage("b"))
    expected_match = [("c", 0), *(("a", seq) for seq in range(1, 201)), ("b", 201)]
    assert collect_matches(
        find_matches(make_df(spark, rows), pattern, ["id"], ORDER)
    ) == to_multiset([expected_match])
    max_array_size = max(
        df.agg(F.max(F.size(name))).first()[0]
        for df in join_inputs
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    )
    assert max_array_size <= len(pattern.stages)


def test_loop_without_matching_events_returns_no_matches(spark):
    pattern = Pattern.begin("a", F.col("vc") > 100).times_or_more(2)
    assert find_matches(make_df(spark, ROWS), pattern, [], ORDER).isEmpty()


def test_run_spans_agree_with_unbounded_loop_matches(spark, monkeypatch):
    monkeypatch.setattr("tidewatch.patterns.runs.STARTS_PER_BLOCK", 2)
    loop = begin("a").times_or_more(3).until(stage("stop")[1])
    expected_spans = [
        (match[0][1], match[-1][1], len(match))
        for match in expected(ROWS, loop, ["id"])
    ]
    spans_df = find_run_spans(
        make_df(spark, ROWS), ["id"], ORDER, stage("a")[1], stage("stop")[1], least=3
    )
    assert to_multiset(spans_df, "first.seq", "last.seq", "n") == to_multiset(
        expected_spans
    )


def test_run_counts_by_start_agree_with_unbounded_loop_matches(spark):
    loop = begin("a").times_or_more(3)
    all_matches, matches_in_window = (
        list(expected(ROWS, pattern, ["id"])) for pattern in (loop, loop.within(8))
    )
    expected_counts = []
    for start in {match[0] for match in all_matches}:
        end_seqs = [
            match[-1][1]
            for match in sorted(matches_in_window, key=len)
            if match[0] == start
        ]
        n_matches = sum(match[0] == start for match in all_matches)
        expected_counts.append(
            (start[1], n_matches, len(end_seqs), end_seqs[-1] if end_seqs else None)
        )
    counts_df = count_runs_by_start(
        make_df(spark, ROWS).filter(stage("a")[1]), ["id"], ORDER, 3, 8
    )
    assert to_multiset(
        counts_df, "seq", "n_matches", "n_within", "last_within.seq"
    ) == to_multiset(expected_counts)


@pytest.mark.parametrize(
    ("build", "complaint"),
    [
        (lambda: begin("a").next(*stage("a")), "names must differ"),
        (lambda: begin("a").times(3, 2), "least <= most"),
        (lambda: Pattern.begin(begin("a")).greedy(), "single stage"),
        (lambda: Pattern.begin(begin("a").optional()), "not optional"),
        (lambda: begin("a").followed_by_any(*stage("b")), "within"),
        (lambda: Pattern.begin("events"), "must differ from the keys"),
    ],
)
def test_invalid_patterns_are_rejected(spark, build, complaint):
    with pytest.raises(ValueError, match=complaint):
        find_matches(make_df(spark, []), build(), [], ORDER)

"""Row-at-a-time reference implementations of the operators, favoring clarity over speed."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

from tidewatch.patterns.pattern import Contiguity


def group_by_sensor(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    return groups


def sort_by_event_time(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[2], row[0]))


def with_watermarks(rows: list[tuple], delay: int) -> Iterator[tuple[tuple, float]]:
    max_event_time = -math.inf
    for row in sorted(rows, key=lambda row: row[0]):
        yield row, max_event_time - delay
        max_event_time = max(max_event_time, row[2])


def without_late(rows: list[tuple], delay: int) -> list[tuple]:
    return [
        row for row, watermark in with_watermarks(rows, delay) if row[2] >= watermark
    ]


def window_counts(rows: list[tuple], size: int, slide: int, delay: int) -> list[tuple]:
    counts = Counter(
        (row[1], start, start + size)
        for row, watermark in with_watermarks(rows, delay)
        for start in range(row[2] - size + 1, row[2] + 1)
        if start % slide == 0 and watermark < start + size
    )
    return [(*window, n) for window, n in counts.items()]


def sessions(rows: list[tuple], gap: int, delay: int) -> list[tuple]:
    state = defaultdict(list)
    for (_, sensor, ts, *_), watermark in with_watermarks(rows, delay):
        overlapping = [
            s for s in state[sensor] if s[1] > watermark and s[0] - gap <= ts <= s[1]
        ]
        if overlapping or ts + gap > watermark:
            starts, ends, counts = zip((ts, ts + gap, 1), *overlapping)
            state[sensor] = [s for s in state[sensor] if s not in overlapping]
            state[sensor].append((min(starts), max(ends), sum(counts)))
    return [
        (sensor, *session)
        for sensor, sensor_sessions in state.items()
        for session in sensor_sessions
    ]


def classify_resends(rows: list[tuple], dedup_window: int) -> list[tuple]:
    """Append each row's deduplication status and, for duplicates, the first occurrence's seq."""
    classified_rows = []
    for seq, sensor, ts, level in rows:
        prior_times = (row[2] for row in rows if row[0] < seq and row[2] is not None)
        first_seq = min(row[0] for row in rows if row[1:] == (sensor, ts, level))
        if (
            sensor is None
            or ts is None
            or ts < max(prior_times, default=ts) - dedup_window
        ):
            classification = ("unchecked", None)
        else:
            classification = (
                ("repeat", first_seq) if first_seq < seq else ("first", None)
            )
        classified_rows.append((seq, sensor, ts, level, *classification))
    return classified_rows


def rising_alarms(rows: list[tuple], duration_seconds: int) -> list[tuple]:
    """Return rising-level alarms as (id, seq that set the timer, due), with ``ts`` as the clock."""
    alarms = []
    for sensor, sensor_rows in group_by_sensor(sort_by_event_time(rows)).items():
        pending, previous_level = None, -math.inf
        for seq, _, ts, level in sensor_rows:
            if pending and pending[2] <= ts:
                alarms.append(pending)
                pending = None
            pending = (
                (pending or (sensor, seq, ts + duration_seconds))
                if level > previous_level
                else None
            )
            previous_level = level
        alarms += [pending] if pending else []
    return alarms


def matches(rows: list[tuple], pattern, predicates: dict) -> set[tuple]:
    """Find all matches in one sequence by backtracking, each as a tuple of (stage, seq) pairs.

    ``predicates`` maps each stage name, and ``"stop"``, to a predicate on a row.
    """
    rows = sort_by_event_time(rows)

    def matches_stop(step, index):
        return step.stop is not None and predicates["stop"](rows[index])

    def matches_stage(step, index):
        return predicates[step.name](rows[index]) and not matches_stop(step, index)

    def consume_event(step, contiguity, path, greedy_step, is_repeat):
        """``greedy_step`` is a greedy stage that was exited before its maximum repetition count."""
        start = path[-1][1] + 1 if path else 0
        candidates = [
            index for index in range(start, len(rows)) if matches_stage(step, index)
        ]
        if path and contiguity is not Contiguity.ANY_LATER:
            candidates = [
                i
                for i in candidates[:1]
                if contiguity is Contiguity.FIRST_FITTING or i == start
            ]
        for index in candidates:
            scanned = range(start, index + 1)
            if greedy_step and any(matches_stage(greedy_step, i) for i in scanned):
                continue
            if not (is_repeat and any(matches_stop(step, i) for i in scanned)):
                yield (*path, (step.name, index)), None

    def expand_repetitions(step, contiguity, path, greedy_step, count=1):
        if step.group:
            extensions = expand_steps(step.group.steps, path, greedy_step, contiguity)
        else:
            extensions = consume_event(step, contiguity, path, greedy_step, count > 1)
        for next_path, next_greedy in extensions:
            if count >= step.least:
                yield next_path, (
                    step if step.greedy and count != step.most else next_greedy
                )
            if count != step.most:
                yield from expand_repetitions(
                    step, step.repeat_link, next_path, next_greedy, count + 1
                )

    def expand_steps(steps, path, greedy_step, contiguity=None):
        if not steps:
            yield path, greedy_step
            return
        if steps[0].optional:
            yield from expand_steps(steps[1:], path, greedy_step, contiguity)
        for next_path, next_greedy in expand_repetitions(
            steps[0], contiguity or steps[0].link, path, greedy_step
        ):
            yield from expand_steps(steps[1:], next_path, next_greedy)

    return {
        tuple((stage, rows[index][0]) for stage, index in path)
        for path, _ in expand_steps(pattern.steps, (), None)
        if path
        and rows[path[-1][1]][2] - rows[path[0][1]][2] < (pattern.limit or math.inf)
    }

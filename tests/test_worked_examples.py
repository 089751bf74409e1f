"""Check sensor queries against hand-computed results on small inputs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import make_arrow_table, to_multiset, with_proc_time
from tidewatch.queries import sensor_io, sensor_levels, sensor_patterns, sensor_sql
from tidewatch.schemas import TABLE_SCHEMAS

A, B = "sensor_1", "sensor_2"
ORDERED_READINGS = [(A, 1, 10), (A, 2, 20), (B, 3, 30), (B, 5, 50), (A, 6, 60)]
OUT_OF_ORDER_READINGS = [
    (A, 1, 10),
    (A, 200, 20),
    (A, 300, 30),
    (B, 4, 30),
    (A, 6, 30),
    (A, 9, 60),
    (A, 5, 10),
]
MILLISECOND_READINGS = [
    (A, 1000, 10),
    (A, 2000, 20),
    (B, 3000, 30),
    (A, 4000, 40),
    (A, 5000, 50),
    (B, 6000, 60),
]
TIED_READINGS = [(A, 2, 20), (A, 4, 50), (A, 6, 50)]

EXAMPLES = {
    sensor_patterns.pattern_times: (ORDERED_READINGS, [(1, 2, 1, 2), (2, 6, 2, 6)]),
    sensor_patterns.pattern_consecutive: (ORDERED_READINGS, [(1, 2, 1, 2)]),
    sensor_patterns.pattern_followed_by: (
        ORDERED_READINGS,
        [(1, 3, 1, 3), (2, 3, 2, 3)],
    ),
    sensor_patterns.pattern_until: (ORDERED_READINGS, [(1, 2, 2)]),
    sensor_patterns.pattern_optional: (
        ORDERED_READINGS,
        [(3, 2, 1, 2), (3, 0, None, None), (5, 0, None, None)],
    ),
    sensor_patterns.pattern_times_range: (
        OUT_OF_ORDER_READINGS,
        [(1, 5, None, 6), (9, 200, None, 300), (6, 9, 200, 300)],
    ),
    sensor_patterns.pattern_greedy: (OUT_OF_ORDER_READINGS, [(6, 9, 200, 300)]),
    sensor_patterns.pattern_group: (
        OUT_OF_ORDER_READINGS,
        [(1, 4, 5, 6), (5, 6, 9, 200), (6, 9, 200, 300)],
    ),
    sensor_levels.rolling_level_max: (
        TIED_READINGS,
        [(2, A, 20, 2, 2, 2), (4, A, 50, 2, 4, 4), (6, A, 50, 2, 4, 6)],
    ),
    sensor_sql.sql_hop_sum: (
        MILLISECOND_READINGS,
        [
            (A, 0, 3, 30),
            (A, 2, 5, 60),
            (A, 4, 7, 90),
            (B, 2, 5, 30),
            (B, 4, 7, 60),
            (B, 6, 9, 60),
        ],
    ),
    sensor_sql.sql_session_sum: (
        MILLISECOND_READINGS,
        [(A, 1, 7, 120), (B, 3, 5, 30), (B, 6, 8, 60)],
    ),
    sensor_io.pipe_file_export: (
        MILLISECOND_READINGS[1:3],
        [("sensor_1|2000|20",), ("sensor_2|3000|30",)],
    ),
}


@pytest.fixture(autouse=True)
def plan_as_if_large():
    """Override the shared fixture so these small tables are not split, as in production."""


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, tmp_path, query):
    """Sequence numbers equal timestamps here, so results can identify a reading by either."""
    readings, expected = EXAMPLES[query]
    tables = {
        "sensor_readings": with_proc_time(
            (ts, sensor_id, ts, vc) for sensor_id, ts, vc in readings
        ),
        "sensor_lines": [
            (ts, f"{sensor_id},{ts},{vc}") for sensor_id, ts, vc in readings
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), tmp_path / f"{name}.parquet"
        )

    result_df = query(spark, str(tmp_path))
    epoch_cols = {
        name: F.unix_seconds(name)
        for name, dtype in result_df.dtypes
        if dtype == "timestamp"
    }
    assert to_multiset(result_df.withColumns(epoch_cols)) == to_multiset(expected)

"""User-defined functions for sensor readings, one of each type. They also serve as templates."""

from __future__ import annotations

import sys
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tidewatch.functions.user import Aggregate

# Pickle these functions by value so that the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP_TWO_COLUMNS = ("first", "second")


def id_length(ids: pa.Array) -> pa.Array:
    """Return the length of each ID in Unicode code points."""
    return pc.utf8_length(ids)


def id_words(sensor_id: str | None) -> Iterable[tuple[int, str]]:
    """Split an ID on underscores into ``(position, token)`` pairs, dropping trailing empty tokens."""
    if sensor_id is None:
        return []
    trimmed = sensor_id.rstrip("_")
    return enumerate(trimmed.split("_")) if trimmed or not sensor_id else []


MEAN_LEVEL = Aggregate(
    summarize=lambda levels: (pc.sum(levels, min_count=0).as_py(), len(levels)),
    merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
    finish=lambda state: state[0] / state[1] if state[1] else None,
    returns="double",
)

TOP_TWO_LEVELS = Aggregate(
    summarize=lambda levels: levels.sort("descending")[
        : len(TOP_TWO_COLUMNS)
    ].to_pylist(),
    merge=lambda left, right: sorted(left + right, reverse=True)[
        : len(TOP_TWO_COLUMNS)
    ],
    finish=lambda state: [
        {"place": rank, "vc": level} for rank, level in zip(TOP_TWO_COLUMNS, state)
    ],
    returns="array<struct<place: string, vc: int>>",
)

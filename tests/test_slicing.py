from __future__ import annotations

from bisect import bisect_left

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import to_multiset, make_df
from tidewatch.plans import slicing
from tidewatch.plans.slicing import OWN_COL, SliceBoundaries, assign_range_index


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half the rows share the same key and timestamp."""
    return spark.range(40_000).selectExpr(
        "id * id AS seq",
        "IF(id % 2 = 0, 'hot', string(id % 997)) AS key",
        "id % 2 * id AS ts",
    )


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 100])
def test_assign_range_index_matches_bisect_left(spark, count):
    bounds = [(3 * (index // 2), index % 2) for index in range(count)]
    points_df = spark.range(-2, 160).withColumn("point", F.array("id", F.col("id") % 2))
    for row in assign_range_index(points_df, "point", bounds, "place").collect():
        assert row.place == bisect_left(bounds, tuple(row.point))


@pytest.mark.parametrize("keys", [["key"], []])
def test_hot_key_is_partitioned_evenly(skewed, keys):
    slices = SliceBoundaries.plan(skewed, keys, ["ts", "seq"])
    partition_sizes = to_multiset(
        slices.spread(skewed).select(F.spark_partition_id())
    ).values()
    assert len(partition_sizes) == slices.count > 1
    assert max(partition_sizes) < 1.25 * slices.size / slices.count


def test_slice_count_scales_with_row_count(skewed, monkeypatch):
    monkeypatch.setattr(slicing, "ROWS_PER_SLICE", 2_000)
    assert SliceBoundaries.plan(skewed, ["key"], ["seq"]).count >= 20


def test_at_most_one_key_spans_each_slice_boundary(skewed):
    slices = SliceBoundaries.plan(skewed, ["key"], ["seq"])
    assert skewed.filter(slices.straddles()).select("key").distinct().count() <= len(
        slices.cuts
    )


def test_overlap_replicates_few_rows_and_assigns_one_owner_per_row(skewed):
    slices = SliceBoundaries.plan(skewed, ["key"], ["seq"], reach=2)
    ownership_counts = to_multiset(slices.overlap(skewed, before=2, after=1), OWN_COL)
    assert ownership_counts[(True,)] == slices.size
    assert 0 < ownership_counts[(False,)] < 0.05 * slices.size


def test_plan_rejects_invalid_order_columns(spark):
    df = make_df(spark, [(1, "a", None, 1)])
    with pytest.raises(TypeError, match="no integer or timestamp"):
        SliceBoundaries.plan(df, [], ["id"])
    with pytest.raises(PySparkException, match="holds a null"):
        SliceBoundaries.plan(df, [], ["ts"])

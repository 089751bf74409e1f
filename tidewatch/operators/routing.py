"""Fan-in and fan-out operators: union, hash sharding and round-robin assignment."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.running import running, cumulative_count


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def shard_by(keys: Sequence[str], num_shards: int) -> Column:
    """Return a deterministic shard number computed by hashing ``keys``.

    Sharding by a business key colocates its rows. A unique key distributes rows evenly and, unlike
    a random number, produces the same assignment when a task is retried.
    """
    return F.pmod(F.xxhash64(*keys), F.lit(num_shards)).cast("int")


def assign_round_robin(
    df: DataFrame,
    order: Sequence[str],
    num_outputs: int,
    output_col: str,
    *,
    dealt: int = 0,
) -> DataFrame:
    """Add ``output_col``, which cycles from 0 to ``num_outputs - 1`` in ``order``.

    ``dealt`` is the number of rows already assigned, which offsets the start of the cycle.
    """
    numbered = running(df, [], order, {output_col: cumulative_count()})
    return numbered.withColumn(
        output_col, ((F.col(output_col) + dealt - 1) % num_outputs).cast("int")
    )

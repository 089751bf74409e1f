"""Register and apply user-defined scalar, table and aggregate functions (UDFs, UDTFs and UDAFs)."""

from __future__ import annotations

import pickle
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import Any
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.joins import join_on_keys
from tidewatch.plans.scratch import materialize

STATE_COL = "state"
BATCHES_PER_SUMMARY = 100
AGGREGATE_CALL = re.compile(
    r"\{\s*(\w+)\(([^{}]+?)\)\s+FROM\s+([\w.]+)(?:\s+GROUP\s+BY\s+([^{}]+))?\s*\}",
    re.IGNORECASE,
)

_aggregate_registry: WeakKeyDictionary[SparkSession, dict[str, Aggregate]] = (
    WeakKeyDictionary()
)


def register_scalar(
    spark: SparkSession, name: str, function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """Register and return a scalar UDF from a function annotated to take and return ``pa.Array``."""
    return spark.udf.register(name, F.arrow_udf(function, returns))


def register_table_function(
    spark: SparkSession,
    name: str,
    function: Callable[..., Iterable[tuple]],
    columns: str,
) -> Callable[..., DataFrame]:
    """Register a UDTF that yields rows with the schema ``columns``.

    A plain ``JOIN LATERAL`` calls it for every row, and ``join_lateral`` once per distinct input.
    """

    class TableFunction:
        def eval(self, *args: Any) -> Iterable[tuple]:
            yield from function(*args)

    return spark.udtf.register(name, F.udtf(TableFunction, returnType=columns))


def join_lateral(rows: DataFrame, name: str, *input_cols: str) -> DataFrame:
    """Join each row with the output of the UDTF ``name`` applied to its ``input_cols``.

    The UDTF output is materialized so that Spark knows its size. Spark broadcasts it if it is
    small, and otherwise splits skewed join partitions.
    """
    udtf_call = f"{name}({', '.join(f'`{column}`' for column in input_cols)})"
    inputs_df = materialize(rows.select(*input_cols).distinct())
    udtf_df = rows.sparkSession.sql(
        f"SELECT * FROM {{inputs}} JOIN LATERAL {udtf_call}", inputs=inputs_df
    )
    return join_on_keys(rows, materialize(udtf_df), input_cols)


@dataclass(frozen=True)
class Aggregate:
    """A three-phase aggregate that shuffles small partial states instead of whole groups.

    ``summarize`` reduces a possibly empty Arrow array of non-null values to a partial state.
    ``merge`` combines two states and must be order-independent. ``finish`` produces a value of type
    ``returns``; use an array of structs to emit multiple rows per group.
    """

    summarize: Callable[[pa.Array], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    returns: str

    def summarizer(self) -> Callable[[Sequence[pa.RecordBatch]], pa.Table]:
        """Return a function that reduces record batches to one partial ``state`` per key.

        The last column holds the values, and the preceding columns are the grouping keys.
        """
        summarize = self.summarize

        def aggregate_batches(batches: Sequence[pa.RecordBatch]) -> pa.Table:
            table = pa.Table.from_batches(batches)
            keys = table.select(table.column_names[:-1])
            flat_keys = keys.flatten()
            indexed_keys = flat_keys.append_column(
                "_row", pa.array(np.arange(len(table)))
            )
            groups = (
                indexed_keys.append_column("_value", table.columns[-1])
                .group_by(flat_keys.column_names, use_threads=False)
                .aggregate([("_row", "min"), ("_value", "list")])
            )
            states = (
                summarize(group.values.drop_null()) for group in groups["_value_list"]
            )
            pickled_states = pa.array(map(pickle.dumps, states), pa.binary())
            return keys.take(groups["_row_min"]).append_column(
                STATE_COL, pickled_states
            )

        return aggregate_batches

    def merged(self) -> Callable[..., Column]:
        """Return a grouped aggregate UDF that merges partial states into one state."""
        return self._merging(pickle.dumps, "binary")

    def final(self) -> Callable[..., Column]:
        """Return a grouped aggregate UDF that merges partial states and computes the result."""
        return self._merging(self.finish, self.returns)

    def _merging(
        self, then: Callable[[Any], Any], returns: str
    ) -> Callable[..., Column]:
        merge = self.merge
        return _make_grouped_udf(
            lambda states: then(reduce(merge, map(pickle.loads, states.to_pylist()))),
            returns,
        )


def register_aggregate(spark: SparkSession, name: str, aggregate: Aggregate) -> None:
    """Register an aggregate as ``name`` for use in queries run through ``sql``."""
    _aggregate_registry.setdefault(spark, {})[name] = aggregate


def sql(spark: SparkSession, text: str) -> DataFrame:
    """Run Spark SQL, expanding calls in braces that apply a registered aggregate to any grouping::

        SELECT * FROM {mean_level(vc) FROM sensor GROUP BY id, window(t, '1 hour')}

    Each call expands to a view with the grouping columns and a column named after the aggregate.
    It is not a regular SQL function because Spark has no map-side partial aggregation for Python
    UDAFs and would shuffle each whole group to a single task.
    """

    def create_aggregate_view(match: re.Match) -> str:
        name, value, source, group_by = match.groups()
        aggregate = _aggregate_registry.get(spark, {}).get(name)
        if aggregate is None:
            raise ValueError(f"no aggregate is registered as {name!r}")
        rows = spark.sql(
            f"SELECT {group_by or '0 AS _all'}, {value} AS _value FROM {source}"
        )
        result_df = aggregate_by(rows, rows.columns[:-1], "_value", aggregate, name)
        view_name = f"_{name}_{uuid.uuid4().hex}"
        result_df.drop("_all").createTempView(view_name)
        cleanup_stack.callback(spark.catalog.dropTempView, view_name)
        return view_name

    with ExitStack() as cleanup_stack:
        return spark.sql(AGGREGATE_CALL.sub(create_aggregate_view, text))


def compute_partial_states(
    rows: DataFrame, keys: Sequence[str], value: str, aggregate: Aggregate
) -> DataFrame:
    """Compute a map-side partial ``state`` per key and input chunk. ``keys`` must not be empty."""
    aggregate_batches = aggregate.summarizer()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_SUMMARY)):
            yield from aggregate_batches(chunk).to_batches()

    template_df = rows.select(*keys, F.lit(None).cast("binary").alias(STATE_COL))
    return rows.select(*keys, value).mapInArrow(aggregate_partition, template_df.schema)


def finalise_states(
    states_df: DataFrame, keys: Sequence[str], aggregate: Aggregate, name: str
) -> DataFrame:
    return states_df.groupBy(*keys).agg(aggregate.final()(STATE_COL).alias(name))


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], value: str, aggregate: Aggregate, name: str
) -> DataFrame:
    """Aggregate ``value`` to one row per key, with the result in the column ``name``."""
    return finalise_states(
        compute_partial_states(rows, keys, value, aggregate), keys, aggregate, name
    )


def flat_aggregate(
    rows: DataFrame, keys: Sequence[str], value: str, aggregate: Aggregate
) -> DataFrame:
    """Aggregate ``value`` by key and explode the resulting array into one row per struct."""
    return aggregate_by(rows, keys, value, aggregate, "_rows").select(
        *keys, F.inline("_rows")
    )


def _make_grouped_udf(
    function: Callable[[pa.Array], Any], returns: str
) -> Callable[..., Column]:
    def aggregate_group(values: pa.Array) -> object:
        return function(values)

    return F.arrow_udf(aggregate_group, returns)

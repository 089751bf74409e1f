"""Tests for column functions, UDFs and sketches. All malformed records are synthetic."""

from __future__ import annotations

import operator
import uuid

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, make_df
from tidewatch.functions import sensors, user
from tidewatch.functions.records import (
    decode_csv,
    decode_json,
    decode_plain,
    encode_csv,
    encode_json,
)
from tidewatch.functions.text import split_tokens
from tidewatch.functions.times import event_time, floor_div
from tidewatch.operators.sketches import (
    build_hll_sketches,
    estimate_distinct,
    find_frequent_items,
)
from tidewatch.schemas import READING_SCHEMA

RECORDS = [
    (name, ts, vc)
    for name in ("plain", ' a,"b"|c;\t', "two\r\nlines", '"', "$1\\", "水🌊", None)
    for ts, vc in ((-(2**63), 2**31 - 1), (None, None))
]


def test_only_trailing_empty_tokens_are_dropped(spark):
    expected = {
        "": [""],
        "..": [],
        ".a..b..": ["", "a", "", "b"],
        "a b": ["a b"],
        None: None,
    }
    texts_df = make_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(texts_df.select("text", split_tokens(F.col("text"), ".")).collect())
        == expected
    )


@pytest.mark.parametrize("separator", [",", "|", "\t", "^"])
def test_csv_round_trip(spark, separator):
    line_col = encode_csv(READING_SCHEMA.names, separator).alias("line")
    lines_df = make_df(spark, RECORDS, READING_SCHEMA.toDDL()).select(line_col)
    assert to_multiset(
        decode_csv(lines_df, "line", READING_SCHEMA, separator), *READING_SCHEMA.names
    ) == to_multiset(RECORDS)


def test_json_round_trip(spark):
    json_col = encode_json(READING_SCHEMA.names).alias("text")
    payloads_df = make_df(spark, RECORDS, READING_SCHEMA.toDDL()).select(json_col)
    assert to_multiset(
        decode_json(payloads_df, "text", READING_SCHEMA), *READING_SCHEMA.names
    ) == to_multiset(RECORDS)


@pytest.mark.parametrize(
    ("decode", "reasons"),
    [
        (
            decode_plain,
            {"a,1": "too few fields", "a,,1": "ts is no bigint", '"a,1,2,x': None},
        ),
        (
            decode_csv,
            {
                '"a,1,2': "not 3 well-formed fields",
                "a,1, 2": "vc is no int",
                "a,,": None,
            },
        ),
        (
            decode_json,
            {"": "empty payload", "{}{}": "not one JSON object of the declared types"},
        ),
    ],
)
def test_malformed_records_include_rejection_reason(spark, decode, reasons):
    decoded_df = decode(
        make_df(spark, [(line,) for line in reasons], "line string"),
        "line",
        READING_SCHEMA,
    )
    assert dict(decoded_df.select("line", "reason").collect()) == reasons


def test_epoch_arithmetic_edge_cases(spark):
    expected = {-1: (-1, None), 1999: (1, 1), 2**63 - 1: (2**63 // 1000, None)}
    millis = F.col("millis")
    seconds = F.unix_seconds(event_time(millis, "milliseconds", whole_seconds=True))
    df = make_df(spark, [(value,) for value in expected], "millis bigint")
    result_df = df.select(millis, F.struct(floor_div(millis, 1000), seconds))
    assert dict(result_df.collect()) == expected


def test_scalar_udf_gives_same_result_from_dataframe_api_and_sql(spark):
    length_udf = user.register_scalar(spark, "code_points", sensors.id_length, "int")
    ids_df = make_df(spark, [("",), (None,), ("🌊 e\u0301",)], "id string")
    lengths_df = ids_df.select(length_udf("id"), F.expr("code_points(id)"))
    assert to_multiset(lengths_df) == to_multiset([(0, 0), (None, None), (4, 4)])


def test_udaf_processes_large_group_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(user, "BATCHES_PER_SUMMARY", 2)
    sizes_udaf = user.Aggregate(
        lambda values: [len(values)], operator.add, sorted, "array<int>"
    )
    user.register_aggregate(spark, "sizes", sizes_udaf)
    spark.range(45_000, numPartitions=1).createOrReplaceTempView("numbers")
    [(chunk_sizes,)] = user.sql(spark, "FROM {sizes(id) FROM numbers}").collect()
    assert chunk_sizes == [5_000, 20_000, 20_000]


def test_udaf_supports_arbitrary_grouping_expressions(spark):
    user.register_aggregate(spark, "mean_level", sensors.MEAN_LEVEL)
    df = spark.range(50).selectExpr(
        "nullif(id % 3, 0) AS k", "timestamp_seconds(id) AS t", "id"
    )
    df.createOrReplaceTempView("numbers")
    grouping = "GROUP BY k, window(t, '20 seconds')"
    result_df = user.sql(
        spark, f"SELECT * FROM {{mean_level(abs(id - 9)) FROM numbers {grouping}}}"
    )
    assert to_multiset(result_df) == to_multiset(
        spark.sql(f"SELECT k, window, avg(abs(id - 9)) FROM numbers {grouping}")
    )


def test_udtf_is_called_once_per_distinct_argument(spark):
    user.register_table_function(
        spark, "stamp", lambda _: [(uuid.uuid4().hex,)], "call string"
    )
    df = spark.range(1000).selectExpr("id", "nullif(id % 3, 0) AS kind")
    assert sorted(
        to_multiset(user.join_lateral(df, "stamp", "kind"), "call").values()
    ) == [333, 333, 334]


def test_frequent_items_stay_within_error_bounds_when_sketch_overflows(spark):
    item_expr = "CASE WHEN id % 100 = 0 THEN 'common' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    df = spark.range(200_000).selectExpr(f"{item_expr} AS item")
    [(frequent_item, n, total)] = find_frequent_items(df, "item", share=0.01).collect()
    assert (frequent_item, total) == ("common", 200_000)
    assert abs(n - 2000) <= total * 0.01 / 4


def test_merged_hll_sketches_count_repeated_values_once(spark):
    df = spark.range(90_000).selectExpr(
        "1 AS site", "id DIV 30000 AS day", "id % 50000 AS user"
    )
    merged = estimate_distinct(
        build_hll_sketches(df, ["site", "day"], "user"), ["site"]
    ).first()
    assert merged.n == 90_000
    assert merged.n_distinct == pytest.approx(50_000, rel=0.03)

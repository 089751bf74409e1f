from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import to_multiset, make_df
from tidewatch.folders import Folder
from tidewatch.plans.scratch import materialize, scratch_root, scratch_scope
from tidewatch.sinks.catalog import DailyTable
from tidewatch.sinks.files import save
from tidewatch.sinks.tables import AppendTable, KeyedTable

KEY_COUNT_SCHEMA = "key string, n bigint"


def test_discard_preserves_preexisting_folders(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    for name in ("theirs", "ours"):
        Folder(spark, str(tmp_path / name)).create().discard()
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_scratch_tables_use_scratch_root_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert scratch_root(spark).removeprefix("file:") in file
        assert Folder(spark, file).exists()
    assert not Folder(spark, file).exists()


def test_save_is_idempotent_and_never_overwrites(spark, tmp_path):
    lines = [("\ufeffmarked",), ("",), ("twice",), ("twice",)]
    for _ in range(2):
        saved_df = save(
            make_df(spark, lines, "line string"), str(tmp_path), file_format="text"
        )
        assert to_multiset(saved_df) == to_multiset(lines)
    with pytest.raises(FileExistsError):
        save(
            make_df(spark, lines[1:], "line string"), str(tmp_path), file_format="text"
        )
    assert spark.read.text(str(tmp_path)).count() == len(lines)


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    attempts = enumerate((0, 0, 5))
    written = [
        table.append(make_df(spark, [("a", n)], KEY_COUNT_SCHEMA), version)
        for n, version in attempts
    ]
    assert written == [True, False, True]
    assert to_multiset(table.read()) == to_multiset([("a", 0), ("a", 2)])
    assert to_multiset(table.read(before=5)) == to_multiset([("a", 0)])


def test_keyed_table_preserves_upserts_and_deletes_across_compactions(spark, tmp_path):
    rng, expected = random.Random(8), {}
    table = KeyedTable(spark, str(tmp_path), ["key"], fan_in=2)
    for version in range(0, 27, 3):
        keys = rng.sample([None, *"abc"], 2)
        changes = {key: rng.choice((version, version, None)) for key in keys}
        table.upsert(
            make_df(spark, changes.items(), KEY_COUNT_SCHEMA),
            version,
            delete=F.isnull("n"),
        )
        previous_snapshot = expected
        expected = {
            key: n for key, n in (previous_snapshot | changes).items() if n is not None
        }
        assert dict(table.read().collect()) == expected
    assert dict(table.read(before=version).collect()) == previous_snapshot
    assert len(table.versions()) - len(table.superseded()) == 2
    assert len(table.versions()) < 9


def test_merge_is_idempotent_and_atomic_per_delivery(spark, tmp_path):
    def merge(df, delivery_id):
        table = KeyedTable(spark, str(tmp_path), ["key"])
        return table.merge(df, delivery_id, F.sum("n").alias("n"))

    df = make_df(spark, [("a", 1), ("a", 2)], KEY_COUNT_SCHEMA)
    assert [merge(df, "monday"), merge(df, "monday")] == [True, False]
    with pytest.raises(PySparkException):
        merge(
            df.withColumn("n", F.raise_error("made-up failure").cast("bigint")),
            "tuesday",
        )
    assert to_multiset(KeyedTable(spark, str(tmp_path)).read()) == to_multiset(
        [("a", 3)]
    )
    assert merge(df, "tuesday")
    assert to_multiset(KeyedTable(spark, str(tmp_path)).read()) == to_multiset(
        [("a", 6)]
    )


def test_daily_table_reload_overwrites_only_matching_partition(spark, tmp_path):
    day1, day2 = date(2025, 3, 3), date(2025, 3, 4)
    df = make_df(spark, [(1, day1), (2, day2), (3, day2)], "n int, day date")
    table = DailyTable(spark, "reload_test", "days", "day")
    table.create(df.drop("day").schema, str(tmp_path))
    assert table.load(df) == [day1, day2]
    assert table.read().count() == 3
    table.load(make_df(spark, [(9, day2)], "n int, day date"))
    assert to_multiset(spark.table("reload_test.days")) == to_multiset(
        [(1, day1), (9, day2)]
    )

"""Join group-level results back to their rows while avoiding skew and unnecessary shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_HOT_GROUPS = 4096
SIEVE_WORDS = 1 << 20


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left-join materialized ``rows`` to ``groups``, which has one row per key with its row count.

    A group is hot if it holds more than ``1 / MAX_HOT_GROUPS`` of the rows, so there are fewer
    than ``MAX_HOT_GROUPS`` of them. Hot groups are broadcast to avoid shuffling their rows, which
    leaves no skewed keys in the shuffle join for the rest.
    """
    hot_groups = groups.filter(F.col(size) > max(1, rows.count() // MAX_HOT_GROUPS))
    remaining_rows = rows.join(F.broadcast(hot_groups.select(key)), key, "anti")
    return rows.join(F.broadcast(hot_groups), key).unionByName(
        remaining_rows.join(groups, key, "left")
    )


def split_by_id_bitmap(
    docs: DataFrame, id_col: str, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs``, without shuffling it, into possible matches for ``ids`` and non-matches.

    The ids are hashed into a bitmap of at most ``SIEVE_WORDS`` 64-bit words. The false positive
    rate grows with the number of ids, so callers must apply an exact check to the first result.
    """

    def get_bitmap_columns(column: str) -> list[Column]:
        position = F.pmod(F.xxhash64(column), F.lit(SIEVE_WORDS * 64))
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (position % 64).cast("int")
        )
        return [F.shiftright(position, 6).alias("word"), bit.alias("bit")]

    bitmap = (
        ids.select(*get_bitmap_columns(ids.columns[0]))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
    )
    hashed_docs = docs.select(F.struct("*").alias("row"), *get_bitmap_columns(id_col))
    hashed_docs = hashed_docs.join(F.broadcast(bitmap), "word", "left")
    in_bitmap = F.coalesce(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.lit(False))
    return hashed_docs.filter(in_bitmap).select("row.*"), hashed_docs.filter(
        ~in_bitmap
    ).select("row.*")


def deduplicate_groups(
    docs: DataFrame, id_col: str, content_digest: Column, members: DataFrame
) -> DataFrame:
    """Remove duplicate group members from ``docs``, preserving all columns.

    ``members`` holds ``(id, content, kept)`` for every row in a group of two or more.
    ``content_digest`` distinguishes rows with equal or null ids. Repeated rows are kept once.
    """
    members = members.toDF("id", "content", "kept")
    candidates, unique_docs = split_by_id_bitmap(docs, id_col, members.select("id"))
    dedup_key = F.struct(F.col(id_col).alias("id"), content_digest.alias("content"))
    keys_to_drop = members.filter(~F.col("kept")).select(
        F.struct("id", "content").alias("identity")
    )
    deduplicated = (
        candidates.select(dedup_key.alias("identity"), F.struct("*").alias("row"))
        .dropDuplicates(["identity"])
        .join(keys_to_drop.distinct(), "identity", "anti")
    )
    return unique_docs.union(deduplicated.select("row.*"))

"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Only built-in DataFrame functions are used. The first pass shuffles ids and hashes. The second
shuffles the texts of rows with a duplicate hash, after map-side aggregation of identical texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.batches import text_or_empty
from tidewatch.llm.groups import join_groups, deduplicate_groups, split_by_id_bitmap
from tidewatch.plans.scratch import materialize

HASH_BYTES = 16
# Matches any run of ASCII whitespace except a single space, which needs no replacement.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def find_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of each input row.

    Texts are compared byte for byte after collapsing each run of ASCII whitespace to one space.
    The smallest id in each group is kept, with null ids ordered last. Null text is treated as
    empty, and texts are never truncated. Repeated rows each count towards ``group_size`` and get
    the same result. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    digests = materialize(
        texts.select("id", _sha256(_normalise_whitespace("text")).alias("sha256"))
    )
    digests = digests.withColumn("hash", _content_hash(F.col("sha256")))
    duplicate_hashes = materialize(
        digests.groupBy("hash").count().filter(F.col("count") > 1)
    )
    candidates = join_groups(digests, duplicate_hashes, "hash", "count").filter(
        F.col("count").isNotNull()
    )

    content_groups = materialize(
        _group_by_content(_fetch_candidate_texts(texts, candidates)).drop("bytes")
    )
    collisions = (
        content_groups.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    if collisions.isEmpty():
        assignments = join_groups(digests, content_groups, "hash", "group_size")
    else:
        assignments = _resolve_hash_collisions(
            texts, digests, content_groups, materialize(collisions)
        )

    keep_id = F.coalesce("keep_id", "id")
    return assignments.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def deduplicate_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one copy of each row that ``find_duplicates`` marks as kept, with all columns."""
    duplicates = find_duplicates(docs, id_col, text_col).filter(F.col("group_size") > 1)
    members = materialize(
        duplicates.select(id_col, F.unhex("text_sha256").alias("sha256"), "kept")
    )
    return deduplicate_groups(
        docs, id_col, _sha256(_normalise_whitespace(text_col)), members
    )


def _normalise_whitespace(column: str) -> Column:
    return F.regexp_replace(text_or_empty(column), WHITESPACE_PATTERN, " ").cast(
        "binary"
    )


def _sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _content_hash(sha256: Column) -> Column:
    return F.substring(sha256, 1, HASH_BYTES)


def _fetch_candidate_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return normalised bytes and hashes for ``candidates``, plus any bitmap false positives."""
    possible_matches, _ = split_by_id_bitmap(texts, "id", candidates.select("id"))
    return (
        possible_matches.select("id", _normalise_whitespace("text").alias("bytes"))
        .withColumn("sha256", _sha256(F.col("bytes")))
        .withColumn("hash", _content_hash(F.col("sha256")))
    )


def _group_by_content(rows: DataFrame) -> DataFrame:
    """Group by hash and bytes, returning the smallest id and row count of each group."""
    return rows.groupBy("hash", "bytes").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size")
    )


def _resolve_hash_collisions(
    texts: DataFrame,
    digests: DataFrame,
    content_groups: DataFrame,
    collisions: DataFrame,
) -> DataFrame:
    """Assign rows to content groups, adding the bytes to the join key where hashes collide."""
    non_colliding = digests.join(collisions, "hash", "anti")
    colliding = _fetch_candidate_texts(texts, digests.join(collisions, "hash", "semi"))
    colliding = materialize(colliding.join(collisions, "hash", "semi"))
    resolved = colliding.join(
        materialize(_group_by_content(colliding)), ["hash", "bytes"]
    ).drop("bytes")
    return join_groups(non_colliding, content_groups, "hash", "group_size").unionByName(
        resolved
    )

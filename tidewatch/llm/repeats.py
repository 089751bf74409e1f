"""Suffix-array deduplication: remove every long substring that occurs earlier in the corpus.

Equal substrings are identified by prefix doubling. To reduce its input, ``anchors`` filters out
text that provably contains no repeats and deduplicates identical passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.anchors import max_windows_per_passage, find_candidate_passages
from tidewatch.llm.batches import to_utf8_bytes
from tidewatch.llm.doubling import find_repeated_windows
from tidewatch.llm.groups import split_by_id_bitmap
from tidewatch.plans.scratch import materialize, shuffles_freed

DOCUMENT_KEY = ["id", "version"]
SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame,
    min_length: int = 100,
    seed_length: int = 25,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``n_bytes``, ``removed`` spans and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_length`` bytes that also
    starts earlier, either in a document with a smaller integer id or in the same text. Substrings
    may overlap, never cross documents, and are matched against the original input. Spans are
    maximal, sorted and end-exclusive; they may split a multi-byte character. ``seed_length`` is
    the initial length for prefix doubling. Seeds and whole passages are compared by 64-bit hash,
    within otherwise identical context.

    Null and empty texts have zero bytes, and long texts are never truncated. Null ids sort last.
    Duplicate rows are treated as one document and get the same result; rows that share only an id
    are ordered by text hash. Other columns are ignored. Empty input returns no rows.
    """
    if min_length < 2 or seed_length < 1:
        raise ValueError("repeats need two bytes or more, and seeds at least one")
    texts = _with_document_key(docs, id_col, text_col)
    with shuffles_freed(docs.sparkSession):
        spans = _find_repeated_spans(
            texts, min_length, min(seed_length, min_length - 1)
        )
        spans = _group_spans_by_document(spans)
        spans = materialize(
            spans.select(*DOCUMENT_KEY, _merge_spans("spans").alias("removed"))
        )

    matched, unmatched = split_by_id_bitmap(texts, "id", spans.select("id"))
    df = matched.join(spans, DOCUMENT_KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    removed = F.coalesce("removed", F.array().cast(SPANS_TYPE))
    n_bytes = F.length("text")
    retained_segments = F.zip_with(
        F.array_prepend(removed["end"], 0),
        F.array_append(removed["start"], n_bytes),
        lambda start, end: F.substring("text", start + 1, end - start).cast("string"),
    )
    return df.select(
        F.col("name").alias(id_col),
        n_bytes.cast("long").alias("n_bytes"),
        removed.alias("removed"),
        F.array_join(retained_segments, "").cast("binary").alias("kept"),
    )


def _with_document_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Key each text by ``DOCUMENT_KEY``. If ids are unique, a constant version avoids hashing."""
    numeric_id = F.coalesce(
        F.col(id_col).cast("long"), F.lit(np.iinfo(np.int64).max)
    ).alias("id")
    ids_unique = (
        docs.select(numeric_id)
        .groupBy("id")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    )
    version = (
        F.lit(0).cast("long") if ids_unique else F.xxhash64(to_utf8_bytes(text_col))
    )
    return docs.select(id_col, numeric_id, version, to_utf8_bytes(text_col)).toDF(
        "name", *DOCUMENT_KEY, "text"
    )


def _find_repeated_spans(texts: DataFrame, length: int, seed_length: int) -> DataFrame:
    """Return possibly overlapping spans that cover every window with an earlier occurrence."""
    candidates = materialize(find_candidate_passages(texts.drop("name"), length))
    passages = _extract_numbered_passages(texts, candidates.filter(~F.col("is_copy")))
    repeated_spans = (
        find_repeated_windows(
            passages, length, seed_length, max_windows_per_passage(length)
        )
        .groupBy("passage")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        .join(passages, "passage")
        # All windows in a passage overlap, so the first and last repeats cover those in between.
        .select(
            *DOCUMENT_KEY,
            F.col("start") + F.col("first"),
            F.col("start") + F.col("last") + length,
        )
    )
    duplicate_passages = candidates.filter("is_copy").drop("is_copy")
    return duplicate_passages.union(repeated_spans).to(duplicate_passages.schema)


def _extract_numbered_passages(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Materialize the bytes at ``spans``, with passage ids that increase in corpus order."""
    content = F.substring("text", F.col("start") + 1, F.col("end") - F.col("start"))
    matched_texts, _ = split_by_id_bitmap(texts, "id", spans.select("id"))
    passages = (
        matched_texts.join(_group_spans_by_document(spans), DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, "text", F.inline("spans"))
        .select(*DOCUMENT_KEY, "start", content.alias("bytes"))
        .distinct()
        .orderBy(*DOCUMENT_KEY, "start")
    )
    return materialize(passages.withColumn("passage", F.monotonically_increasing_id()))


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's ``spans`` into an array, which is smaller than its text."""
    return spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _merge_spans(spans_col: str) -> Column:
    """Merge the overlapping or adjacent spans in an array column and return them sorted."""

    @F.arrow_udf(SPANS_TYPE)
    def merge_spans(spans: pa.Array) -> pa.Array:
        row_idx = spans.value_parent_indices().to_numpy()
        starts, ends = (
            np.sort(row_idx << 32 | field.to_numpy())
            for field in spans.flatten().flatten()
        )
        is_run_start = np.concatenate(([True], starts[1:] > ends[:-1]))
        bounds = [
            starts[is_run_start].astype(np.int32),
            ends[np.roll(is_run_start, -1)].astype(np.int32),
        ]
        offsets = np.searchsorted(row_idx[is_run_start], np.arange(len(spans) + 1))
        merged = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return pa.ListArray.from_arrays(offsets, merged)

    return merge_spans(spans_col)

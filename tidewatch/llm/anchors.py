"""Prefilter a corpus to candidate passages for suffix ranking, without missing any duplicates.

A window's anchor is the minimum hash of its n-grams, so identical windows have identical anchors
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Consecutive windows with the same anchor form
a passage. A passage with a unique anchor contains no duplicate window unless it is periodic, and
among identical passages only the first occurrence needs to be ranked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidewatch.llm.batches import (
    blocks,
    sizes_to_offsets,
    run_start_indices,
    run_start_mask,
)
from tidewatch.llm.doubling import doubling_steps

BLOCK_BYTES = 1 << 16
PASSAGE_SPAN_SCHEMA = "id long, version long, start int, end int"


def max_windows_per_passage(length: int) -> int:
    """Return the maximum number of ``length``-byte windows in one passage."""
    return 1 + length * 3 // 8


def find_candidate_passages(texts: DataFrame, length: int) -> DataFrame:
    """Return the spans of passages that may contain a duplicated window of ``length`` bytes.

    ``texts`` has ``id``, ``version`` and binary ``text`` columns. ``is_copy`` flags an exact
    duplicate of an earlier passage. The range sort includes each passage's location in its key,
    so a frequent anchor is spread across tasks instead of causing skew.
    """
    extract = partial(_extract_passages, length=length)
    passages = texts.mapInArrow(
        extract, f"anchor long, content long, {PASSAGE_SPAN_SCHEMA}"
    )
    ordered = passages.orderBy("anchor", "content", "id", "version", "start")
    return ordered.mapInArrow(
        _filter_shared_anchors, f"{PASSAGE_SPAN_SCHEMA}, is_copy boolean"
    )


def _filter_shared_anchors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter sorted batches to exact duplicates and passages that need ranking.

    A batch's first and last anchors may continue in adjacent batches, so they count as shared.
    """
    for batch in batches:
        anchor, content_hash, *span_cols = (
            column.to_numpy() for column in batch.columns
        )
        is_earliest = run_start_mask(anchor, content_hash)
        run_starts = run_start_indices(is_earliest)
        is_copy = np.any([column != column[run_starts] for column in span_cols], axis=0)
        group_ids = np.cumsum(run_start_mask(anchor))
        is_shared = np.bincount(group_ids, is_earliest) > 1
        is_shared[group_ids[[0, -1]]] = True
        needs_ranking = is_earliest & (is_shared[group_ids] | (content_hash % 2 == 1))
        spans = batch.drop_columns(["anchor", "content"])
        yield spans.append_column("is_copy", pa.array(is_copy)).filter(
            is_copy | needs_ranking
        )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract passages from overlapping chunks. Each text is chunked independently."""
    for batch in batches:
        window_counts = (pc.binary_length(batch["text"]).to_numpy() - length + 1).clip(
            min=0
        )
        row_indices, offsets, counts = _split_runs(window_counts, BLOCK_BYTES)
        sizes = counts + length - 1
        texts = [text.as_buffer() for text in batch["text"]]
        doc_keys = batch.select(["id", "version"])
        for block in blocks(sizes, BLOCK_BYTES):
            chunks = zip(row_indices[block], offsets[block], sizes[block])
            data = b"".join(
                texts[row].slice(offset, size) for row, offset, size in chunks
            )
            chunk_offsets = sizes_to_offsets(sizes[block])
            anchor, content_hash, start, end = _cut(data, chunk_offsets, length)
            chunk_ids = np.searchsorted(chunk_offsets, start, side="right") - 1
            shift = offsets[block][chunk_ids] - chunk_offsets[chunk_ids]
            span = [(bound + shift).astype(np.int32) for bound in (start, end)]
            yield pa.record_batch(
                [
                    anchor,
                    content_hash,
                    *doc_keys.take(row_indices[block][chunk_ids]).columns,
                    *span,
                ],
                names=["anchor", "content", "id", "version", "start", "end"],
            )


def _cut(data: bytes, chunk_offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Split chunks into passages and return their anchors, content hashes, starts and ends.

    The low bit of the content hash is set if the passage may be periodic. Two windows in a passage
    can be equal only if the n-gram that starts its last window also starts an earlier one.
    """
    max_windows = max_windows_per_passage(length)
    ngram_length = length - max_windows + 1
    hashes = min_hashes = _hash_ngrams(data, ngram_length)
    for step in doubling_steps(1, max_windows):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])

    stops = chunk_offsets[1:] - length + 1
    is_start = np.append(run_start_mask(min_hashes), True)
    is_start[chunk_offsets[:-1]] = is_start[stops] = True
    boundaries = np.flatnonzero(is_start)
    run_ids, offsets, counts = _split_runs(np.diff(boundaries), max_windows)
    starts = boundaries[run_ids] + offsets
    ends = starts + counts + length - 1

    content_hash = counts.astype(np.uint64)
    for offset in range(0, length + max_windows - 1, ngram_length):
        content_hash = (
            _splitmix64_finalise(content_hash)
            + hashes[np.minimum(starts + offset, ends - ngram_length)]
        )
    matches_last = hashes[: len(min_hashes)] == hashes[starts + counts - 1].repeat(
        counts
    )
    content_hash = content_hash.view(np.int64) << 1 | (
        np.add.reduceat(matches_last, starts) > 1
    )
    valid = starts < stops[np.searchsorted(chunk_offsets, starts, side="right") - 1]
    return (
        min_hashes[starts[valid]].view(np.int64),
        content_hash[valid],
        starts[valid],
        ends[valid],
    )


def _hash_ngrams(data: bytes, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every ``length``-byte n-gram by combining hashes of its halves."""
    width = 8 if length >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    for step in doubling_steps(width, length):
        hashes = _splitmix64_finalise(hashes[:-step] + np.uint64(step)) + hashes[step:]
    return _splitmix64_finalise(hashes)


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to each value."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _split_runs(
    sizes: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs into chunks of up to ``most`` elements.

    Return each chunk's run index, offset within that run and size.
    """
    chunk_counts = -(-sizes // most)
    run_ids = np.repeat(np.arange(len(sizes)), chunk_counts)
    offsets = (np.arange(len(run_ids)) - sizes_to_offsets(chunk_counts)[run_ids]) * most
    return run_ids, offsets, np.minimum(sizes[run_ids] - offsets, most)

from __future__ import annotations

import random
import re
from itertools import compress

import pytest

from tests.helpers import to_multiset
from tests.llm.corpus import documents, prose, sha256
from tidewatch.llm import anchors, queries
from tidewatch.llm.repeats import remove_repeats

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def reference_remove_repeats(texts: dict[int, str], length: int) -> dict[int, tuple]:
    seen, cleaned = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                keep_mask[start : start + length] = bytes(length)
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        cleaned[doc_id] = spans, bytes(compress(data, keep_mask))
    return cleaned


def make_overlapping_texts(seed: int) -> dict[int, str]:
    """Generate texts that share variable-length substrings with each other and periodic strings."""
    rng = random.Random(seed)
    texts = ["a" * 300, "ab" * 150, "é" * 90 + "b" + "é" * 91, prose(seed, 100)]
    texts += [letter * (98 + i) for i, letter in enumerate("stuvwxyz")]
    for _ in range(40):
        parts = []
        for source in rng.choices(texts, k=rng.randint(0, 5)):
            start = rng.randrange(len(source) + 1)
            parts += [
                source[start : start + rng.randint(0, 250)],
                prose(rng.random(), 4, "abc"),
            ]
        texts.append("".join(parts))
    return dict(zip(rng.sample(range(-50, 50), len(texts)), texts))


def test_repeated_passages_matches_sliding_window_reference(spark, corpus_dir, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert to_multiset(queries.repeated_passages(spark, corpus_dir)) == to_multiset(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes),
        )
        for doc_id, (spans, deduped_bytes) in reference_remove_repeats(
            texts, 100
        ).items()
    )


@pytest.mark.parametrize(("length", "seed_length"), [(100, 25), (23, 3), (2, 25)])
def test_removes_repeats_across_chunks_batches_and_partitions(
    spark, monkeypatch, length, seed_length
):
    monkeypatch.setattr(anchors, "BLOCK_BYTES", 150)
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_SIZE_KEY, "37")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    samples = make_overlapping_texts(length)
    rows = remove_repeats(
        documents(session, samples.items()), length, seed_length
    ).collect()
    actual = {row.doc_id: (row.removed, row.kept) for row in rows}
    assert actual == reference_remove_repeats(samples, length)


def test_handles_null_ids_duplicate_rows_and_document_boundaries(spark):
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (2, "xyz"),
        (3, "efxy"),
        (None, "-bcde-"),
        (4, None),
    ]
    assert to_multiset(
        remove_repeats(documents(spark, rows), 4), "doc_id", "n_bytes", "kept"
    ) == to_multiset(
        [
            *[(1, 6, b"abcdef")] * 2,
            (2, 3, b"xyz"),
            (3, 4, b"efxy"),
            (None, 6, b"--"),
            (4, 0, b""),
        ]
    )

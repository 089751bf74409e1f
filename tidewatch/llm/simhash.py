"""SimHash near-duplicate detection: group documents into components by Hamming distance.

Fingerprints are deduplicated before the search, so a duplicate group of any size contributes only
one. Texts are read once and never shuffled.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.batches import to_utf8_bytes
from tidewatch.llm.groups import join_groups, deduplicate_groups
from tidewatch.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_pairs
from tidewatch.operators.components import connected_components
from tidewatch.plans.scratch import materialize

SHINGLES_PER_BLOCK = (1 << 16) - 1


def fingerprint(
    text_col: str = "text", shingle_words: int = 3, seed: int = 42
) -> Column:
    """Compute each text's SimHash as a signed 64-bit integer.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half of the space-joined shingles, including duplicates. A text with fewer
    than ``shingle_words`` words forms one shingle. Null and blank texts have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words, seed) for text in texts], pa.int64()
        )

    return simhash(to_utf8_bytes(text_col))


def _simhash(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(seed)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(block := np.fromiter(islice(hashes, SHINGLES_PER_BLOCK), "<u8")):
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, dtype=np.uint16)
        )
        n_shingles += len(block)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint``, ``component_id`` and ``component_size``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected
    component is identified by its smallest id. Null and blank texts have fingerprint zero, which
    is matched like any other. Long texts are never truncated. Non-null ids take precedence over
    null ids, and duplicate rows each count towards the size. Other columns are ignored. Empty
    input returns no rows.
    """
    members = _assign_components(docs, max_distance, shingle_words, id_col, text_col)
    return members.select(
        F.col("id").alias(id_col), "fingerprint", "component_id", "component_size"
    )


def deduplicate_by_simhash(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each component, dropping any duplicates of it."""
    members = (
        _assign_components(docs, max_distance, shingle_words, id_col, text_col)
        .filter(F.col("component_size") > 1)
        .select(
            "id", "content", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
        )
    )
    return deduplicate_groups(docs, id_col, F.xxhash64(text_col), materialize(members))


def _assign_components(
    docs: DataFrame, max_distance: int, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    fingerprints = docs.select(
        id_col, F.xxhash64(text_col), fingerprint(text_col, shingle_words)
    )
    fingerprints = materialize(fingerprints.toDF("id", "content", "fingerprint"))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("least"), F.count("*").alias("rows")
        )
    )
    roots = connected_components(find_hamming_pairs(nodes, max_distance)).toDF(
        "fingerprint", "root"
    )
    nodes = nodes.join(roots, "fingerprint", "left")
    nodes = materialize(nodes.withColumn("root", F.coalesce("root", "fingerprint")))
    components = nodes.groupBy("root").agg(
        F.min("least").alias("component_id"),
        F.sum("rows").alias("component_size"),
        F.count("*").alias("nodes"),
    )
    components = materialize(components.filter(F.col("component_size") > 1))
    duplicates = join_groups(nodes, components, "root", "nodes").filter(
        F.col("component_size") > 1
    )
    return join_groups(
        fingerprints, materialize(duplicates), "fingerprint", "rows"
    ).withColumns(
        {
            "component_id": F.coalesce("component_id", "id"),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
    )

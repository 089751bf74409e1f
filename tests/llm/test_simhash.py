from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.helpers import to_multiset, make_df
from tests.llm.corpus import documents, prose
from tidewatch.llm import pigeonhole, queries
from tidewatch.llm.pigeonhole import allocate_thresholds, find_hamming_pairs, group_bits
from tidewatch.llm.simhash import deduplicate_by_simhash, find_near_duplicates


def reference_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance:
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return components


def test_near_duplicate_query_matches_brute_force(spark, corpus_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = brute_force_components(fingerprints, 2)
    actual = to_multiset(
        queries.near_copies(spark, corpus_dir), "doc_id", "fingerprint", "component_id"
    )
    assert actual == to_multiset(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id]) for doc_id in texts
    )


def test_near_duplicates_are_clustered_transitively(spark):
    words = prose(1, 900).split()
    rows = [
        (200 - offset, " ".join(words[offset : offset + 800])) for offset in range(100)
    ]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    components = brute_force_components(fingerprints, 2)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 2
        for doc_id, root in components.items()
    )
    result_df = find_near_duplicates(documents(spark, rows))
    assert to_multiset(result_df, "doc_id", "component_id") == to_multiset(
        components.items()
    )


def test_deduplication_keeps_one_full_row_per_component(spark):
    retained_rows = [
        (1, None),
        (3, "Two words"),
        (None, prose(1, 40)),
        (8, prose(2, 40)),
        (8, "other"),
    ]
    duplicate_rows = [
        (2, " \n"),
        (3, "Two words"),
        (4, "two\tWORDS"),
        (None, prose(2, 40)),
    ]
    docs_df = documents(spark, retained_rows + duplicate_rows)
    deduplicated_df = deduplicate_by_simhash(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(retained_rows)


@pytest.mark.parametrize(("distance", "part_count"), [(0, 1), (2, 2), (2, 3), (3, 4)])
def test_hamming_pairs_are_found_exactly_once_under_skew(
    spark, monkeypatch, distance, part_count
):
    monkeypatch.setattr(pigeonhole, "ROWS_PER_SHARD", 50)
    monkeypatch.setattr(pigeonhole, "_part_count", lambda *_: part_count)
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(50)] + [
        rng.getrandbits(12) for _ in range(400)
    ]
    for _ in range(500):
        values.append(rng.choice(values) ^ 1 << rng.randrange(64))
    signed_values = sorted({value - (value >> 63 << 64) for value in values})
    fingerprints_df = make_df(spark, zip(signed_values), "fingerprint long")
    assert to_multiset(find_hamming_pairs(fingerprints_df, distance)) == to_multiset(
        (high, low)
        for low, high in combinations(signed_values, 2)
        if ((high ^ low) % 2**64).bit_count() <= distance
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 4, 200)).cumsum(axis=1)
    valid_allocations = [
        alloc for alloc in product(range(-1, 3), repeat=3) if sum(alloc) == 0
    ]
    actual = allocate_thresholds(costs)
    assert len(np.unique(actual, axis=0)) == len(valid_allocations)
    for i, thresholds in enumerate(actual):
        total_costs = {
            alloc: sum(costs[p, t + 1, i] for p, t in enumerate(alloc))
            for alloc in valid_allocations
        }
        cheapest = min(total_costs, key=total_costs.get)
        assert tuple(thresholds) == cheapest


def test_correlated_bits_are_grouped_together():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64))
    bits[:, ::4] = bits[:, :1]
    parts = group_bits(bits.T @ bits, len(bits), 3)
    assert sorted(bit for part in parts for bit in part) == list(range(64))
    assert set(range(0, 64, 4)) <= set(parts[0])

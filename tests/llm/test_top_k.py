from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import to_multiset
from tests.llm.corpus import documents
from tidewatch.llm import queries, top_k
from tidewatch.llm.top_k import SortedLists, find_top_k_matches

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    query: np.ndarray, vectors: np.ndarray, k: int, exclude_id: int = -1
) -> list:
    scored = sorted(
        (-int(score), i) for i, score in enumerate(vectors @ query) if i != exclude_id
    )
    return [(i, -score) for score, i in scored[:k]]


def test_nearest_embeddings_matches_reference_sql(spark, corpus_dir, corpus_duck):
    expected = corpus_duck.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert to_multiset(queries.nearest_embeddings(spark, corpus_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("width", "peak"), [(1, 2), (3, 2), (3, 10**4), (40, 100), (4, 10**8 * 5)]
)
def test_search_is_exact_with_ties_and_large_scores(width, peak):
    rng = np.random.default_rng(width)
    vectors, query_vectors = (
        rng.integers(-peak, peak + 1, (n_rows, width)) for n_rows in (500, 30)
    )
    for batch in (query_vectors, *query_vectors[:, None]):
        ids, scores, _ = SortedLists.of(np.arange(500), vectors).search(batch, 7)
        for query, match_ids, match_scores in zip(batch, ids, scores):
            assert list(zip(match_ids, match_scores)) == brute_force_top_k(
                query, vectors, 7
            )


def test_score_bound_terminates_search_early():
    rng = np.random.default_rng(0)
    vectors, query_vectors = (
        rng.normal(0, 100, (n_rows, 3)).astype(np.int64) for n_rows in (20_000, 20)
    )
    *_, n_scored = SortedLists.of(np.arange(len(vectors)), vectors).search(
        query_vectors, 5
    )
    assert n_scored < 0.25 * len(vectors) * len(query_vectors)


def test_each_query_block_searches_all_candidate_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_CELLS", 60)
    vectors = np.random.default_rng(1).integers(-3, 4, (80, 3))
    vectors_df = documents(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert to_multiset(find_top_k_matches(vectors_df, vectors_df, 4)) == to_multiset(
        (query_id, rank, *match)
        for query_id, query in enumerate(vectors)
        for rank, match in enumerate(
            brute_force_top_k(query, vectors, 4, query_id), start=1
        )
    )


def test_handles_null_short_and_duplicate_vectors(spark):
    rows = [(1, [2, 1]), (1, [2, 1]), (2, [3]), (2, [9]), (3, [])]
    rows += [(4, None), (5, [1, None]), (None, [1])]
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    matches_df = find_top_k_matches(vectors_df.filter("vec_id = 1"), vectors_df, 5)
    assert to_multiset(matches_df) == to_multiset([(1, 1, 2, 6), (1, 2, 3, 0)])
    assert find_top_k_matches(vectors_df, vectors_df.limit(0), 5).isEmpty()

from __future__ import annotations

import pytest

from tests.helpers import to_multiset
from tests.llm.corpus import documents, prose, sha256
from tidewatch.llm import exact_dedup, groups, queries
from tidewatch.llm.exact_dedup import deduplicate_documents, find_duplicates

ROWS = [
    (5, "a  b"),
    (2, "a\n\tb"),
    (2, "a\n\tb"),
    (None, "a b"),
    (7, "a b "),
    (7, "a b"),
    (None, "alone"),
    (9, None),
    (8, ""),
]


def test_exact_copies_matches_sql_and_uses_no_python_udfs(
    spark, corpus_dir, corpus_duck
):
    result_df = queries.exact_copies(spark, corpus_dir)
    assert to_multiset(result_df) == to_multiset(
        corpus_duck.sql(queries.EXACT_COPIES_SQL).fetchall()
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_null_ids_null_texts_and_duplicate_rows(spark):
    assert to_multiset(find_duplicates(documents(spark, ROWS))) == to_multiset(
        [
            (5, 2, 4, False, sha256("a b")),
            *[(2, 2, 4, True, sha256("a b"))] * 2,
            (None, 2, 4, False, sha256("a b")),
            (7, 7, 1, True, sha256("a b ")),
            (7, 7, 1, True, sha256("a b")),
            (None, None, 1, True, sha256("alone")),
            (9, 8, 2, False, sha256("")),
            (8, 8, 2, True, sha256("")),
        ]
    )


@pytest.mark.parametrize("sieve_words", [1, groups.SIEVE_WORDS])
def test_deduplication_keeps_one_full_row_per_text(spark, monkeypatch, sieve_words):
    monkeypatch.setattr(groups, "SIEVE_WORDS", sieve_words)
    unique_rows = [(100 + i, prose(i, 5)) for i in range(200)]
    docs = documents(spark, ROWS + unique_rows)
    deduped_df = deduplicate_documents(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df, "doc_id", "text") == to_multiset(
        [ROWS[1], *ROWS[4:7], ROWS[8], *unique_rows]
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HASH_BYTES", 1)
    monkeypatch.setattr(groups, "MAX_HOT_GROUPS", 10)
    rows = [
        (doc_id, f"text {doc_id % 150 if doc_id < 200 else 0}") for doc_id in range(300)
    ]
    ids_by_text = {
        text: [doc_id for doc_id, other_text in rows if other_text == text]
        for _, text in rows
    }
    actual = to_multiset(
        find_duplicates(documents(spark, rows)), "doc_id", "keep_id", "group_size"
    )
    assert actual == to_multiset(
        (doc_id, ids_by_text[text][0], len(ids_by_text[text])) for doc_id, text in rows
    )

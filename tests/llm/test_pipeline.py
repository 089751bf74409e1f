from __future__ import annotations

import re

import pytest

import corpus_pipeline
from tests.helpers import to_multiset
from tests.llm.corpus import documents, sha256
from tests.llm.test_simhash import brute_force_components, reference_simhash
from tidewatch.llm import queries
from tidewatch.plans.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(
    spark, corpus_dir, corpus_duck, texts
):
    rows = corpus_duck.sql("FROM documents").fetchall()
    docs = documents(spark, [*rows, rows[0], (None, *rows[1][1:])], DOCUMENTS_SCHEMA)
    outputs, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir))
        outputs.append(to_multiset(docs, "doc_id"))
    lang_filtered, exact_deduped, near_deduped, mixed, encoded = outputs

    ids_with_letters = sorted(
        i for i, text in texts.items() if any(map(str.isalpha, text))
    )
    assert (
        {i for i in ids_with_letters if 0 <= i < 1000}
        <= {i for (i,) in lang_filtered}
        <= {*ids_with_letters, None}
    )
    remaining_ids = [i for i in reversed(ids_with_letters) if (i,) in lang_filtered]
    min_id_by_text = {re.sub("[ \t-\r]+", " ", texts[i]): i for i in remaining_ids}
    assert exact_deduped == to_multiset(zip(min_id_by_text.values()))
    fingerprints = {i: reference_simhash(texts[i]) for i in min_id_by_text.values()}
    assert near_deduped == to_multiset(
        zip(set(brute_force_components(fingerprints, 2).values()))
    )
    assert set(mixed) < set(near_deduped) and set(mixed.values()) == {1, 2}
    assert encoded == mixed
    assert all(
        row.decoded_sha256 == sha256(texts[row.doc_id]) for row in docs.collect()
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.source_mix,
        queries.nearest_embeddings,
        queries.page_texts,
        queries.document_secrets,
        queries.repeated_passages,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

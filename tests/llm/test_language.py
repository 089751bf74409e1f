from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.helpers import to_multiset
from tests.llm.corpus import documents, prose
from tidewatch.llm import language, queries
from tidewatch.llm.language import (
    ProfileEncoder,
    filter_by_language_score,
    train_language_model,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def reference_profile(encoder: ProfileEncoder, text: str) -> np.ndarray:
    n = encoder.gram_length
    letters = [" ", *(c.lower() if c.isalpha() else " " for c in text), *" " * n]
    ngram_counts = Counter(
        tuple(letters[i : i + n]) for i in range(len(text)) if letters[i + 1] != " "
    )
    profile = np.zeros(encoder.dimensions)
    for ngram, count in ngram_counts.items():
        rotated = [
            np.roll(encoder.letter_vector(c), position)
            for position, c in enumerate(ngram)
        ]
        profile += np.prod(rotated, axis=0) * count.bit_length()
    return profile


@pytest.mark.parametrize("gram_length", [2, 3, 5])
def test_profiles_are_sums_of_bound_letter_vectors(gram_length):
    encoder = ProfileEncoder(100, gram_length)
    samples = ["", "12", "a", "Ab, AB ab 漢字", prose(1, 400)]
    expected = [reference_profile(encoder, text) for text in samples]
    assert np.array_equal(encoder.bundle(samples, range(5)), expected)
    assert np.array_equal(encoder.bundle(samples, [0] * 5), [sum(expected)])
    assert not encoder.bundle(["", "12"], [0, 1]).any()


def test_classifies_held_out_documents_accurately(spark, corpus_dir, corpus_duck):
    labels = dict(corpus_duck.sql("SELECT doc_id, lang FROM documents").fetchall())
    predictions = {
        row.doc_id: row
        for row in queries.document_languages(spark, corpus_dir).collect()
    }
    assert predictions.keys() == labels.keys()
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (doc_id in (-3, 1000, 1001, 1002))
    is_correct = [
        row.lang_pred == labels[i]
        for i, row in predictions.items()
        if row.held_out and 0 <= i < 1000
    ]
    assert np.mean(is_correct) >= 0.95


def test_filters_out_unknown_scripts_and_blank_texts(spark):
    labelled_rows = [
        (1, prose(1, 300), "latin"),
        (2, prose(2, 300, "αβγδεζ"), "greek"),
        (3, "42", "none"),
    ]
    model = train_language_model(
        documents(spark, [*labelled_rows, (4, "unlabelled", None)], LABELLED_SCHEMA)
    )
    assert model.languages == ("greek", "latin")
    valid_rows = [
        (None, prose(3, 50, "αβγδεζ")),
        (5, prose(4, 200)),
        (5, prose(4, 200)),
    ]
    docs = documents(
        spark, [*valid_rows, (6, None), (7, ""), (8, prose(5, 200, "абвгдеж"))]
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(valid_rows)


def test_ties_break_alphabetically_and_untrained_model_predicts_und(spark):
    docs = documents(
        spark, [(1, "same words", "b"), (2, "same words", "a")], LABELLED_SCHEMA
    )
    assert to_multiset(
        docs.select(train_language_model(docs).predict()["lang_pred"])
    ) == to_multiset([("a",)] * 2)
    untrained_model = train_language_model(docs.limit(0))
    assert to_multiset(docs.select(untrained_model.predict())) == to_multiset(
        [(("und", 0.0),)] * 2
    )


def test_rejects_too_many_language_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    docs = documents(
        spark, [(doc_id, "word", str(doc_id)) for doc_id in range(3)], LABELLED_SCHEMA
    )
    with pytest.raises(Exception, match="more than 2 language labels"):
        train_language_model(docs)

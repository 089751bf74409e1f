from __future__ import annotations

import random
import struct
from itertools import compress

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.helpers import to_multiset, make_df
from tests.llm.corpus import documents, prose, sha256
from tidewatch.llm import bpe, queries, stores
from tidewatch.llm.words import SPLIT_PATTERN, split_words


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_production_vocabulary()


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def test_token_round_trip_matches_tiktoken(spark, corpus_dir, texts, library_ids):
    expected_ids = {doc_id: library_ids(text) for doc_id, text in texts.items()}
    assert to_multiset(queries.token_round_trip(spark, corpus_dir)) == to_multiset(
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(texts[doc_id]),
        )
        for doc_id, ids in expected_ids.items()
    )


@pytest.mark.parametrize("shared_words", [0, 20])
def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, monkeypatch, vocabulary, library_ids, shared_words
):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 300)
    rng = random.Random(0)
    characters = "ab e'stl  \n\t\r\x00\x1c\x85  ß漢😀́٣9.!"
    samples = ["".join(rng.choices(characters, k=60)) for _ in range(50)]
    samples += [
        "",
        None,
        "<|endoftext|>",
        "a" * 64,
        "a" * 65,
        "!" * 50_000,
        " " * 300 + "x",
    ]
    rows = [*enumerate(samples), *[(None, prose(1, 3000).replace(" ", ""))] * 2]
    encoded_df = bpe.encode(
        documents(spark, rows), vocabulary, shared_words=shared_words
    )
    actual = encoded_df.select("*", vocabulary.decode(F.col("ids"))).collect()
    assert to_multiset(
        (doc_id, tuple(ids), decoded) for doc_id, ids, decoded in actual
    ) == to_multiset(
        (doc_id, tuple(library_ids(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_vectorized_split_matches_regex_split():
    rng = random.Random(1)
    parts = [*"'''   \n\t\xa0stmdS7٣é漢😀.\x1c", "re", "ve", "ll", "l", "r"]
    samples = [
        "".join(rng.choices(parts, k=rng.randint(0, 9))).encode() for _ in range(30_000)
    ]
    texts = pa.array([*samples, b"not \xff UTF-8"], pa.binary())
    assert split_words(texts) == split_words(texts, f"(?:{SPLIT_PATTERN})")


@pytest.mark.parametrize(("kind", "first"), [(r"\p{L}", "a"), (r"\p{N}", "1")])
def test_unicode_letter_and_number_classes_match_tiktoken(kind, first):
    characters = [
        chr(codepoint)
        for codepoint in range(0x40000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    words = split_words(
        pa.array([(first + character).encode() for character in characters])
    )
    same_class_chars = compress(characters, words.value_lengths().to_numpy() == 1)
    assert set(same_class_chars) == set(
        matcher.decode(matcher.encode_ordinary("".join(characters)))
    )


def test_unknown_ids_decode_to_replacement_character(spark, vocabulary):
    ids_df = make_df(
        spark, [(None,), ([0, None],), ([-1],), ([vocabulary.size],)], "ids array<int>"
    )
    decoded_df = ids_df.select(vocabulary.decode(F.col("ids")).cast("string"))
    assert to_multiset(decoded_df) == to_multiset(
        zip([None, "!\ufffd", "\ufffd", "\ufffd"])
    )


def test_side_table_falls_back_to_broadcast_on_unsupported_filesystem(
    spark, monkeypatch
):
    original_open_file = stores.open_file
    monkeypatch.setattr(
        stores, "open_file", lambda uri: original_open_file("unknown://store/table")
    )
    assert stores.make_side_table_loader(spark.range(3))()["id"].sort().to_pylist() == [
        0,
        1,
        2,
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})

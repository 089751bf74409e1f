"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. An n-gram vector is the element-wise product
(binding) of its letter vectors, each rotated by its position. A text's profile is the sum
(bundling) of its n-gram vectors, and a language's prototype is the sum of its training profiles.
The predicted language is the one whose prototype has the highest cosine similarity. See Joshi,
Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Neither training nor
prediction shuffles any text.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.batches import blocks, decode_utf8, to_utf8_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
BLOCK_SIZE = 1 << 20
MAX_TEXTS_PER_BLOCK = 512
NGRAMS_PER_BLOCK = 512


@dataclass(frozen=True)
class ProfileEncoder:
    """Encodes texts as profiles, ignoring case and treating non-letters as word boundaries."""

    dimensions: int = 2048
    gram_length: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 1 or self.gram_length < 2:
            raise ValueError(
                "profiles need a dimension and n-grams of two or more letters"
            )

    def bundle(self, texts: Iterable[str], group_ids: Sequence[int]) -> np.ndarray:
        """Return a matrix whose row ``i`` is the sum of the text profiles in group ``i``."""
        passages = [
            (text[start : start + BLOCK_SIZE], group_id)
            for text, group_id in zip(texts, group_ids)
            for start in range(0, len(text), BLOCK_SIZE)
        ]
        sums = np.zeros((max(group_ids) + 1, self.dimensions))
        for block in blocks(np.array([len(text) for text, _ in passages]), BLOCK_SIZE):
            self._add_passages(sums, *zip(*passages[block]))
        return sums

    def _add_passages(
        self, sums: np.ndarray, texts: Sequence[str], group_ids: Sequence[int]
    ) -> None:
        """Encode each distinct n-gram once and add it to ``sums`` via a weighted matrix product.

        An n-gram's weight is the bit length of its count, so a heavily repeated word cannot
        dominate the profile. Weights are small integers, so sums are exact in any order.
        """
        separator = " " * self.gram_length
        alphabet, symbols = _index_characters(" " + separator.join(texts) + separator)
        starts = np.flatnonzero(symbols[1:])
        ngram_ids = symbols[starts].astype(np.int64)
        for position in range(1, self.gram_length):
            ngram_ids, unique_ngrams = pd.factorize(
                ngram_ids * len(alphabet) + symbols[starts + position]
            )
        ngram_offsets = np.empty(len(unique_ngrams), np.int64)
        ngram_offsets[ngram_ids] = starts

        char_to_text = np.repeat(
            np.arange(len(texts)), [len(text) + len(separator) for text in texts]
        )
        pair_keys, counts = np.unique(
            ngram_ids * len(texts) + char_to_text[starts], return_counts=True
        )
        pair_ngrams, pair_texts = np.divmod(pair_keys, len(texts))
        pair_groups = np.asarray(group_ids)[pair_texts]
        weights = np.frexp(counts)[1]

        letter_vectors = np.stack([self.letter_vector(letter) for letter in alphabet])
        rotated = [
            np.roll(letter_vectors, position, axis=1)
            for position in range(self.gram_length)
        ]
        for block_start in range(0, len(ngram_offsets), NGRAMS_PER_BLOCK):
            offsets = ngram_offsets[block_start : block_start + NGRAMS_PER_BLOCK]
            ngram_vectors = rotated[0][symbols[offsets]]
            for position in range(1, self.gram_length):
                ngram_vectors *= rotated[position][symbols[offsets + position]]
            pair_slice = slice(
                *np.searchsorted(pair_ngrams, (block_start, block_start + len(offsets)))
            )
            row_indices, groups = pd.factorize(pair_groups[pair_slice])
            flat_indices = (
                row_indices * len(offsets) + pair_ngrams[pair_slice] - block_start
            )
            matrix = np.bincount(
                flat_indices, weights[pair_slice], len(groups) * len(offsets)
            ).astype(np.float32)
            sums[groups] += matrix.reshape(
                len(groups), len(offsets)
            ) @ ngram_vectors.astype(np.float32)

    def letter_vector(self, letter: str) -> np.ndarray:
        """Derive a letter's vector from a hash, so all tasks agree on it for any script."""
        digest = hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(
            self.dimensions // 8 + 1
        )
        bits = np.unpackbits(np.frombuffer(digest, np.uint8), count=self.dimensions)
        return bits.astype(np.int8) * 2 - 1


def _index_characters(text: str) -> tuple[list[str], np.ndarray]:
    """Return the text's alphabet (word boundary first) and each character's index into it."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    alphabet = {" ": 0}
    index_lookup = np.zeros(code_points.max() + 1, np.int32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if chr(code_point).isalpha():
            index_lookup[code_point] = alphabet.setdefault(
                chr(code_point).lower(), len(alphabet)
            )
    return list(alphabet), index_lookup[code_points]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Classifier with one unit-length prototype per language, in sorted ``languages`` order."""

    encoder: ProfileEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity between unrelated profiles."""
        return 3 / self.encoder.dimensions**0.5

    def predict(self, text_col: str = "text") -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the cosine similarity clipped to [0, 1].

        The result depends only on the text, which is never truncated. A text that is null, empty
        or has no letters gets ``und`` with score 0, as does every text if the model has no
        languages. Ties go to the language that sorts first.
        """

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            predictions = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            if self.languages:
                for block in _iter_text_blocks(texts):
                    predictions[block], scores[block] = self._nearest(texts[block])
            columns = [pa.array(predictions, pa.string()), pa.array(scores)]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        return predict_language(to_utf8_bytes(text_col))

    def _nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        profiles = _l2_normalise(
            self.encoder.bundle(decode_utf8(texts), range(len(texts)))
        )
        similarities = np.einsum("td,ld->tl", profiles, self.prototypes)
        predictions = np.array(self.languages, object)[similarities.argmax(axis=1)]
        return np.where(
            profiles.any(axis=1), predictions, UNDETERMINED
        ), similarities.max(axis=1).clip(0, 1)


def train_language_model(
    labelled_docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    encoder: ProfileEncoder = ProfileEncoder(),
) -> LanguageModel:
    """Train one prototype per language by summing the profiles of its labelled texts.

    Rows with no label or no letters are ignored, and empty input gives a model with no languages.
    Duplicate rows count each time. Each task emits one partial sum per language. Training fails
    if there are more than ``MAX_LANGUAGES`` distinct labels.
    """

    def sum_profiles_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(float)
        for batch in batches:
            for block in _iter_text_blocks(batch["text"]):
                labels = batch["lang"][block].dictionary_encode()
                sums = encoder.bundle(
                    decode_utf8(batch["text"][block]), labels.indices.to_pylist()
                )
                for lang, vector in zip(labels.dictionary.to_pylist(), sums):
                    totals[lang] += vector
                _check_language_count(len(totals))
        for lang, vector in totals.items():
            labels = pa.repeat(lang, len(vector))
            yield pa.record_batch(
                {"lang": labels, "axis": np.arange(len(vector)), "value": vector}
            )

    training_rows = labelled_docs.select(
        F.col(lang_col).cast("string"), to_utf8_bytes(text_col)
    ).toDF("lang", "text")
    components = (
        training_rows.where(F.col("lang").isNotNull())
        .mapInArrow(sum_profiles_by_language, "lang string, axis long, value double")
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .limit((MAX_LANGUAGES + 1) * encoder.dimensions)
        .collect()
    )
    vectors: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(encoder.dimensions))
    for lang, axis, value in components:
        vectors[lang][axis] = value
    _check_language_count(len(vectors))
    languages = tuple(sorted(lang for lang, vector in vectors.items() if vector.any()))
    prototypes = np.array([vectors[lang] for lang in languages]).reshape(
        -1, encoder.dimensions
    )
    return LanguageModel(encoder, languages, _l2_normalise(prototypes))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows scoring above ``min_score`` (default: ``model.chance_score``), unchanged.

    Texts with an undetermined language score 0, so they are dropped.
    """
    threshold = model.chance_score if min_score is None else min_score
    return docs.where(model.predict(text_col)["score"] > threshold)


def _iter_text_blocks(texts: pa.Array) -> Iterator[slice]:
    return blocks(pc.binary_length(texts).to_numpy(), BLOCK_SIZE, MAX_TEXTS_PER_BLOCK)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} language labels")

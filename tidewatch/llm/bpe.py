"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

A regex pre-tokenizes each text into words. Each word is encoded by an array ``aggregate`` that
repeatedly merges the lowest-ranked pair of adjacent pieces, using a literal rank map. Frequent
words are encoded once and cached for all tasks; other words are encoded once per document that
contains them. This avoids shuffling texts or tokens. Decoding concatenates each token's bytes.
"""

from __future__ import annotations

import base64
import heapq
import json
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.batches import blocks, with_memory_cleanup, to_utf8_bytes
from tidewatch.llm.stores import make_side_table_loader
from tidewatch.llm.words import SPLIT_PATTERN, split_words
from tidewatch.plans.scratch import materialize

MAX_CACHED_WORDS = 1 << 21
BLOCK_BYTES = 1 << 23
# ``encode_word`` is quadratic in word length, so longer words use a heap-based merge instead.
MAX_FOLDED_BYTES = 64
RANK_BUCKETS = 1 << 14
OFFSET_BITS = 16
NO_RANK = 1 << 31
SPLIT_TEXT_SCHEMA = "runs array<array<int>>, gaps array<int>, words array<binary>"


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A mapping from byte pieces to ranks. A rank is both the token id and the merge priority."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64-encoded piece and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(piece): int(rank) for piece, rank in lines}, pattern
        )

    @property
    def size(self) -> int:
        return max(self.ranks.values()) + 1

    def encode_word(self, word: Column) -> Column:
        """Encode a binary word as token ids. The word must be 1 to 65,535 bytes long.

        The aggregation state holds one packed integer per piece boundary: the byte offset in the
        low bits, and the rank of the next two pieces concatenated in the high bits. The minimum
        therefore identifies the leftmost pair with the lowest rank.
        """

        def apply_merges(ranks: Column, chars: Column) -> Column:
            def get_offset(boundary: Column) -> Column:
                return boundary.bitwiseAND((1 << OFFSET_BITS) - 1).cast("int")

            def get_rank(start: Column, end: Column) -> Column:
                return _let(
                    F.substring(chars, start + 1, end - start), _make_rank_lookup(ranks)
                )

            def pack_boundary(start: Column, end: Column) -> Column:
                priority = F.coalesce(get_rank(start, end), F.lit(NO_RANK))
                return F.shiftleft(priority, OFFSET_BITS) + start

            def merge_pair(state: Column, index: Column) -> Column:
                """Remove the boundary at ``index`` and re-rank only the two preceding it."""
                before, start, end, after = (
                    get_offset(F.get(state, index + i)) for i in (-2, -1, 1, 2)
                )
                merged = pack_boundary(start, after)
                tail = F.slice(state, index + 2, F.size(state))
                updated = F.array(pack_boundary(before, end), merged)
                with_prefix = F.concat(F.slice(state, 1, index - 2), updated, tail)
                return F.when(index > 1, with_prefix).otherwise(
                    F.concat(F.array(merged), tail)
                )

            def merge_best_pair(state: Column, _: Column) -> Column:
                def merge_if_ranked(best: Column) -> Column:
                    index = F.array_position(state, best).cast("int")
                    merged = _let(index, lambda i: merge_pair(state, i))
                    return F.when(best < NO_RANK << OFFSET_BITS, merged).otherwise(
                        state
                    )

                return _let(F.array_min(state), merge_if_ranked)

            def to_token_ids(state: Column) -> Column:
                ends = F.slice(state, 2, F.size(state))
                return F.transform(
                    ends, lambda end, i: get_rank(get_offset(state[i]), get_offset(end))
                )

            size = F.length(word)
            offsets = F.sequence(F.lit(0), size)
            initial = F.transform(
                offsets, lambda i: pack_boundary(i, F.when(i + 2 <= size, i + 2))
            )
            return F.aggregate(
                F.array_repeat(F.lit(0), size - 1),
                initial,
                merge_best_pair,
                to_token_ids,
            )

        chars = F.decode(word, "ISO-8859-1")
        return _let(
            self._rank_map(),
            lambda ranks: _let(chars, lambda text: apply_merges(ranks, text)),
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. A null array returns null, and unknown ids become U+FFFD."""
        pieces = {rank: piece for piece, rank in self.ranks.items()}
        return concat_pieces(ids, [pieces.get(rank) for rank in range(self.size)])

    def _rank_map(self) -> Column:
        """Build a literal rank lookup table keyed by Latin-1 strings (one character per byte).

        Spark map lookups are linear scans, so the entries are hash-bucketed into many small maps.
        """
        buckets: list[dict[str, int]] = [{} for _ in range(RANK_BUCKETS)]
        for piece, rank in self.ranks.items():
            key = piece.decode("latin-1")
            buckets[zlib.crc32(key.encode()) % RANK_BUCKETS][key] = rank
        return F.from_json(F.lit(json.dumps(buckets)), "array<map<string, int>>")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    shared_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Tokenize documents, returning one row per input row with its id and token ``ids``.

    ``shared_words`` limits the word cache loaded by each task; it affects performance but not the
    output. There are no special tokens, and ties between pairs are merged leftmost first. Null or
    empty text produces no tokens. Rows are encoded independently, so null and duplicate document
    ids pass through. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    frequent_words = _find_frequent_words(
        texts.select("text"), vocabulary.pattern, shared_words
    )
    encoded_words = frequent_words.select(
        "word", vocabulary.encode_word(F.col("word")).alias("ids")
    )
    load_cache = make_side_table_loader(encoded_words)
    pattern = vocabulary.pattern
    ranks = vocabulary.ranks

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = load_cache()
        for batch in batches:
            for block, words in _iter_word_blocks(batch["text"], pattern):
                yield _split_runs_and_gaps(words, cache, ranks).add_column(
                    0, "id", batch["id"][block]
                )

    def fill_gap(run: Column, gap: Column) -> Column:
        return F.when(gap.isNull(), run).otherwise(F.concat(run, F.col("rare")[gap]))

    uncached_ids = F.transform("words", lambda word: vocabulary.encode_word(word))
    return (
        texts.mapInArrow(
            with_memory_cleanup(split_texts),
            f"{texts.select('id').schema.toDDL()}, {SPLIT_TEXT_SCHEMA}",
        )
        .select("id", "runs", "gaps", F.explode(F.array(uncached_ids)).alias("rare"))
        .select("id", F.flatten(F.zip_with("runs", "gaps", fill_gap)))
        .toDF(id_col, "ids")
    )


def concat_pieces(ids: Column, pieces: Sequence[bytes | None]) -> Column:
    """Concatenate ``pieces[id]`` for each id in ``ids``, using U+FFFD for missing pieces.

    Casts between binary and string are lossless, and ``array_join`` copies each piece only once.
    """
    base64_pieces = [piece and base64.b64encode(piece).decode() for piece in pieces]
    lookup = F.from_json(F.lit(json.dumps(base64_pieces)), "array<binary>").cast(
        "array<string>"
    )
    parts = F.transform(ids, lambda token_id: F.get(lookup, token_id))
    return F.array_join(parts, "", "\N{REPLACEMENT CHARACTER}").cast("binary")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``body`` references it."""
    return F.aggregate(F.array().cast("array<int>"), value, lambda acc, _: acc, body)


def _make_rank_lookup(ranks: Column) -> Callable[[Column], Column]:
    return lambda piece: ranks[F.crc32(piece).bitwiseAND(RANK_BUCKETS - 1)][piece]


def _find_frequent_words(texts: DataFrame, pattern: str, most: int) -> DataFrame:
    """Return up to ``most`` of the highest-frequency words, excluding those that occur once."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_blocks = _iter_word_blocks(batch["text"], pattern)
            block_counts = pa.chunked_array(
                words.values.value_counts() for _, words in word_blocks
            )
            counts = pa.Table.from_struct_array(block_counts)
            totals = counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            yield from totals.rename_columns(["word", "n"]).to_batches()

    frequency_bucket = F.ceil(F.log2(F.sum("n")) * 16).alias("grade")
    bucketed_words = materialize(
        texts.mapInArrow(with_memory_cleanup(count_words), "word binary, n long")
        .filter(F.length("word") <= MAX_FOLDED_BYTES)
        .groupBy("word")
        .agg(frequency_bucket)
        .filter(F.col("grade") > 0)
    )
    cutoff_bucket = 0
    for bucket, count in sorted(
        bucketed_words.groupBy("grade").count().collect(), reverse=True
    ):
        most -= count
        if most < 0:
            cutoff_bucket = bucket
            break
    frequent_words = bucketed_words.filter(F.col("grade") > cutoff_bucket).select(
        "word"
    )
    return frequent_words.repartition(
        texts.sparkSession.sparkContext.defaultParallelism
    )


def _iter_word_blocks(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[slice, pa.ListArray]]:
    for block in blocks(pc.binary_length(texts).to_numpy(), BLOCK_BYTES):
        yield block, split_words(texts[block], pattern)


def _split_runs_and_gaps(
    texts: pa.ListArray, cache: pa.Table, ranks: Mapping[bytes, int]
) -> pa.RecordBatch:
    """Split each text into ``runs`` of known token ids, separated by words not yet encoded.

    ``words`` lists the text's distinct unencoded words, and ``gaps`` holds the index in ``words``
    of the word that follows each run except the last.
    """
    dict_encoded = texts.values.dictionary_encode()
    text_offsets = texts.offsets.to_numpy()
    distinct_words = dict_encoded.dictionary
    codes = dict_encoded.indices
    ids = _resolve_known_ids(distinct_words, cache, ranks).take(codes)

    gaps = np.flatnonzero(ids.is_null())
    gap_offsets = np.searchsorted(gaps, text_offsets)
    run_offsets = np.sort(np.concatenate((text_offsets, gaps)))
    runs = pa.ListArray.from_arrays(ids.offsets.take(run_offsets), ids.values)

    text_indices = np.searchsorted(text_offsets, gaps, side="right") - 1
    pairs, pair_indices = np.unique(
        text_indices << 32 | codes.to_numpy()[gaps], return_inverse=True
    )
    word_offsets = np.searchsorted(pairs >> 32, np.arange(len(text_offsets)))
    columns = {
        "runs": (gap_offsets + np.arange(len(text_offsets)), runs),
        "gaps": (
            gap_offsets,
            pa.array(pair_indices - word_offsets[text_indices], pa.int32()),
        ),
        "words": (word_offsets, distinct_words.take(pairs.astype(np.int32))),
    }
    return pa.record_batch(
        {name: pa.ListArray.from_arrays(*arrays) for name, arrays in columns.items()}
    )


def _resolve_known_ids(
    words: pa.Array, cache: pa.Table, ranks: Mapping[bytes, int]
) -> pa.ListArray:
    """Return token ids for cached words and words over ``MAX_FOLDED_BYTES``, and null otherwise."""
    # Hashing the block's few words is cheaper than hashing the whole cache for every block.
    word_indices = pc.index_in(cache["word"], words).combine_chunks()
    long_indices = np.flatnonzero(pc.binary_length(words).to_numpy() > MAX_FOLDED_BYTES)
    long_word_ids = [
        _merge_long_word(word.as_py(), ranks) for word in words.take(long_indices)
    ]
    cached_ids = cache["ids"].filter(word_indices.is_valid()).combine_chunks()
    ids = pa.concat_arrays(
        [cached_ids, pa.array([*long_word_ids, None], cached_ids.type)]
    )
    take_indices = np.full(len(words), len(ids) - 1)
    take_indices[np.concatenate((word_indices.drop_null(), long_indices))] = np.arange(
        len(ids) - 1
    )
    return ids.take(take_indices)


def _merge_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word of any length in O(n log n), with the same merge order as ``encode_word``."""
    next_offset = {start: start + 1 for start in range(len(word))}
    prev_offset = {end: start for start, end in next_offset.items()}
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int | None) -> None:
        end = next_offset.get(next_offset.get(start))
        if end is not None and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for start in next_offset:
        push_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        if next_offset.get(next_offset.get(start)) == end:
            del next_offset[next_offset[start]]
            next_offset[start], prev_offset[end] = end, start
            push_candidate(start)
            push_candidate(prev_offset.get(start))
    return [ranks[word[start:end]] for start, end in next_offset.items()]

"""Pre-tokenisation: split texts into the words within which byte-level BPE applies merges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tidewatch.llm.batches import blocks, decode_utf8, sizes_to_offsets, run_start_mask

# The split pattern used to train the public 50k byte-level vocabularies, and the contraction
# suffixes that it keeps attached to an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Letters and digits assigned after Unicode 16, which tiktoken treats as symbols.
AFTER_UNICODE_16 = (
    r"\u0558\u058B\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE\uA7CF\uA7D2\uA7D4\uA7DD-\uA7F1"
    r"\uAB6C\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DF1\U0001246F-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016ED3"
    r"\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DFFF"
    r"\U0001E6C0-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
CHARACTER_KINDS = regex.compile(
    rf"(\s)|(?![{AFTER_UNICODE_16}])(?:(\p{{L}})|(\p{{N}}))|()"
)
WHITE_SPACE = 1
BLOCK_BYTES = 1 << 18


def split_words(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return each UTF-8 text's ``pattern`` matches as bytes. ``texts`` must be non-empty."""
    if pattern != SPLIT_PATTERN:
        matches = (regex.findall(pattern, text) for text in decode_utf8(texts))
        return pa.concat_arrays(
            [pa.array([words], pa.list_(pa.binary())) for words in matches]
        )
    chunks = blocks(pc.binary_length(texts).to_numpy(), BLOCK_BYTES)
    return pa.concat_arrays(
        [_split_by_kind(list(decode_utf8(texts[chunk]))) for chunk in chunks]
    )


def _split_by_kind(texts: list[str]) -> pa.ListArray:
    """Apply ``SPLIT_PATTERN`` with vectorised operations, avoiding a Python object per word.

    A word starts wherever the character class changes. The last whitespace character before
    non-whitespace also starts a word; if it is a plain space, it prefixes the word that follows.
    """
    joined = "".join(texts)
    code_points = np.frombuffer(f"{joined}   ".encode("utf-32-le"), np.uint32)
    class_lookup = np.zeros(code_points.max() + 1, np.uint8)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        class_lookup[code_point] = CHARACTER_KINDS.match(chr(code_point)).lastindex
    char_classes = class_lookup[code_points]
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[text_offsets] = True

    is_word_start = run_start_mask(char_classes) | is_text_start
    is_last_whitespace = (
        (char_classes[:-1] == WHITE_SPACE) & is_word_start[1:] & ~is_text_start[1:]
    )
    is_word_start[:-1] |= is_last_whitespace
    is_word_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        idx = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            idx = idx[
                (code_points[idx + offset] == ord(letter))
                & ~is_text_start[idx + offset]
            ]
        is_word_start[idx + 1], is_word_start[idx + 1 + len(suffix)] = False, True

    data = f"{joined} ".encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    word_offsets = np.flatnonzero(is_word_start[: len(joined) + 1])
    buffers = [
        None,
        pa.py_buffer(byte_offsets[word_offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)

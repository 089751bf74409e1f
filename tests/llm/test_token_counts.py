from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import to_multiset
from tests.llm.corpus import documents
from tidewatch.llm.token_counts import count_tokens, list_token_files

SEPARATOR_TOKEN = 0x0101
# When adjacent, these two token IDs contain the separator's bytes at an unaligned offset.
FILLER_TOKENS = [0x0100, 0x0001]
DOC_LENGTHS = {
    "a b.bin": [0, 3, 0, 0, 41, 1, 6, 7],
    "b.bin": [5] * 30,
    "c.bin": [],
    "empty.bin": [],
}
UNTERMINATED_LENGTHS = {"a b.bin": 9, "c.bin": 20}


@pytest.mark.parametrize(
    ("dtype", "block_tokens", "through_spark"),
    [("<u2", 1, False), (">u4", 7, False), ("<u2", 8, True)],
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens, through_spark
):
    expected = []
    for name, lengths in DOC_LENGTHS.items():
        tokens = []
        tail = (
            [(UNTERMINATED_LENGTHS[name], False)]
            if name in UNTERMINATED_LENGTHS
            else []
        )
        doc_specs = [(length, True) for length in lengths] + tail
        for doc_index, (length, terminated) in enumerate(doc_specs):
            expected.append(
                (name.replace(" ", "%20"), doc_index, len(tokens), length, terminated)
            )
            tokens += (FILLER_TOKENS * length)[:length] + [SEPARATOR_TOKEN] * terminated
        (tmp_path / name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\1" * bool(tokens)
        )
    files_df = list_token_files(spark, str(tmp_path), through_spark=through_spark)
    actual = count_tokens(
        files_df.union(files_df), SEPARATOR_TOKEN, dtype, block_tokens
    ).collect()
    assert to_multiset(
        (path.rpartition("/")[2], *rest) for path, *rest in actual
    ) == to_multiset(expected)


def test_skips_rows_with_null_path_or_length(spark, tmp_path):
    path = tmp_path / "tokens.bin"
    np.array([7, SEPARATOR_TOKEN], "<u2").tofile(path)
    rows = [(str(path), 4), (None, 4), ("gone", None)]
    files_df = documents(spark, rows, "path string, length long")
    assert to_multiset(
        count_tokens(files_df, SEPARATOR_TOKEN), "n_tokens"
    ) == to_multiset([(1,)])
    assert count_tokens(files_df.limit(0), SEPARATOR_TOKEN).isEmpty()
    with pytest.raises(ValueError, match="separator"):
        count_tokens(files_df, 1 << 16)

"""Text tokenization and integer parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def split_tokens(text: Column, separator: str = " ") -> Column:
    """Split on a single-character ``separator``, dropping only trailing empty tokens.

    An empty string yields one empty token. A string containing only separators yields no tokens.
    """
    if len(separator) != 1:
        raise ValueError("the separator must be one character")
    trimmed = F.rtrim(text, F.lit(separator))
    empty_array = F.array().cast("array<string>")
    return F.when((trimmed == "") & (text != ""), empty_array).otherwise(
        F.split(trimmed, re.escape(separator), -1)
    )


def words(lines_df: DataFrame, column: str = "line") -> DataFrame:
    """Explode ``column`` into one row per space-separated ``word``, with its position ``pos``."""
    tokens = F.posexplode(split_tokens(F.col(column))).alias("pos", "word")
    return lines_df.select("*", tokens).drop(column)


def parse_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse an optionally signed integer, returning null on invalid input or overflow.

    A plain cast is not strict enough because it accepts surrounding whitespace.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))

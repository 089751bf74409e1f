from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id row word bits hash size key kept content score version start rank a.b".split()
)


def prose(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = make_df(spark, rows, schema).repartition(3)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


LONG_TEXT = "The thing of it is that the other one was with them. " * 3000
EDGE_CASE_ROWS = {
    "documents": [
        (-3, None, None, None, None),
        (1000, "", "en", None, 0),
        (1001, " \t\r\n", None, "src0", 4),
        (1002, "1234 !?", "en", "", 7),
        (1003, "Ünï 漢字 😀 it's\x1c\x85 x\n\n ", "de", "é", 18),
        (1004, "two  Words", "en", None, 10),
        (1005, "two\nWords", "en", None, 9),
        (1006, LONG_TEXT, "en", "src1", len(LONG_TEXT)),
    ],
    "pages": [
        (1000, None, None),
        (1001, "u", ""),
        (1002, "u", "<nav>only a menu</nav>"),
    ],
    "embeddings": [
        (-50, [0.0] * 64, None),
        (1000, None, 1),
        (1050, [None] + [0.1] * 63, 1),
        (1100, [float("nan")] + [0.1] * 63, 1),
        (1101, [float("-inf")] + [0.1] * 63, 1),
        *((1150 + i, [0.125] * 64, 2) for i in range(9)),
    ],
}

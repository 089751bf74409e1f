"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Words get positive scores and tags negative ones, based on how often tokens with the same feature
are content in labelled pages. A linear scan then finds the contiguous region with the highest sum.
See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). Training shuffles only per-feature counts, and extraction needs no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.batches import decode_utf8, to_utf8_bytes
from tidewatch.llm.markup import (
    BOILERPLATE_WORD,
    WORD_KINDS,
    Token,
    extract_text_blocks,
    tokenise,
)

# Prior probability that a token is content, by token kind and zone. PRIOR_TOKENS is the strength
# of the prior, as a pseudo-count of labelled tokens.
ZONES = ("inside", "unmarked", "outside")
PRIOR_CONTENT_PROBABILITIES = {
    "word": (0.99, 0.9, 0.01),
    "link": (0.1, 0.1, 0.01),
    BOILERPLATE_WORD: (0.1, 0.01, 0.01),
    "inline": (0.9, 0.9, 0.01),
    "prose": (0.9, 0.8, 0.01),
    "listing": (0.8, 0.7, 0.01),
    "menu": (0.4, 0.05, 0.01),
    "furniture": (0.4, 0.05, 0.01),
    "layout": (0.3, 0.05, 0.01),
}
PRIOR_TOKENS = 20
MAX_TAG_COST = 6.0

Weights = Mapping[tuple[str, str], float]


def label_by_markup(
    pages: DataFrame, max_pages: int = 2000, html_col: str = "html"
) -> DataFrame:
    """Return ``html`` and ``content`` for sampled pages whose markup identifies the article.

    This provides training data for ``learn_weights`` when no manual labels exist. The sample is
    up to ``max_pages`` pages with the lowest hashes, and does not depend on the partitioning.
    """

    def add_content_labels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            article_tokens = (
                [token for token in tokenise(page) if "inside" in token.feature]
                for page in decode_utf8(batch["html"])
            )
            contents = [
                "\n".join(extract_text_blocks(tokens).values())
                for tokens in article_tokens
            ]
            yield batch.append_column("content", pa.array(contents, pa.string()))

    sample_key = F.pmod(F.xxhash64("html"), F.lit(max(pages.count(), 1)))
    sample = (
        pages.select(to_utf8_bytes(html_col).alias("html"))
        .filter(sample_key < max_pages)
        .distinct()
    )
    sample = sample.orderBy(sample_key, "html").limit(max_pages)
    return sample.mapInArrow(add_content_labels, "html binary, content string").filter(
        "content != ''"
    )


def learn_weights(
    labelled_pages: DataFrame, html_col: str = "html", content_col: str = "content"
) -> Weights:
    """Learn feature weights from pages labelled with their main text, one block per line.

    A word's weight is its feature's content probability, and a tag's is the log of that
    probability. Each page is also counted with landmarks ignored, to cover pages that have none.
    Rows whose label is null or matches no block are skipped; if none remain, the priors are used.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, content_counts = Counter(), Counter()
        for batch in batches:
            for page, label in zip(
                decode_utf8(batch["html"]), decode_utf8(batch["content"])
            ):
                for use_landmarks in (True, False):
                    for token, is_content in _label_tokens(
                        tokenise(page, use_landmarks), label
                    ):
                        totals[token.feature] += token.count
                        content_counts[token.feature] += token.count * is_content
        if totals:
            columns = zip(
                *(
                    (*feature, totals[feature], content_counts[feature])
                    for feature in totals
                )
            )
            yield pa.record_batch(
                list(columns), names=["kind", "zone", "seen", "content"]
            )

    training_rows = labelled_pages.select(
        to_utf8_bytes(html_col).alias("html"),
        to_utf8_bytes(content_col).alias("content"),
    )
    partial_counts = training_rows.mapInArrow(
        count_features, "kind string, zone string, seen long, content long"
    )
    counts = {
        row[:2]: row[2:]
        for row in partial_counts.groupBy("kind", "zone").sum().collect()
    }
    weights = {}
    for kind, priors in PRIOR_CONTENT_PROBABILITIES.items():
        for zone, prior in zip(ZONES, priors):
            total, content_count = counts.get((kind, zone), (0, 0))
            probability = (content_count + PRIOR_TOKENS * prior) / (
                total + PRIOR_TOKENS
            )
            weights[kind, zone] = (
                probability
                if kind in WORD_KINDS
                else max(log(probability), -MAX_TAG_COST)
            )
    return weights


def extract_main_text(weights: Weights, html_col: str = "html") -> Column:
    """Return the text blocks overlapping the highest-scoring region, one per line in page order.

    Character references are decoded. All words are scored, then boilerplate is removed from the
    selected region. If that leaves no text, the scan is repeated without boilerplate words.

    Each page is scanned independently and in full, so other columns, duplicate rows and empty
    input need no special handling. Ties go to the earliest, shortest region. A page that is null,
    empty or entirely boilerplate gives an empty string.
    """

    def extract_region_text(tokens: list[Token]) -> str:
        region = find_best_region(
            weights[token.feature] * token.count for token in tokens
        )
        region_blocks = {
            token.block for token in tokens[region] if not token.is_furniture_word
        }
        return "\n".join(
            text
            for block, text in extract_text_blocks(tokens).items()
            if block in region_blocks
        )

    def extract_page(page: str) -> str:
        tokens = tokenise(page)
        return extract_region_text(tokens) or extract_region_text(
            [t for t in tokens if not t.is_furniture_word]
        )

    @F.arrow_udf("string")
    def extract_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_page, decode_utf8(pages)), pa.string(), size=len(pages)
        )

    return extract_pages(to_utf8_bytes(html_col))


def find_best_region(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice (Kadane's algorithm), which is empty if no score is positive."""
    best_region, best_sum = slice(0, 0), 0.0
    start, running_sum = 0, 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, index + 1)
            best_sum = running_sum
    return best_region


def _label_tokens(tokens: list[Token], label: str) -> Iterator[tuple[Token, bool]]:
    """Yield ``(token, is_content)`` pairs, or nothing if no block matches the label.

    A word is content if its block matches a line of the label, and a tag is content if it lies
    between such words. Boilerplate words are content only if they match a whole line themselves.
    """
    label_lines = {" ".join(line.split()) for line in label.split("\n")}
    content_blocks = {
        block
        for block, text in extract_text_blocks(tokens).items()
        if text in label_lines
    }
    word_indices = [
        i
        for i, token in enumerate(tokens)
        if token.text.strip() and token.block in content_blocks
    ]
    word_indices = [i for i in word_indices if not tokens[i].is_furniture_word]
    for index, token in enumerate(tokens if word_indices else ()):
        if token.is_furniture_word:
            yield token, " ".join(token.text.split()) in label_lines
        else:
            yield token, (
                token.block in content_blocks
                if token.text
                else word_indices[0] < index < word_indices[-1]
            )

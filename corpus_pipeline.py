"""From raw documents to the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema. Stage outputs are materialized as Parquet in the shared
checkpoint directory, so an executor failure recomputes at most the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tidewatch.llm import queries
from tidewatch.llm.exact_dedup import deduplicate_documents
from tidewatch.llm.language import filter_by_language_score
from tidewatch.llm.simhash import deduplicate_by_simhash
from tidewatch.plans.scratch import materialize
from tidewatch.session import build_session
from tidewatch.sinks.files import save


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match no labelled language above chance."""
    return filter_by_language_score(docs, queries.train_corpus_language_model(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id. Null counts as empty."""
    return deduplicate_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each SimHash component. Texts without words form one component."""
    return deduplicate_by_simhash(docs, **queries.SIMHASH_SETTINGS)


def mix_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each at most twice. Null counts as a separate source."""
    return queries.build_training_mix(docs, queries.word_count()).documents


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute token ids and digests for every row, including duplicates. Null text has no tokens."""
    return queries.tokenise_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_for_training),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    save(run(build_session("corpus pipeline"), args.tables), args.output)


if __name__ == "__main__":
    main()

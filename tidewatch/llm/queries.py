"""Corpus operators with their production settings, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.batches import text_or_empty
from tidewatch.llm.bpe import Vocabulary, concat_pieces, encode
from tidewatch.llm.credentials import STRONG_RULES, WEAK_RULES, find_secrets
from tidewatch.llm.curriculum import Mixture, mix_sources, assign_schedules_round_robin
from tidewatch.llm.exact_dedup import find_duplicates
from tidewatch.llm.language import LanguageModel, train_language_model
from tidewatch.llm.main_text import label_by_markup, learn_weights, extract_main_text
from tidewatch.llm.repeats import remove_repeats
from tidewatch.llm.simhash import find_near_duplicates
from tidewatch.llm.top_k import quantise, find_top_k_matches
from tidewatch.plans.scratch import materialize
from tidewatch.sources.tables import table_path

# Source weights from the start of training to the end: one decays, one ramps up late, and one
# peaks halfway. Their overall weights are 3, 1 and 2.
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 0.75, 2.0), (1.5, 2.5, 1.5))
SIMHASH_SETTINGS = {"max_distance": 2, "shingle_words": 3}
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag a deterministic 25% of documents as held out from model training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))


def train_corpus_language_model(docs: DataFrame) -> LanguageModel:
    return train_language_model(docs.filter(~is_held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir)
    prediction = train_corpus_language_model(docs).predict().alias("prediction")
    predicted = docs.select("doc_id", is_held_out().alias("held_out"), prediction)
    return predicted.select("doc_id", "held_out", "prediction.*")


def word_count() -> Column:
    return F.regexp_count(text_or_empty("text"), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def build_training_mix(docs: DataFrame, size: Column) -> Mixture:
    """Build a training mix with a budget of 1.5x the corpus, using each document at most twice."""
    schedules = assign_schedules_round_robin(docs, SCHEDULES)
    return mix_sources(docs, schedules, size, budget_ratio=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document adds to the training mix, and its first position."""
    docs = read_corpus_table(spark, data_dir)
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    mix = build_training_mix(doc_sizes, F.col("size"))
    usage = materialize(mix.sequence).groupBy("document")
    usage = usage.agg(
        F.count("*").alias("uses"), F.min("position").alias("first_position")
    )
    # Duplicate rows are indistinguishable, so split their use count as evenly as possible.
    df = doc_sizes.select(F.struct("*").alias("document")).groupBy("document").count()
    df = df.join(usage, "document", "left")
    df = df.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("repeat")
    )
    uses_per_row = F.expr("(coalesce(uses, 0) + repeat) div count")
    return df.join(
        mix.targets, F.col("document.source").eqNullSafe(F.col("source"))
    ).select(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        (uses_per_row * F.col("document.size")).alias("taken"),
        "first_position",
    )


EXACT_COPIES_SQL = r"""
    WITH normalised AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
        FROM documents)
    SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
    FROM normalised WINDOW same AS (PARTITION BY text)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_duplicates(read_corpus_table(spark, data_dir))


NEAREST_EMBEDDINGS_SQL = """
    WITH usable AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id,
               list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by quantised inner product for every 50th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    return find_top_k_matches(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using weights learned from pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    text = extract_main_text(learn_weights(label_by_markup(pages))).alias("text")
    return pages.select("page_id", "url", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strong findings, plus all findings' spans."""
    docs = read_corpus_table(spark, data_dir)
    kinds = F.lit([rule.kind for rule in STRONG_RULES + WEAK_RULES])
    label = F.concat_ws(":", "kind", "start", "end").alias("label")
    span = F.struct("start", F.array_position(kinds, F.col("kind")), label)

    def concat_sorted_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["label"], ",")

    counts = {
        f"n_{rule.kind}": F.count_if(F.col("kind") == rule.kind)
        for rule in STRONG_RULES
    }
    findings = find_secrets(docs).groupBy(F.col("doc_id").alias("found_in"))
    findings = findings.agg(
        *(count.alias(name) for name, count in counts.items()),
        concat_sorted_labels(F.when(~F.col("weak"), span)).alias("base"),
        concat_sorted_labels(span).alias("spans"),
    )
    return (
        docs.select("doc_id")
        .join(findings, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
        .fillna({**dict.fromkeys(counts, 0), "base": "", "spans": ""})
        .select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the bytes removed and kept per document by 100-byte substring deduplication."""
    cleaned = remove_repeats(read_corpus_table(spark, data_dir), min_length=100)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual BPE ranks from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def tokenise_documents(docs: DataFrame) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the ids and decoded bytes."""
    vocabulary = load_production_vocabulary()
    ids = F.col("ids")
    packed = concat_pieces(
        ids, [token.to_bytes(4, "little") for token in range(vocabulary.size)]
    )
    return encode(docs, vocabulary).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(packed, 256).alias("ids_sha256"),
        F.sha2(vocabulary.decode(ids), 256).alias("decoded_sha256"),
        ids,
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return tokenise_documents(read_corpus_table(spark, data_dir)).drop("ids")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate component."""
    components = find_near_duplicates(
        read_corpus_table(spark, data_dir), **SIMHASH_SETTINGS
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, make_df
from tests.llm.corpus import documents
from tidewatch.llm import queries
from tidewatch.llm.curriculum import mix_sources

DOC_SIZES_SCHEMA = "doc_id long, source string, tokens long"
SCHEDULES_SCHEMA = "source string, weights array<double>"


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped: dict = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_sampled_sizes_are_within_half_a_document_of_targets(
    spark, corpus_dir, corpus_duck, texts
):
    source_by_id = dict(
        corpus_duck.sql("SELECT doc_id, source FROM documents").fetchall()
    )
    sources = sorted(
        set(source_by_id.values()), key=lambda source: (source is None, source)
    )
    rows = queries.source_mix(spark, corpus_dir).collect()
    assert to_multiset((row.doc_id, row.size) for row in rows) == to_multiset(
        (doc_id, len(text.encode().split())) for doc_id, text in texts.items()
    )
    rows_by_source = {
        source: [row for row in rows if source_by_id[row.doc_id] == source]
        for source in sources
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = reference_targets(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    )
    for source, source_rows in rows_by_source.items():
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.taken in (0, row.size, 2 * row.size)
        deviation = abs(sum(row.taken for row in source_rows) - targets[source])
        assert deviation <= max(row.size for row in source_rows) / 2


def test_sequence_follows_schedules_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (i, rng.choice(["early", "late", None]), rng.randint(1, 20))
        for i in range(1500)
    ]
    weights = {"early": [2.0, 1.0, 0.0], "late": [0.0, 0.0, 4.0], None: [1.0, 1.0, 1.0]}
    docs = documents(spark, rows, DOC_SIZES_SCHEMA)
    schedules = make_df(spark, weights.items(), SCHEDULES_SCHEMA)
    sequence = mix_sources(docs, schedules, F.col("tokens"), 0.6).sequence.collect()
    single_partition_mix = mix_sources(
        docs.coalesce(1), schedules, F.col("tokens"), 0.6
    )
    assert sequence == single_partition_mix.sequence.collect()

    progress = np.linspace(0, 1, 20001)
    target = 0.2 * sum(row[2] for row in rows)
    rates = {
        source: np.interp(progress, [0, 0.5, 1], schedule)
        for source, schedule in weights.items()
    }
    demand = {
        source: target * rate.cumsum() / rate.sum() for source, rate in rates.items()
    }
    total_demand = sum(demand.values())
    sampled_tokens = Counter()
    for row in sequence:
        assert abs(sampled_tokens.total() + row.size / 2 - row.position) <= 21
        for source in weights:
            assert (
                abs(
                    sampled_tokens[source]
                    - np.interp(row.position, total_demand, demand[source])
                )
                <= 11
            )
        sampled_tokens[row.document.source] += row.size


def test_edge_case_rows_are_sampled_whole_up_to_max_epochs(spark):
    eligible_rows = [(1, "a", 5), (1, "a", 5), (None, "a", 2)]
    docs = documents(
        spark,
        [*eligible_rows, (2, "unscheduled", 9), (3, "blank", None)],
        DOC_SIZES_SCHEMA,
    )
    schedules = make_df(
        spark, [("a", [1.0, 1.0]), ("blank", [1.0, 1.0])], SCHEDULES_SCHEMA
    )
    mix = mix_sources(docs, schedules, F.col("tokens"), budget_ratio=10, max_epochs=3)
    assert mix.documents.columns == docs.columns
    assert to_multiset(mix.documents, "doc_id", "source", "tokens") == to_multiset(
        eligible_rows * 3
    )
    targets = dict(mix.targets.select("source", "target").collect())
    assert targets == {"a": 36, "unscheduled": 0, "blank": 0}


@pytest.mark.parametrize("weights", [[1.0], [1.0, -1.0], [1.0, None], None])
def test_rejects_invalid_schedules(spark, weights):
    docs = documents(spark, [(1, "a", 5)], DOC_SIZES_SCHEMA)
    with pytest.raises(ValueError, match="schedule"):
        mix_sources(
            docs, make_df(spark, [("a", weights)], SCHEDULES_SCHEMA), F.col("tokens")
        )

from __future__ import annotations

import re

from tests.helpers import to_multiset
from tests.llm.corpus import documents, sha256
from tidewatch.llm import queries
from tidewatch.llm.credentials import find_secrets

# All credentials and addresses in this file are fake test data.
FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP01" * 2
FAKE_SECRET_KEY = "MadeUp/0" * 5
STRONG_PATTERNS = [
    (
        "assign",
        r"""(?ai)(passw(?:or)?d|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        12,
    ),
    ("access", r"()(AKIA[A-Z0-9]+)", 18),
    ("hex", r"()([0-9a-f]+)", 16),
]


def reference_strong_spans(text: str) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, min_length) in enumerate(STRONG_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[2]) >= min_length
    ]
    return [label for *_, label in sorted(matches)]


def collect_findings(
    spark, samples: list[str | None], **settings
) -> list[list[tuple[str, str]]]:
    findings_df = find_secrets(
        documents(spark, enumerate(samples)), **settings
    ).orderBy("start", "kind")
    findings = [[] for _ in samples]
    for row in findings_df.collect():
        findings[row.doc_id].append(
            (row.kind, samples[row.doc_id][row.start : row.end])
        )
    return findings


def test_document_secrets_matches_regex_reference(spark, corpus_dir, texts):
    rows = queries.document_secrets(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert any(row.spans for row in rows)
    for row in rows:
        spans = reference_strong_spans(texts[row.doc_id])
        assert row.base_sha256 == sha256(",".join(spans))
        assert set(spans) <= set(row.spans.split(","))
        for kind, *_ in STRONG_PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_strong_matches_are_reported_without_pairing(spark):
    cases = {
        '😀é Api_Key\' : "0123456789abcdef"': [
            ("assign", "Api_Key' : \"0123456789abcdef"),
            ("hex", "0123456789abcdef"),
        ],
        f"x{FAKE_ACCESS_KEY_ID}x AKIASHORT": [("access", FAKE_ACCESS_KEY_ID)],
        "token=secret:madeupmadeupmadeup": [],
        "ſecret=madeupmadeupmadeup": [],
        "": [],
        None: [],
    }
    assert collect_findings(spark, list(cases)) == list(cases.values())


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    credential_pair = [("account", "user=ann"), ("password", "pwd=madeup")]
    cases = {
        f"{FAKE_ACCESS_KEY_ID} and {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("random_key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_SECRET_KEY} pwd=madeup": [],
        "user=ann host=db.example.com": [],
        "user=ann\npwd=madeup": credential_pair,
        "user=ann\r\n\r\npwd=madeup": [],
        "user=ann\n[other]\npwd=madeup": [],
        "user=ann pwd=${FROM_VAULT}": [],
        f"user=ann{' ' * 100}pwd=madeup": credential_pair,
        f"user=ann{' ' * 101}pwd=madeup": [],
        "host=db.example.com token=madeupmadeup": [
            ("host", "host=db.example.com"),
            ("assign", "token=madeupmadeup"),
        ],
        "mysql://ann:madeup@db.example.com/x": [
            ("service_url", "mysql://ann:madeup@db.example.com"),
            ("url_password", "//ann:madeup@"),
        ],
    }
    assert collect_findings(spark, list(cases), reach=100) == list(cases.values())


def test_pairs_matches_in_same_scope_at_any_distance(spark):
    filler_lines = "retries=3\n" * 2000
    password = ("password", "pwd=madeup")
    cases = {
        f"user=ann\n{filler_lines}pwd=madeup": [("account", "user=ann"), password],
        f"pwd=madeup\n{filler_lines}host=db.example.com": [
            password,
            ("host", "host=db.example.com"),
        ],
        f"user=ann\n{filler_lines}\npwd=madeup": [],
        f"user=ann\n{filler_lines}host=db.example.com": [],
        f"pwd=madeup\n{filler_lines}pwd=madeup": [],
    }
    assert collect_findings(spark, list(cases)) == list(cases.values())


def test_handles_null_ids_duplicate_rows_and_many_credentials(spark):
    rows = [(None, "user=ann pwd=madeup"), (1, "user=ann"), (1, "pwd=madeup")]
    rows += [(2, "user=ann pwd=madeup\n" * 5000)] * 2
    assert to_multiset(find_secrets(documents(spark, rows)), "doc_id") == {
        (None,): 2,
        (2,): 10_000,
    }

"""Secret scanning that links related credential components.

Strong (high-confidence) matches are always reported. Weak matches, such as a short password, a
user name or a database address, are too common to report on their own. A weak candidate is reported
only if its scope contains a complementary component: a secret for an identifier or an endpoint,
and either of those for a secret.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatch.llm.batches import decode_utf8, to_utf8_bytes
from tidewatch.plans.scratch import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
CANDIDATE_SCHEMA = (
    "kind string, role string, weak boolean, scope long, start long, end long"
)


@dataclass(frozen=True)
class CredentialRule:
    """A detection rule for one kind of credential component.

    ``pattern`` must behave identically in Python's ``re`` and RE2. The extracted value is the last
    capture group, or the whole match if there is none. A match is dropped if its value is shorter
    than ``min_length`` or does not match ``check``.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    weak: bool = False
    check: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
STRONG_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([\w+/.=-]+)",
        12,
    ),
    CredentialRule("access", IDENTIFIER, r"AKIA[A-Z0-9]+", 18),
    CredentialRule("hex", SECRET, r"[0-9a-f]{16,}"),
)
WEAK_RULES = (
    CredentialRule(
        "account",
        IDENTIFIER,
        r"(?i:user(?:_?name|[_ ]?id)?|login|(?:client|app|key)_?id|account(?:_?name|_?sid)?)"
        rf"{_ASSIGNMENT_PATTERN}([\w.@-]{{2,}})",
        weak=True,
    ),
    CredentialRule("session_key", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b", weak=True),
    CredentialRule(
        "password",
        SECRET,
        r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|account|secret)_?key)"
        rf"""{_ASSIGNMENT_PATTERN}([^\x09-\x0D\x20"',;]{{4,}})""",
        weak=True,
        check=r"(?![$<{*%])",
    ),
    CredentialRule("url_password", SECRET, r"//[\w.%-]*:([\w.%!+=~-]+)@", weak=True),
    CredentialRule(
        "random_key",
        SECRET,
        r"[A-Za-z0-9+/]{32,}={0,2}",
        weak=True,
        check=r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialRule(
        "service_url",
        ENDPOINT,
        r"\b(?:(?:postgres(?:ql)?|mysql|sqlserver|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh"
        r"|ldaps?|smtps?|s3)://|https?://(?:api\.|[\w.%-]*:[\w.%!+=~-]+@))[\w.%!+=~:@-]*\w",
        weak=True,
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.:/-]+\w)",
        3,
        weak=True,
    ),
    CredentialRule(
        "address", ENDPOINT, r"\b(?:\d{1,3}\.){3}\d{1,3}:\d{2,5}\b", weak=True
    ),
)
# A scope ends at a blank line, a horizontal rule, a code fence or an INI-style section header.
SCOPE_DELIMITER_PATTERN = re.compile(
    r"\n[ \t]*(?:(?:---+|```\w*|\[[\w .-]+\])[ \t]*)?\r?(?=\n)"
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[CredentialRule] = STRONG_RULES + WEAK_RULES,
    reach: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan documents for credentials and return one row per finding.

    The output has the document id, ``kind``, ``role``, ``start``, ``end``, ``weak`` and ``linked``.
    Spans cover the whole match, in code points with an exclusive end. Matches of the same kind are
    leftmost and non-overlapping. ``linked`` is true if the finding's scope contains a complementary
    component, at most ``reach`` characters away if ``reach`` is set. Weak candidates are reported
    only when linked, and are dropped as redundant if they end inside a strong finding with the
    same role.

    Texts are scanned in full regardless of length; null and empty texts have no findings. Findings
    from duplicate rows are deduplicated, and different texts with the same id (including null) are
    not linked to each other. Other columns are ignored. Only spans are stored and shuffled, never
    the secret values.
    """
    candidates = materialize(_find_candidates(docs, rules, id_col, text_col).distinct())
    candidates = (
        _link_in_scope(candidates)
        if reach is None
        else _link_by_proximity(candidates, reach)
    )
    return (
        candidates.where(F.col("linked") | ~F.col("weak"))
        .withColumn(id_col, F.col("document.id"))
        .select(id_col, "kind", "role", "start", "end", "weak", "linked")
    )


def _find_candidates(
    docs: DataFrame, rules: Sequence[CredentialRule], id_col: str, text_col: str
) -> DataFrame:
    doc_key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))
    texts = docs.select(
        doc_key.alias("document"), to_utf8_bytes(text_col).alias("text")
    )
    fields = StructType.fromDDL(CANDIDATE_SCHEMA)
    list_type = pa.list_(pa.struct(to_arrow_schema(fields)))
    combined_pattern = "|".join(f"(?:{rule.pattern})" for rule in rules)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Prefilter with a single combined regex to skip the many texts with no candidates.
            batch = batch.filter(
                pc.match_substring_regex(batch["text"], combined_pattern)
            )
            matches = pa.array(
                [_scan_text(text, rules) for text in decode_utf8(batch["text"])],
                list_type,
            )
            doc_keys = batch["document"].take(pc.list_parent_indices(matches))
            candidates = pa.RecordBatch.from_struct_array(matches.flatten())
            yield candidates.add_column(0, "document", doc_keys)

    return texts.mapInArrow(
        scan_batches, StructType([texts.schema["document"], *fields])
    )


def _scan_text(text: str, rules: Sequence[CredentialRule]) -> list[tuple]:
    """Return the candidates in ``text`` as tuples matching ``CANDIDATE_SCHEMA``."""
    scope_ends = [match.start() for match in SCOPE_DELIMITER_PATTERN.finditer(text)]
    strong_masks = {rule.role: bytearray(len(text)) for rule in rules}
    candidates = []
    for rule in sorted(rules, key=lambda rule: rule.weak):
        for match in re.finditer(rule.pattern, text, re.ASCII):
            value, (start, end) = match[match.lastindex or 0], match.span()
            if len(value) < rule.min_length or not re.match(rule.check, value):
                continue
            if not rule.weak:
                strong_masks[rule.role][start:end] = b"\1" * (end - start)
            elif strong_masks[rule.role][end - 1]:
                continue
            candidates.append(
                (
                    rule.kind,
                    rule.role,
                    rule.weak,
                    bisect_right(scope_ends, start),
                    start,
                    end,
                )
            )
    return candidates


def _link_in_scope(candidates: DataFrame) -> DataFrame:
    """Add ``linked``, which is true if the scope contains both a secret and another role."""
    is_secret = F.col("role") == SECRET
    linked = (F.bool_or(is_secret) & F.bool_or(~is_secret)).alias("linked")
    return candidates.join(
        candidates.groupBy("document", "scope").agg(linked), ["document", "scope"]
    )


def _link_by_proximity(candidates: DataFrame, reach: int) -> DataFrame:
    """Add ``linked``, which is true if the scope has a complementary component within ``reach``.

    The range join uses bins of about ``reach`` characters, so it stays linear even for a document
    that is one long list of credentials.
    """
    if reach < 0:
        raise ValueError("reach cannot be negative")

    def explode_bins(margin: int) -> DataFrame:
        low = F.col("start") - margin
        high = F.col("end") + margin
        bins = F.sequence(F.floor(low / (reach + 64)), F.floor(high / (reach + 64)))
        return candidates.withColumn("stretch", F.explode(bins))

    bin_keys = ["document", "scope", "stretch"]
    is_secret = F.col("role") == SECRET
    left = explode_bins(reach).withColumn("secret", ~is_secret)
    right = explode_bins(0).select(
        *bin_keys,
        is_secret.alias("secret"),
        F.col("start").alias("low"),
        F.col("end").alias("high"),
    )
    in_range = (F.col("low") <= F.col("end") + reach) & (
        F.col("start") <= F.col("high") + reach
    )
    key_conditions = [
        F.col(f"seeking.{key}") == F.col(f"offered.{key}")
        for key in (*bin_keys, "secret")
    ]
    linked = (
        left.alias("seeking")
        .join(right.alias("offered"), [*key_conditions, in_range], "semi")
        .select("document", "kind", "start")
        .distinct()
        .withColumn("linked", F.lit(True))
    )
    return candidates.join(linked, ["document", "kind", "start"], "left").fillna(
        False, "linked"
    )

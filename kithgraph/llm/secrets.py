"""Detect and redact credentials, using a trigram index as a prefilter to skip most regex evaluations.

Each rule's pattern yields a Boolean query over trigrams. The index returns candidate documents, and
only those are matched against the rule. A rule that requires no trigram is matched against all texts.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, struct

from kithgraph.llm.batches import clean_text
from kithgraph.llm.trigram_index import TrigramIndex, document_key_column
from kithgraph.llm.trigram_queries import MATCH_ALL, Query, required_trigrams
from kithgraph.operators.skew import lookup
from kithgraph.workspace import materialize, release, row_count

MASK = "[SECRET]"

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_FINDING_TYPE = pa.struct({"secrets": pa.list_(_SPAN_TYPE), "redacted": pa.string()})
_FINDING_DDL = "secrets ARRAY<STRUCT<kind STRING, start INT, end INT>>, redacted STRING"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports capture ``group`` as a secret if it has at least ``min_length`` characters.

    Matches are leftmost and non-overlapping. With ``whole_match``, the span covers the entire match,
    such as a name and its value. Character classes and case-insensitive matching cover ASCII only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @cached_property
    def _compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self._compiled.finditer(text):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The base rules, plus the published formats of private keys, service tokens and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url", r"://[^\s:/@]+:([^\s/@]+)@", group=1, min_length=4),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: TrigramIndex | None = None,
) -> DataFrame:
    """Add or replace ``secrets``: an array of ``kind, start, end``, in code points, end exclusive.

    Spans are sorted by start and then by rule order, and spans from different rules may overlap. Pass
    a prebuilt ``index`` of these documents to try new rules without rebuilding it. Texts are searched
    in full; null and empty texts have no secrets. Each row is matched on its own text, even if its id is
    null or duplicated, and other columns pass through. Empty input gives empty output.
    """
    return _verify_candidates(docs.drop("secrets"), rules, index, None).select(
        "record.*", "finding.secrets"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: TrigramIndex | None = None,
    mask: str = MASK,
) -> DataFrame:
    """Replace the spans that :func:`find_secrets` detects in ``text`` with ``mask``, keeping all rows and columns.

    Overlapping spans share one mask. Null texts and texts without secrets are unchanged.
    """
    record = col("record").withField(
        "text", coalesce("finding.redacted", "record.text")
    )
    return (
        _verify_candidates(docs, rules, index, mask)
        .select(record.alias("record"))
        .select("record.*")
    )


def _verify_candidates(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    index: TrigramIndex | None,
    mask: str | None,
) -> DataFrame:
    """Match each row against the rules that the index could not exclude, and return ``record, finding``."""
    queries = [required_trigrams(rule.pattern) for rule in rules]
    indexed_rule_ids = [
        rule_id for rule_id, query in enumerate(queries) if query != MATCH_ALL
    ]
    unindexed_rule_ids = [
        rule_id for rule_id, query in enumerate(queries) if query == MATCH_ALL
    ]

    def scan_text(text: str, hits: list[int] | None) -> dict:
        candidate_rule_ids = unindexed_rule_ids + [
            indexed_rule_ids[hit] for hit in hits or []
        ]
        spans = sorted(
            (start, rule_id, end)
            for rule_id in candidate_rule_ids
            for start, end in rules[rule_id].spans(text)
        )
        return {
            "secrets": [
                (rules[rule_id].kind, start, end) for start, rule_id, end in spans
            ],
            "redacted": (
                _mask_spans(text, spans, mask) if spans and mask is not None else None
            ),
        }

    @arrow_udf(_FINDING_DDL)
    def verify(texts: pa.Array, hits: pa.Array) -> pa.Array:
        return pa.array(
            [
                scan_text(text.as_py(), row_hits.as_py())
                for text, row_hits in zip(texts, hits)
            ],
            _FINDING_TYPE,
        )

    keyed_records = docs.select(
        document_key_column().alias("key"), struct("*").alias("record")
    )
    if indexed_rule_ids:
        candidates = _find_candidates(
            docs, index, [queries[rule_id] for rule_id in indexed_rule_ids]
        )
        keyed_records = lookup(
            keyed_records, candidates, "key", "left", row_count(candidates)
        )
    else:
        keyed_records = keyed_records.withColumn("queries", array().cast("array<int>"))
    return keyed_records.select(
        "record", verify(clean_text("record.text"), "queries").alias("finding")
    )


def _find_candidates(
    docs: DataFrame, index: TrigramIndex | None, queries: list[Query]
) -> DataFrame:
    if index is not None:
        return materialize(index.search(queries))
    temp_index = TrigramIndex.build(docs)
    candidates = materialize(temp_index.search(queries))
    release(temp_index.rows)
    return candidates


def _mask_spans(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    parts, cursor = [], 0
    for start, _, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

"""Tests for secret detection and redaction. Every credential in this file is made up for the tests."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm import queries
from kithgraph.llm.secrets import (
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from kithgraph.llm.trigram_index import TrigramIndex
from kithgraph.llm.trigram_queries import MATCH_ALL, required_trigrams
from tests.llm.corpora import (
    conflicting_columns_preserved,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import stored_rows

HEX = "0123456789abcdef" * 2
TEXTS = [
    f'\U0001f600 TOKEN = "{HEX}" and Api_Key:abcdefgh',
    "password=short secret='long/enough+1' passwd\t=notthisone",
    "token=token: abcdefghij and to\u212aen=abcdefghij",
    f"AKIA{'Z' * 11} AKIA{'7' * 12} akia{'z' * 16} {HEX[1:]} {HEX.upper()}",
    f"ghp_{'x' * 36} xoxb-{'1' * 12} https://ann:open-sesame@example.org",
    "-----BEGIN TEST PRIVATE KEY-----\nbm90IGEga2V5\n-----END TEST PRIVATE KEY-----",
    f"eyJ{'h' * 9}.eyJ{'p' * 9}.{'s' * 9}",
    "plain words " * 30_000 + "apikey=at-the-very-end",
]
ROWS = [(doc_id, text, None, None) for doc_id, text in enumerate(TEXTS)]
ROWS += [
    (0, "the same id, but clean", None, None),
    (None, TEXTS[1], None, None),
    *edge_case_rows(),
]


def base_spans(text: str, group: int = 2) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = [
        match
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    candidates = [
        ("assign", 8, [match.span(group) for match in assignments]),
        ("access", 16, [match.span() for match in re.finditer("AKIA[A-Z0-9]+", text)]),
        ("hex", 32, [match.span() for match in re.finditer("[0-9a-f]+", text)]),
    ]
    spans = [
        (kind, start, end)
        for kind, min_length, offsets in candidates
        for start, end in offsets
        if end - start >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(query, text: str) -> bool:
    if isinstance(query, bytes):
        return query in text.encode().lower()
    return (all if query.every else any)(
        matches_query(part, text) for part in query.parts
    )


PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "ab",
            "abc",
            "Kél",
            "[ab]",
            "[a-c]",
            "[^a]",
            ".",
            r"\d",
            "(?i:xy)",
            "(?u:(?i:k))",
        ]
    ),
    lambda parts: st.one_of(
        st.lists(parts, min_size=2, max_size=4).map("".join),
        st.lists(parts, min_size=2, max_size=3).map(
            lambda options: f"({'|'.join(options)})"
        ),
        st.tuples(parts, st.sampled_from(["?", "{0,2}", "{2}", "{1,2}", "{4,5}"])).map(
            "(?:{0[0]}){0[1]}".format
        ),
    ),
    max_leaves=7,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert matches_query(required_trigrams(pattern), text)


def test_extracts_required_trigrams_from_pattern():
    assert set(required_trigrams("AKIA[A-Z]+").trigrams()) == {b"aki", b"kia"}
    or_query = required_trigrams("(?i)(secret|api_?key)=.+")
    assert (
        matches_query(or_query, "APIKEY=")
        and matches_query(or_query, "secret=")
        and not matches_query(or_query, "secret key=")
    )
    assert [
        rule.kind
        for rule in DEFAULT_RULES
        if required_trigrams(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert required_trigrams("abc|x") == required_trigrams("(abc)*") == MATCH_ALL


@pytest.mark.parametrize("plan", ["spark", "as_if_large"])
def test_indexed_search_matches_full_scan(spark, plan, request):
    request.getfixturevalue(plan)
    input_rows = ROWS + [(100 + i, f"secret={i:08}", None, None) for i in range(20)]
    rows = find_secrets(
        with_conflicting_columns(documents(spark, input_rows), "secrets")
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        input_rows
    ) and conflicting_columns_preserved(rows)
    for row in rows:
        expected_spans = {
            (rule.kind, *span)
            for rule in DEFAULT_RULES
            for span in rule.spans(row.text or "")
        }
        assert set(map(tuple, row.secrets)) == expected_spans
        assert [
            span for span in row.secrets if span.kind in ("assign", "access", "hex")
        ] == base_spans(row.text or "")
    assert {span.kind for row in rows for span in row.secrets} == {
        rule.kind for rule in DEFAULT_RULES
    }


def test_saved_index_returns_only_candidates_and_supports_new_rules(spark, tmp_path):
    text_expr = "concat('pin ', id, if(id % 7 = 0, ' due', 'du')) AS text"
    docs = spark.range(0, 1000, 1, 2).selectExpr("id AS doc_id", text_expr)
    TrigramIndex.build(docs, str(tmp_path / "index"))
    index = TrigramIndex.load(spark, str(tmp_path / "index"))
    assert (
        index.search([required_trigrams("due"), required_trigrams("upi")]).count()
        == 143
    )
    matched_df = find_secrets(
        docs, [SecretRule("pin", r"pin (\d+) due", group=1)], index
    ).where("size(secrets) > 0")
    assert sorted(row.doc_id for row in matched_df.collect()) == list(range(0, 1000, 7))
    assert (
        find_secrets(docs, [SecretRule("digits", r"\d{3}")])
        .where("size(secrets) > 0")
        .count()
        == 900
    )


def test_redaction_masks_only_secrets(spark):
    input_rows = [ROWS[0], (1, None), (2, "nothing here")]
    redacted_df = redact_secrets(documents(spark, input_rows))
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        '\U0001f600 TOKEN = "[SECRET]" and Api_Key:[SECRET]',
        None,
        "nothing here",
    ]
    assert redact_secrets(documents(spark, [])).collect() == []


def test_query_reports_counts_and_digest_of_base_spans(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, medium_dir).collect()
    }
    for doc_id, text, *_ in stored_rows(medium_dir, "documents"):
        spans = base_spans(text, group=0)
        kind_counts = Counter(span[0] for span in spans)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        assert rows_by_id[doc_id][1:] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            serialized,
        )


def test_query_starts_assignment_span_at_key_name(spark, tmp_path):
    rows = [(1, f"\U0001f600 token={HEX} password=short"), (2, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spans_df = queries.secret_spans(spark, str(tmp_path)).drop("base_sha256")
    assert sorted(spans_df.collect()) == [
        (1, 1, 0, 1, "assign:2:40,hex:8:40"),
        (2, 0, 0, 0, ""),
    ]

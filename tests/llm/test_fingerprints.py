import base64
import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
import xxhash

from kithgraph.llm import queries
from kithgraph.llm.fingerprints import Fingerprinter, fit_lexicon
from tests.llm.corpora import (
    conflicting_columns_preserved,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, stored_rows

TEXTS = [random_text(random.Random(seed), 120) for seed in range(200)]
DOC_FREQUENCIES = Counter(term for text in TEXTS for term in set(text.split()))
MID_FREQUENCY_TERMS = {
    term for term, count in DOC_FREQUENCIES.items() if 4 <= count <= 20
}


def term_hash(term: str) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(term.encode()), signed=True)


@pytest.fixture(scope="module")
def fingerprinter(spark):
    return Fingerprinter(
        fit_lexicon(documents(spark, list(enumerate(TEXTS))), max_idf=math.log(50))
    )


def compute_fingerprints(spark, fingerprinter, texts):
    return [
        row.fingerprint
        for row in sorted(
            fingerprinter.add(documents(spark, list(enumerate(texts)))).collect()
        )
    ]


def compute_similarities(spark, fingerprinter, left_texts, right_texts):
    pairs = list(
        zip(
            compute_fingerprints(spark, fingerprinter, left_texts),
            compute_fingerprints(spark, fingerprinter, right_texts),
        )
    )
    return np.ravel(
        spark.createDataFrame(pairs, ["a", "b"])
        .select(fingerprinter.likeness("a", "b"))
        .collect()
    )


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def test_first_signature_hashes_sorted_lexicon_terms(spark, fingerprinter):
    assert to_multiset(fingerprinter.lexicon) == Counter(
        (term_hash(term), DOC_FREQUENCIES[term]) for term in MID_FREQUENCY_TERMS
    )
    for text, fingerprint in zip(
        TEXTS, compute_fingerprints(spark, fingerprinter, TEXTS)
    ):
        term_hashes = np.array(
            sorted(map(term_hash, MID_FREQUENCY_TERMS & set(text.split())))
        )
        first_signature, *other_signatures = fingerprint.split(":")
        assert (
            base64.b64decode(f"{first_signature}=")
            == xxhash.xxh3_64_digest(term_hashes)
            and len(other_signatures) == 63
        )


def test_fingerprint_ignores_order_case_and_out_of_lexicon_terms(spark, fingerprinter):
    reworded = ", ".join(reversed(TEXTS[0].upper().split())) + " ka neverseen!"
    original, variant, short_a, short_b = compute_fingerprints(
        spark, fingerprinter, [TEXTS[0], reworded, "ka ta", "ka na"]
    )
    assert original == variant and short_a != short_b


@pytest.mark.parametrize(
    "replaced, tolerance", [(0, 0), (4, 0.05), (40, 0.05), (120, 0.02)]
)
def test_similarity_approximates_jaccard(spark, fingerprinter, replaced, tolerance):
    edited_texts = [
        " ".join(TEXTS[n].split()[replaced:] + TEXTS[n + 100].split()[:replaced])
        for n in range(100)
    ]
    expected = [
        jaccard(
            MID_FREQUENCY_TERMS & set(text.split()),
            MID_FREQUENCY_TERMS & set(edited.split()),
        )
        for text, edited in zip(TEXTS, edited_texts)
    ]
    errors = (
        compute_similarities(spark, fingerprinter, TEXTS[:100], edited_texts) - expected
    )
    assert abs(errors.mean()) <= tolerance and np.abs(errors).mean() <= 3 * tolerance


@pytest.mark.parametrize("words", [30, 300, 1500])
def test_similarity_is_independent_of_text_length(spark, fingerprinter, words):
    def make_texts(start: int) -> list[str]:
        return [
            " ".join(f"w{doc_id}x{pos}" for pos in range(start, start + words))
            for doc_id in range(100)
        ]

    assert compute_similarities(
        spark, fingerprinter, make_texts(0), make_texts(words // 3)
    ).mean() == pytest.approx(0.5, abs=0.1)


def test_heavily_duplicated_text_still_matches_near_duplicates(spark, fingerprinter):
    docs = documents(spark, list(enumerate(TEXTS + [TEXTS[0]] * 100)))
    skewed_fingerprinter = Fingerprinter(fit_lexicon(docs, max_idf=math.log(50)))
    edited_texts = [
        " ".join(TEXTS[0].split()[:80] + text.split()[:40]) for text in TEXTS[1:]
    ]
    assert (
        compute_similarities(
            spark, skewed_fingerprinter, [TEXTS[0]] * len(edited_texts), edited_texts
        ).mean()
        > 0.3
    )
    assert to_multiset(skewed_fingerprinter.lexicon) == to_multiset(
        fingerprinter.lexicon
    )


@pytest.mark.parametrize("max_sent_terms", [10**6, 0])
def test_texts_are_comparable_across_min_terms_boundary(
    spark, fingerprinter, max_sent_terms
):
    sampled_terms = [
        random.Random(seed).sample(sorted(MID_FREQUENCY_TERMS), 5)
        for seed in range(100)
    ]
    # Synthetic terms that do not appear in any lexicon.
    unknown_terms = [f"unlisted{i}" for i in range(60)]
    below_min, at_min = (
        [" ".join(terms[:count] + unknown_terms) for terms in sampled_terms]
        for count in (4, 5)
    )
    similarities = compute_similarities(
        spark, replace(fingerprinter, max_sent_terms=max_sent_terms), below_min, at_min
    )
    assert similarities.mean() == pytest.approx(4 / 5, abs=0.1)


@pytest.mark.parametrize(
    "setting", [{"signatures": 1}, {"least_share": 0}, {"least_share": 1}]
)
def test_rejects_invalid_subset_settings(fingerprinter, setting):
    with pytest.raises(ValueError):
        replace(fingerprinter, **setting)


def test_broadcast_and_joined_lexicons_agree_on_edge_cases(spark, fingerprinter):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(TEXTS[:20]), *edge_case_rows()]), "fingerprint"
    )
    broadcast_rows, joined_rows = (
        variant.add(docs).collect()
        for variant in (fingerprinter, replace(fingerprinter, max_sent_terms=0))
    )
    assert len(broadcast_rows) == 20 + len(
        edge_case_rows()
    ) and conflicting_columns_preserved(broadcast_rows + joined_rows)
    broadcast_counts, joined_counts = (
        Counter((*row[:4], row.fingerprint) for row in rows)
        for rows in (broadcast_rows, joined_rows)
    )
    assert broadcast_counts == joined_counts
    (blank,) = {
        row.fingerprint for row in broadcast_rows if not (row.text or "").strip()
    }
    pairs_df = spark.createDataFrame(
        [
            (blank, blank),
            (blank, broadcast_rows[0].fingerprint),
            (blank, None),
            (None, None),
        ],
        ["a", "b"],
    )
    assert [
        row[0] for row in pairs_df.select(fingerprinter.likeness("a", "b")).collect()
    ] == [1, 0, None, None]
    assert Fingerprinter(fit_lexicon(docs.limit(0))).add(docs.limit(0)).collect() == []


def test_query_returns_same_fingerprint_for_identical_texts(spark, sample_dir):
    fingerprints_by_id = dict(
        queries.document_fingerprints(spark, sample_dir).collect()
    )
    pairs = {
        (text, fingerprints_by_id[doc_id])
        for doc_id, text, *_ in stored_rows(sample_dir, "documents")
    }
    assert len(pairs) == len({text for text, _ in pairs}) < len(fingerprints_by_id)

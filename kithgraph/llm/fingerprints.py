"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

The lexicon contains the terms with mid-range document frequency. A signature is the hash of a text's
sorted, distinct lexicon terms, which makes it robust to reordering, typos and changes to common words.
A fingerprint consists of one signature for the full lexicon plus signatures for progressively smaller
random subsets. An edit only changes the signatures whose subsets contain an affected term, so the number
of matching signatures measures the similarity of two texts' term sets.
"""

from __future__ import annotations

import math
import string
from binascii import b2a_base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    arrow_udf,
    col,
    collect_list,
    equal_null,
    explode,
    isnotnull,
    least,
    lit,
    sort_array,
    split,
    when,
    xxhash64,
    zip_with,
)

from kithgraph.llm.batches import (
    TokenizedTexts,
    clean_text,
    flatten_lists,
    to_list_array,
    apply_text_udf,
    find_sorted_indices,
    splitmix64,
    hash_strings,
    iter_text_slices,
)
from kithgraph.llm.records import to_keyed_records, stored
from kithgraph.operators.skew import lookup
from kithgraph.workspace import row_count

# Placeholder signature for a text with no terms in a subset.
_NO_TERMS = "-"
_SEPARATOR = ":"
# Length of a 64-bit hash in unpadded Base64.
_SIGNATURE_CHARS = 11
_EDGE_PUNCTUATION = string.punctuation + "«»¡¿‘’“”„…"


def fit_lexicon(
    docs: DataFrame, min_idf: float = math.log(10), max_idf: float = math.log(5000)
) -> DataFrame:
    """Return materialized ``term, documents`` rows for hashed terms with IDF in ``[min_idf, max_idf]``.

    Terms are lowercased words stripped of leading and trailing punctuation. IDF is ``ln(texts / documents)``
    over distinct texts, so duplicates do not inflate document frequencies. Terms found in only one text are
    excluded. For any corpus size, the lexicon has at most ``exp(max_idf)`` times the terms of an average document.
    """
    texts, num_texts = _deduplicate_texts(docs)
    counts = texts.mapInArrow(
        _count_document_frequencies, "term BIGINT, documents BIGINT"
    )
    totals = counts.groupBy("term").agg(F.sum("documents").alias("documents"))
    min_doc_freq, max_doc_freq = (
        round(num_texts * math.exp(-idf), 6) for idf in (max_idf, min_idf)
    )
    return stored(
        totals.where(col("documents").between(max(2, min_doc_freq), max_doc_freq))
    )


@dataclass(frozen=True)
class Fingerprinter:
    """Computes ``signatures`` hashes per text, sampling the lexicon at rates from 1 down to ``least_share``.

    Every text gets signatures of its lexicon terms, so any two fingerprints are comparable. A text with
    fewer than ``min_terms`` lexicon terms could collide with unrelated texts, so it gets a second set of
    signatures computed from all its terms. A lexicon of up to ``max_sent_terms`` terms is shipped to the
    tasks to avoid a shuffle; a larger one is joined, with the same result.
    """

    lexicon: DataFrame
    signatures: int = 64
    least_share: float = 1 / 8192
    min_terms: int = 5
    seed: int = 0
    max_sent_terms: int = 4_000_000

    def __post_init__(self):
        if self.signatures < 2 or not 0 < self.least_share < 1:
            raise ValueError(
                "signatures must be at least 2, and least_share between 0 and 1"
            )

    def add(
        self, docs: DataFrame, text: str = "text", output: str = "fingerprint"
    ) -> DataFrame:
        """Add or replace a column with the fingerprint of each full text, as colon-separated signatures.

        Identical texts have identical fingerprints; null, empty and blank texts all share one. All rows and
        other columns are preserved, including nulls and duplicates. Empty input gives empty output.
        """
        signer = _Signer(
            np.geomspace(1, self.least_share, self.signatures),
            self.seed,
            self.min_terms,
        )
        if row_count(self.lexicon) > self.max_sent_terms:
            return self._joined(docs, text, output, signer)
        lexicon = np.sort(self.lexicon.select("term").toArrow()["term"].to_numpy())

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            terms, hashes = _extract_sorted_terms(texts)
            matched = terms.where(
                (find_sorted_indices(lexicon, hashes) >= 0)[terms.codes]
            )
            return signer(
                hashes,
                matched.codes,
                matched.offsets,
                to_list_array(hashes[terms.codes], terms.offsets),
            )

        return docs.withColumn(
            output, apply_text_udf(compute_fingerprints, "STRING", text)
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of the term sets behind two fingerprints.

        A signature matches if its subset is large enough to include a shared term and small enough to
        exclude all differing terms. Subset sizes are evenly spaced on a log scale, so the expected number
        of matches is ``ln(all terms / differing terms)`` divided by the step. This holds for texts with far
        fewer than ``1 / least_share`` terms. Returns 1 for equal fingerprints and null if either is null.

        Uses the all-term signatures when both texts have them, and the lexicon signatures otherwise.
        """
        left_sigs = split(left, _SEPARATOR)
        right_sigs = split(right, _SEPARATOR)
        both_have_fallback = (
            least(array_size(left_sigs), array_size(right_sigs)) > self.signatures
        )
        start = when(both_have_fallback, self.signatures + 1).otherwise(1)
        matches = zip_with(
            F.slice(left_sigs, start, self.signatures),
            F.slice(right_sigs, start, self.signatures),
            lambda x, y: (x == y) & (x != _NO_TERMS),
        )
        step = min(1.0, -math.log(self.least_share) / (self.signatures - 1))
        # The match count is approximately Poisson, for which this estimator is unbiased, unlike exp(-step * count).
        estimate = 1 - F.pow(lit(1 - step), array_size(array_remove(matches, False)))
        return when(equal_null(left, right) & isnotnull(left), 1.0).otherwise(estimate)

    def _joined(
        self, docs: DataFrame, text: str, output: str, signer: _Signer
    ) -> DataFrame:
        def hash_terms(texts: pa.Array) -> pa.Array:
            terms, hashes = _extract_sorted_terms(texts)
            return to_list_array(hashes[terms.codes], terms.offsets)

        def compute_fingerprints(matched: pa.Array, terms: pa.Array) -> pa.Array:
            hashes, offsets = flatten_lists(matched)
            return signer(hashes, np.arange(len(hashes)), offsets, terms)

        rows = to_keyed_records(docs.drop(output))
        term_hashes = apply_text_udf(hash_terms, "ARRAY<BIGINT>", col("record")[text])
        terms = stored(rows.select("key", term_hashes.alias("terms")))
        matched = lookup(
            terms.select("key", explode("terms").alias("term")),
            self.lexicon,
            "term",
            "left_semi",
        )
        matched = matched.groupBy("key").agg(
            sort_array(collect_list("term")).alias("listed")
        )
        fingerprint = arrow_udf(compute_fingerprints, "STRING")("listed", "terms")
        fingerprints = terms.join(matched, "key", "left").select(
            "key", fingerprint.alias("signed")
        )
        return rows.join(fingerprints, "key").select(
            "record.*", col("signed").alias(output)
        )


@dataclass(frozen=True)
class _Signer:
    shares: np.ndarray
    seed: int
    min_terms: int

    def __call__(
        self,
        hashes: np.ndarray,
        codes: np.ndarray,
        offsets: np.ndarray,
        all_terms: pa.Array,
    ) -> pa.Array:
        """Compute fingerprints from each text's sorted lexicon terms: ``hashes[codes]`` split at ``offsets``."""
        sigs = self._signatures(hashes, codes, offsets)
        is_short = np.diff(offsets) < self.min_terms
        terms, term_offsets = flatten_lists(all_terms.filter(is_short))
        fallback = self._signatures(terms, np.arange(len(terms)), term_offsets)
        return pc.replace_with_mask(
            sigs,
            is_short,
            pc.binary_join_element_wise(sigs.filter(is_short), fallback, _SEPARATOR),
        )

    def _signatures(
        self, hashes: np.ndarray, codes: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        columns, no_terms = [], _NO_TERMS.encode()
        for subset, fraction in enumerate(self.shares):
            salt = np.uint64(xxhash.xxh3_64_intdigest(f"{self.seed} {subset}".encode()))
            sampled = np.flatnonzero(
                (splitmix64(hashes.view(np.uint64) ^ salt) / 2.0**64 <= fraction)[codes]
            )
            data, byte_offsets = (
                hashes[codes[sampled]].tobytes(),
                (8 * np.searchsorted(sampled, offsets)).tolist(),
            )
            columns.append(
                [
                    (
                        b2a_base64(xxhash.xxh3_64_digest(data[a:b], subset))[
                            :_SIGNATURE_CHARS
                        ]
                        if a < b
                        else no_terms
                    )
                    for a, b in pairwise(byte_offsets)
                ]
            )
        return pa.array(map(_SEPARATOR.encode().join, zip(*columns)), pa.string())


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts and their count. Only duplicated texts are shuffled."""
    texts = docs.select(clean_text("text").alias("text")).withColumn(
        "digest", xxhash64("text")
    )
    dupes = stored(texts.groupBy("digest").count().where("count > 1"))
    unique_texts, duplicated_texts = (
        lookup(texts, dupes, "digest", how, row_count(dupes)).select("text")
        for how in ("left_anti", "left_semi")
    )
    (num_duplicates,) = dupes.selectExpr("zeroifnull(sum(count - 1))").first()
    return (
        unique_texts.union(duplicated_texts.distinct()),
        docs.count() - num_duplicates,
    )


def _extract_terms(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.of(pc.utf8_lower(texts))
    return words.respelled(pc.utf8_trim(words.vocabulary, _EDGE_PUNCTUATION))


def _extract_sorted_terms(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return each text's distinct terms sorted by hash, along with the vocabulary's hashes."""
    terms = _extract_terms(texts)
    hashes = hash_strings(terms.vocabulary).view(np.int64)
    order = np.argsort(hashes)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return (
        TokenizedTexts(
            terms.vocabulary.take(order), ranks[terms.codes], terms.offsets
        ).once_each(),
        hashes[order],
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            terms = _extract_terms(batch["text"][text_slice]).once_each()
            hashes = hash_strings(terms.vocabulary).view(np.int64)
            yield pa.record_batch({"term": hashes, "documents": terms.frequencies})

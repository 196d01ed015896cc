"""Feature extraction for the quality classifier's two views: content (words) and page (layout and metadata).

Each view is a vector of ``NUM_CONTINUOUS_FEATURES`` continuous features followed by hashed indicators.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, pmod

from kithgraph.llm.batches import (
    TokenizedTexts,
    matrix_to_lists,
    apply_text_udf,
    segment_sums,
    hash_strings,
    to_struct_array,
    get_utf8_buffers,
)

NUM_CONTINUOUS_FEATURES = 10
NUM_INDICATOR_FEATURES = 48
VIEWS = ("content", "page")

_PUNCTUATION = ".,;:?\"'()"
_SENTENCE_ENDS = '.?!"'
# Characters whose density describes a page's layout: sentences, clauses, spacing, menus and markup.
_LAYOUT_CHAR_GROUPS = (b".?", b",;:", b" \t", b"|/>", b"!#$%&*<=@^_{}~")


def build_document_views(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return ``doc_id, content, page``. The page view holds layout features and the hashed ``metadata_cols``."""
    features = apply_text_udf(
        _extract_features, "content ARRAY<FLOAT>, layout ARRAY<FLOAT>"
    )
    hash_buckets = array(
        *(
            pmod(F.hash(lit(name), name), lit(NUM_INDICATOR_FEATURES))
            for name in metadata_cols
        )
    )
    features_df = docs.select(
        "doc_id",
        features.alias("measured"),
        hash_buckets.cast("array<int>").alias("slots"),
    )
    indicators = f"transform(sequence(0, {NUM_INDICATOR_FEATURES - 1}), slot -> float(array_contains(slots, slot)))"
    return features_df.selectExpr(
        "doc_id", "measured.content", f"concat(measured.layout, {indicators}) AS page"
    )


def _extract_features(texts: pa.Array) -> pa.StructArray:
    return to_struct_array(
        content=matrix_to_lists(_extract_content_features(texts)),
        layout=matrix_to_lists(_extract_layout_features(texts)),
    )


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    """Compute word shape, lexical diversity and repetition features, plus a hashed bag of words."""
    words = TokenizedTexts.of(texts)
    word_counts = np.maximum(words.lengths, 1)
    doc_indices = words.owners
    token_ids = words.codes
    trimmed_vocab = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    word_lengths = pc.utf8_length(trimmed_vocab).to_numpy()

    def repetition_rate(lag: int) -> np.ndarray:
        is_repeat = (token_ids[lag:] == token_ids[:-lag]) & (
            doc_indices[lag:] == doc_indices[:-lag]
        )
        return (
            np.bincount(doc_indices[lag:][is_repeat], minlength=len(texts))
            / word_counts
        )

    shape_masks = [
        predicate(trimmed_vocab)
        for predicate in (
            pc.utf8_is_alpha,
            pc.utf8_is_upper,
            pc.utf8_is_title,
            pc.utf8_is_numeric,
        )
    ]
    word_features = [
        word_lengths,
        word_lengths <= 3,
        *(mask.to_numpy(zero_copy_only=False) for mask in shape_masks),
    ]
    distinct_counts = words.once_each().lengths
    features = [
        *(words.totals(values) / word_counts for values in word_features),
        distinct_counts / word_counts,
        np.log1p(distinct_counts) / np.log1p(word_counts),
        repetition_rate(1),
        repetition_rate(2),
    ]
    hash_buckets = (
        hash_strings(pc.utf8_lower(trimmed_vocab)) % NUM_INDICATOR_FEATURES
    ).astype(np.int64)
    bag_of_words = np.bincount(
        doc_indices * NUM_INDICATOR_FEATURES + hash_buckets[token_ids],
        minlength=len(texts) * NUM_INDICATOR_FEATURES,
    )
    return np.column_stack(
        [
            *features,
            np.sqrt(
                bag_of_words.reshape(-1, NUM_INDICATOR_FEATURES) / word_counts[:, None]
            ),
        ]
    ).astype(np.float32)


def _extract_layout_features(texts: pa.Array) -> np.ndarray:
    """Compute vocabulary-independent features: text size, line statistics and character group densities."""
    data, offsets = get_utf8_buffers(texts)
    text_sizes = np.maximum(np.diff(offsets), 1)
    raw_lines = pc.split_pattern(texts, "\n")
    lines = TokenizedTexts.from_parts(
        pc.ascii_trim_whitespace(raw_lines.flatten()), raw_lines.offsets.to_numpy()
    )
    line_counts = np.maximum(lines.lengths, 1)
    distinct_lines = lines.once_each()
    line_sizes = pc.binary_length(lines.vocabulary).to_numpy()
    ends_sentence = (
        pc.binary_length(pc.ascii_rtrim(lines.vocabulary, _SENTENCE_ENDS)).to_numpy()
        < line_sizes
    )

    byte_to_group = np.zeros(256, np.uint8)
    for group_id, layout_chars in enumerate(_LAYOUT_CHAR_GROUPS, 1):
        byte_to_group[list(layout_chars)] = group_id
    layout_chars = byte_to_group[data]
    positions = np.flatnonzero(layout_chars)
    layout_chars, doc_bounds = layout_chars[positions], np.searchsorted(
        positions, offsets
    )
    features = [
        text_sizes,
        text_sizes / line_counts,
        distinct_lines.lengths / line_counts,
        distinct_lines.totals(line_sizes) / text_sizes,
        lines.totals(ends_sentence) / line_counts,
        *(
            segment_sums(layout_chars == group_id, doc_bounds) / text_sizes
            for group_id in range(1, len(_LAYOUT_CHAR_GROUPS) + 1)
        ),
    ]
    return np.column_stack(features).astype(np.float32)

"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a binary classifier over character n-grams. A text is
assigned the language whose codeword is nearest to the classifier outputs, which tolerates a few bit errors.
Decoding is loss-weighted (Escalera et al., 2010): for each language, a bit is weighted by its
classifier's training accuracy on that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kithgraph.llm.batches import (
    TokenizedTexts,
    to_letter_code_points,
    matrix_to_lists,
    apply_text_udf,
    release_unused_memory,
    segment_sums,
    to_struct_array,
)
from kithgraph.llm.training import (
    LogisticModel,
    fit_logistic,
    sample_by_label,
    collect_training_matrix,
)

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, ambiguous BOOLEAN"
_MAX_NGRAM_LENGTH = 3
# Smoothing term added to the letter count so that very short texts get low-confidence predictions.
_PRIOR_LETTERS = 4
_MAX_EXHAUSTIVE_LANGUAGES = 6


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``codewords`` and ``reliability`` have one row per language and one column per bit."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    bits: LogisticModel

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit log-odds to per-language probabilities."""
        weights = self.reliability / self.reliability.mean(1, keepdims=True)
        losses = np.logaddexp(0, -margins) @ (weights * self.codewords).T
        losses += np.logaddexp(0, margins) @ (weights * ~self.codewords).T
        # The bits that distinguish two languages all use the same evidence, so their losses are averaged.
        odds = np.exp(
            (losses.min(1, keepdims=True) - losses)
            / _min_hamming_distance(self.codewords)
        )
        return odds / odds.sum(1, keepdims=True)

    def predict(self, texts: pa.Array, min_score_gap: float) -> pa.StructArray:
        words = TokenizedTexts.of(pc.utf8_lower(texts))
        codes, offsets = to_letter_code_points(words.vocabulary, _MAX_NGRAM_LENGTH - 1)
        letter_counts = words.totals(segment_sums(codes != ord(" "), offsets))
        ngrams = list(_hash_ngram_features(codes, len(self.bits.weights)))
        weight_sums = [
            words.totals(
                segment_sums(sum(weights[features] for features in ngrams), offsets)
            )
            for weights in np.ascontiguousarray(self.bits.weights.T, np.float32)
        ]
        probs = self.decode(
            np.stack(weight_sums, 1) / (letter_counts[:, None] + _PRIOR_LETTERS)
            + self.bits.bias
        )
        sorted_probs = np.sort(np.pad(probs.round(9), [(0, 0), (1, 0)]), 1)
        labels = np.where(
            letter_counts > 0,
            np.array(self.languages, object)[probs.argmax(1)],
            UNDETERMINED,
        )
        is_determined = labels != UNDETERMINED
        return to_struct_array(
            lang_pred=pa.array(labels, pa.string()),
            score=np.where(is_determined, sorted_probs[:, -1], 0.0),
            ambiguous=~is_determined
            | (sorted_probs[:, -1] - sorted_probs[:, -2] < min_score_gap),
        )


def fit_language_model(
    examples: DataFrame, max_training_rows: int = 4000, num_features: int = 2048
) -> LanguageModel:
    """Fit a model on the ``text`` and non-null ``lang`` of at most ``max_training_rows`` examples.

    N-grams are hashed into ``num_features`` columns, so ``max_training_rows * num_features`` bounds training
    memory. ``doc_id`` is used only for sampling. With no examples, every text is predicted as undetermined.
    """
    labels = examples.selectExpr("doc_id", "lang AS label")
    sample = sample_by_label(
        examples.select("doc_id", "text"), labels, max_training_rows
    )
    vector = apply_text_udf(
        lambda texts: matrix_to_lists(_compute_ngram_frequencies(texts, num_features)),
        "ARRAY<FLOAT>",
    )
    training_data = sample.select(
        "label", col("doc_id").alias("order"), vector.alias("features")
    )
    table, features = collect_training_matrix(training_data, num_features)
    release_unused_memory()
    languages = table["label"].unique().to_pylist() or [UNDETERMINED]
    label_ids = pc.index_in(table["label"], pa.array(languages)).to_numpy()
    codewords = build_codebook(len(languages))

    # Rare n-grams are the most informative, so scale them up before regularization.
    scale = 1 / np.sqrt(features.sum(0) / max(1, len(features)) + 1 / num_features)
    features *= scale
    fitted = fit_logistic(features, codewords[label_ids], penalty=0.1)
    bit_classifiers = LogisticModel(fitted.weights * scale[:, None], fitted.bias)
    is_correct = (
        features @ fitted.weights.astype(np.float32) + fitted.bias > 0
    ) == codewords[label_ids]
    language_masks = label_ids == np.arange(len(languages))[:, None]
    reliability = (language_masks @ is_correct.astype(float) + 1) / (
        language_masks.sum(1, keepdims=True) + 2
    )
    return LanguageModel(languages, codewords, reliability, bit_classifiers)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns without a shuffle.

    Predictions depend only on the full ``text``, so identical texts get identical results. A prediction is
    ambiguous if the top two scores differ by less than ``min_score_gap``; exact ties go to the first language
    by name. Texts that are null or have no letters are labelled ``und``, scored 0 and flagged as ambiguous.
    All rows and other columns are preserved, and empty input gives empty output.
    """
    prediction = apply_text_udf(
        lambda texts: model.predict(texts, min_score_gap), _PREDICTION_SCHEMA
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
    )


def drop_ambiguous_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Drop the rows that :func:`identify_languages` flags as ambiguous, leaving the rest unchanged."""
    return docs.where(
        ~apply_text_udf(
            lambda texts: model.predict(texts, min_score_gap), _PREDICTION_SCHEMA
        )["ambiguous"]
    )


def build_codebook(num_languages: int) -> np.ndarray:
    """Build well-separated codewords: an exhaustive code for few languages, else the best of 100 random codes."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2, 2 ** (num_languages - 1)))
        return (splits >> np.arange(num_languages)[:, None] & 1).astype(bool)
    rng = np.random.default_rng(num_languages)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_splits = np.tile(np.arange(num_languages)[:, None] % 2 == 0, num_bits)
    return max(
        (rng.permuted(balanced_splits, axis=0) for _ in range(100)),
        key=_min_hamming_distance,
    )


def _min_hamming_distance(codewords: np.ndarray) -> float:
    """Return the minimum Hamming distance between any two codewords."""
    mismatches = codewords.astype(float) @ ~codewords.T
    return (mismatches + mismatches.T)[np.triu_indices(len(codewords), 1)].min(
        initial=codewords.shape[1]
    )


def _hash_ngram_features(codes: np.ndarray, num_features: int) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the feature index of the n-gram ending at each position.

    N-grams may start or end at a word boundary. Those that fall between words map to the unused feature 0.
    """
    is_letter = codes != ord(" ")
    within_word_masks = [
        is_letter,
        is_letter | np.roll(is_letter, 1),
        np.roll(is_letter, 1),
    ]
    hashes = np.zeros(len(codes), np.uint32)
    for lag, mask in enumerate(within_word_masks):
        hashes = ((hashes ^ hashes >> 15) + np.roll(codes, lag)) * 0x9E3779B1
        yield np.where(mask, (hashes >> 8) % (num_features - 1) + 1, 0)


def _compute_ngram_frequencies(texts: pa.Array, num_features: int) -> np.ndarray:
    """Return each text's hashed n-gram counts, normalized by its smoothed letter count."""
    frequencies = np.zeros((len(texts), num_features), np.float32)
    for row in range(len(texts)):
        codes, _ = to_letter_code_points(
            pc.utf8_lower(texts[row : row + 1]), _MAX_NGRAM_LENGTH - 1
        )
        counts = sum(
            np.bincount(ids, minlength=num_features)
            for ids in _hash_ngram_features(codes, num_features)
        )
        frequencies[row, 1:] = counts[1:] / (
            np.count_nonzero(codes != ord(" ")) + _PRIOR_LETTERS
        )
    return frequencies

"""Toxicity scoring on deobfuscated text, so that obfuscated words are still detected.

Texts first pass through ``deobfuscation``. A *term* is a restored word or its prefix, and a *cue* is a
binary feature for a term's first, second or third occurrence in a text. Logistic regression is fitted on
the cues that are significantly more common in toxic examples. Using counts rather than relative
frequencies lets a single insult determine the prediction regardless of text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, xxhash64

from kithgraph.llm.batches import (
    TokenizedTexts,
    flatten_lists,
    to_list_array,
    offsets_to_parent_indices,
    apply_text_udf,
    to_struct_array,
    iter_text_slices,
)
from kithgraph.llm.deobfuscation import (
    CharacterModel,
    DistributedCharacterModel,
    fit_character_model,
    restore_texts,
)
from kithgraph.llm.training import LogisticModel, fit_logistic, sample_by_label, sigmoid
from kithgraph.workspace import measure, release

_PREFIX_LENGTHS = range(3, 11)
_MAX_OCCURRENCES = 3
# Log-likelihood ratio thresholds for selecting a cue and for using it at full scale.
_MIN_EVIDENCE, _FULL_EVIDENCE = 3.0, 12.0
_TYPICAL_WORD_COUNT = 150


@dataclass(frozen=True)
class ToxicityModel:
    """``cues`` holds ``term, earlier``: a cue is present if its term occurs more than ``earlier`` times."""

    characters: CharacterModel | DistributedCharacterModel
    cues: pa.Table
    classifier: LogisticModel

    def predict(self, texts: pa.Array) -> pa.Array:
        return _predict_scores(
            self.cues, self.classifier, self.characters.restore(texts)
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 12_000
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on ``labels`` of ``doc_id, toxic`` (0 or 1).

    The classifier is fitted on at most ``max_training_rows`` labelled documents, with duplicate texts counted
    once, and uses every significant cue. Null labels are ignored. With no labels every score is
    0.5, and with only one class every text is scored as that class.
    """
    character_model = fit_character_model(docs)
    binary_labels = labels.selectExpr("doc_id", "int(toxic) AS label")
    sample = sample_by_label(
        docs.select("doc_id", "text"), binary_labels, max_training_rows
    )
    examples, counts = measure(
        restore_texts(
            sample.select("text", "label", "weight").distinct(), character_model
        ).drop("text"),
        toxic="count_if(label = 1)",
        clean="count_if(label = 0)",
    )
    cues = _select_significant_cues(examples, counts["toxic"], counts["clean"])
    features_col = apply_text_udf(
        lambda texts: _extract_features(texts, cues),
        "cues ARRAY<INT>, words BIGINT",
        "restored",
    )
    training_df = examples.select(
        "label",
        "weight",
        xxhash64("restored").alias("order"),
        features_col.alias("described"),
    )
    table = training_df.toArrow().sort_by(
        [("label", "ascending"), ("order", "ascending")]
    )
    release(examples)

    # Scale down cues with weak evidence so that their weights are regularised more strongly.
    scales = np.append(
        np.minimum(cues["evidence"].to_numpy() / _FULL_EVIDENCE, 1) ** 2, len(cues) > 0
    )
    features = _features(table["described"].combine_chunks(), len(cues))
    features.values *= scales[features.columns]
    fitted = fit_logistic(
        features, table["label"].to_numpy(), 0.05, table["weight"].to_numpy()
    )
    return ToxicityModel(
        character_model, cues, LogisticModel(fitted.weights * scales, fitted.bias)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the full ``text``, so identical texts get identical scores. Null text is scored
    as empty text, which has no cues. All rows and other columns are preserved, and empty input gives empty
    output. No shuffle is needed unless the character model is too large to send to executors.
    """
    if isinstance(model.characters, DistributedCharacterModel):
        score = apply_text_udf(
            partial(_predict_scores, model.cues, model.classifier), "DOUBLE", "restored"
        )
        record = (
            col("record")
            .withField("score", score)
            .withField("predicted", (score >= threshold).cast("int"))
        )
        return (
            model.characters.restored(docs)
            .select(record.alias("record"))
            .select("record.*")
        )
    score = apply_text_udf(model.predict, "DOUBLE")
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def _predict_scores(
    cues: pa.Table, classifier: LogisticModel, restored: pa.Array
) -> pa.Array:
    features = _features(_extract_features(restored, cues), len(cues))
    return pa.array(sigmoid(classifier.margins(features)).round(12))


def _select_significant_cues(
    examples: DataFrame, toxic_count: int, clean_count: int
) -> pa.Table:
    """Return ``term, earlier, evidence`` for all significant cues that are over twice as common in toxic texts."""

    def log_likelihood_term(count_col: str, class_total: int) -> Column:
        expected = (
            f"(toxic + clean) * {class_total} / {max(toxic_count + clean_count, 1)}"
        )
        return expr(
            f"if({count_col} > 0, {count_col} * ln({count_col} / ({expected})), 0)"
        )

    return (
        examples.select("restored", "label")
        .mapInArrow(
            _count_cues, "term STRING, earlier BIGINT, toxic BIGINT, clean BIGINT"
        )
        .groupBy("term", "earlier")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(f"toxic * {clean_count} > 2 * clean * {toxic_count}")
        .select(
            "term",
            "earlier",
            (
                log_likelihood_term("toxic", toxic_count)
                + log_likelihood_term("clean", clean_count)
            ).alias("evidence"),
        )
        .where(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term", "earlier")
        .toArrow()
    )


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["restored"]):
            words, labels = (
                TokenizedTexts.of(batch["restored"][text_slice]),
                batch["label"][text_slice].to_numpy(),
            )
            for terms in map(
                pc.dictionary_encode, _iter_prefix_terms(words.vocabulary)
            ):
                text_indices, cue_ids = _find_cues(words, terms.indices)
                cue_count = len(terms.dictionary) * _MAX_OCCURRENCES
                toxic_counts, clean_counts = (
                    np.bincount(
                        cue_ids[labels[text_indices] == label], minlength=cue_count
                    )
                    for label in (1, 0)
                )
                seen_ids = np.flatnonzero(toxic_counts + clean_counts)
                columns = [
                    terms.dictionary.take(seen_ids // _MAX_OCCURRENCES),
                    seen_ids % _MAX_OCCURRENCES,
                    toxic_counts[seen_ids],
                    clean_counts[seen_ids],
                ]
                yield pa.record_batch(columns, ["term", "earlier", "toxic", "clean"])


@dataclass
class _SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with the operations that logistic regression needs."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]
    dtype = np.float64

    def __len__(self) -> int:
        return self.shape[0]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], len(self))

    @property
    def T(self) -> _SparseMatrix:
        return _SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def _features(raw_features: pa.StructArray, cue_count: int) -> _SparseMatrix:
    """Build a row per text of cue indicators plus length, since long texts contain some cues by chance."""
    (cue_indices, offsets), text_count = flatten_lists(raw_features.field("cues")), len(
        raw_features
    )
    return _SparseMatrix(
        np.append(offsets_to_parent_indices(offsets), np.arange(text_count)),
        np.append(cue_indices, np.full(text_count, cue_count)),
        np.append(
            np.ones(len(cue_indices)),
            np.log1p(raw_features.field("words").to_numpy() / _TYPICAL_WORD_COUNT),
        ),
        (text_count, cue_count + 1),
    )


def _extract_features(restored: pa.Array, cues: pa.Table) -> pa.StructArray:
    """Return ``cues, words`` for each text: the indices of its cues and its word count."""
    words = TokenizedTexts.of(restored)
    lexicon = cues["term"].unique()
    column_by_cue = np.full(len(lexicon) * _MAX_OCCURRENCES, -1)
    cue_ids = (
        pc.index_in(cues["term"], lexicon).to_numpy() * _MAX_OCCURRENCES
        + cues["earlier"].to_numpy()
    )
    column_by_cue[cue_ids] = np.arange(len(cues))
    matches = []
    for terms in _iter_prefix_terms(words.vocabulary):
        text_indices, matched_ids = _find_cues(words, pc.index_in(terms, lexicon))
        matches.append(
            (text_indices << 32 | column_by_cue[matched_ids])[
                column_by_cue[matched_ids] >= 0
            ]
        )
    pairs = np.sort(np.concatenate(matches))
    offsets = np.searchsorted(pairs, np.arange(len(restored) + 1) << 32)
    cue_lists = to_list_array((pairs & 0xFFFFFFFF).astype(np.int32), offsets)
    return to_struct_array(cues=cue_lists, words=words.lengths.astype(np.int64))


def _iter_prefix_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """For each term length, yield every word's term, or null if too short. Whole words end with a space."""
    padded_words = pc.binary_join_element_wise(vocabulary.cast(pa.string()), " ", "")
    lengths = pc.utf8_length(padded_words).to_numpy()
    for length in _PREFIX_LENGTHS:
        yield pc.utf8_slice_codeunits(
            pc.if_else(lengths >= length, padded_words, None), 0, length
        )
    yield pc.if_else(lengths > _PREFIX_LENGTHS[-1], padded_words, None)


def _find_cues(
    words: TokenizedTexts, term_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and their cue ids (``term * _MAX_OCCURRENCES + earlier``), given each word's term id."""
    terms = term_ids.fill_null(-1).to_numpy()[words.codes]
    positions = np.flatnonzero(terms >= 0)
    pairs = np.sort(
        (np.searchsorted(words.offsets, positions, "right") - 1) << 32
        | terms[positions]
    )
    prior_counts = np.arange(len(pairs)) - np.searchsorted(pairs, pairs)
    within_limit = prior_counts < _MAX_OCCURRENCES
    return (
        pairs[within_limit] >> 32,
        (pairs[within_limit] & 0xFFFFFFFF) * _MAX_OCCURRENCES
        + prior_counts[within_limit],
    )

"""Noisy-channel deobfuscation of words such as ``1d10t``, ``i d i o t``, ``idi ot`` and ``idiooot``.

Each character of a suspicious word has a few candidates, each with a cost: a symbol may replace a
letter, a separator may be padding, and a repeat may be elongation. The Viterbi algorithm finds the
lowest-cost path through this lattice under a character language model fitted on the whole corpus.
Adjacent tokens that may be fragments of one word share a lattice, so decoding also decides whether to merge them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, expr, sha2, struct, unhex

from kithgraph.llm.batches import (
    TokenizedTexts,
    clean_text,
    to_letter_code_points,
    to_list_array,
    offsets_to_parent_indices,
    apply_text_udf,
    to_object_array,
    segment_sums,
    iter_text_slices,
)
from kithgraph.llm.records import stored
from kithgraph.operators.skew import lookup
from kithgraph.workspace import release, row_count

# The letters that a symbol stands for in leetspeak; an asterisk masks a vowel.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
_LOOKALIKE_CLASS = re.escape("".join(LOOKALIKES))
# Characters treated as ordinary punctuation, rather than obfuscation, at the start or end of a word.
_LEADING_PUNCTUATION = "\"'#*-.<[_{«¡¿‘“„"
_TRAILING_PUNCTUATION = "!\"#%&')*,-.:;>?]_}»’”…"
# Marks the space between two possible fragments in a lattice. Unlike a space between single letters, it is likely real.
_GAP_MARKER = "\t"

NGRAM_ORDER = 4
_CONTEXT_EXPR = "left(gram, length(gram) - 1)"
# Channel costs, as negative natural logarithms to match the language model.
_LOOKALIKE_COST = 1.0
_STRAY_SYMBOL_COST = 5.0
_PADDING_COST = 0.5
_SEPARATOR_COST = 3.5
_DOUBLING_COST = 6.0
_ELONGATION_COST = 0.1
_SPLITTING_COST = 4.0
# A word may be a fragment if the end-of-word probability after its last letters is below this threshold.
_RARE_ENDING_THRESHOLD = 0.01
_MAX_CACHE_ENTRIES = 200_000
_MAX_CACHE_KEY_LENGTH = 64

Candidate = tuple[str, float]


def build_lattice(observed: str) -> Iterator[list[Candidate]]:
    """Yield each character's candidate replacements (a letter, a space or an empty string) and their costs."""
    for i, char in enumerate(observed):
        if char.isalpha():
            candidates = [(char, 0.0)]
        elif char in LOOKALIKES:
            candidates = [(letter, _LOOKALIKE_COST) for letter in LOOKALIKES[char]]
            candidates.append((" ", _STRAY_SYMBOL_COST))
        elif char == _GAP_MARKER:
            candidates = [(" ", 0.0), ("", _SPLITTING_COST)]
        else:
            yield [("", _PADDING_COST), (" ", _SEPARATOR_COST)]
            continue
        if i and observed[i - 1] == char:
            is_elongated = char * 3 in observed[max(0, i - 2) : i + 2]
            candidates.append(
                ("", _ELONGATION_COST if is_elongated else _DOUBLING_COST)
            )
        yield candidates


class CharacterModel:
    """A character n-gram model of words, with Witten-Bell smoothing. A space marks the end of a word."""

    START = " " * (NGRAM_ORDER - 1)

    def __init__(self, grams: Iterable[tuple[str, int, int, int]]):
        """Load ``(n-gram, count, context total, distinct continuations)`` tuples for n-grams of any length."""
        self._grams, self._contexts = {}, {}
        for gram, count, total, num_continuations in grams:
            self._grams[gram], self._contexts[gram[:-1]] = count, (
                total + num_continuations,
                num_continuations,
            )
        self._steps: dict[str, tuple[str, float]] = {}
        self._restored: dict[str, str] = {}

    def probability(self, gram: str) -> float:
        """Return the probability of the last character given the preceding ones."""
        if not gram:
            return 1 / 256
        denominator, backoff_weight = self._contexts.get(gram[:-1], (1, 1))
        return (
            self._grams.get(gram, 0) + backoff_weight * self.probability(gram[1:])
        ) / denominator

    def step(self, gram: str) -> tuple[str, float]:
        """Return the next state and transition cost for ``gram``, a state followed by a candidate."""
        if len(gram) < NGRAM_ORDER or gram.isspace():
            return gram[: NGRAM_ORDER - 1], 0.0
        return self.START if gram[-1] == " " else gram[1:], -math.log(
            self.probability(gram)
        )

    def decode(self, observed: str) -> str:
        """Return the words on the lowest-cost (Viterbi) path through the lattice of ``observed``."""
        if len(self._steps) > _MAX_CACHE_ENTRIES:
            self._steps.clear()
        transitions, paths = self._steps, {self.START: (0.0, None)}
        for candidates in build_lattice(observed):
            next_paths = {}
            for state, (path_cost, backpointer) in paths.items():
                for candidate, channel_cost in candidates:
                    gram = state + candidate
                    next_state, model_cost = transitions.get(
                        gram
                    ) or transitions.setdefault(gram, self.step(gram))
                    cost = path_cost + channel_cost + model_cost
                    if next_state not in next_paths or cost < next_paths[next_state][0]:
                        next_paths[next_state] = (cost, (backpointer, candidate))
            paths = next_paths
        _, backpointer = paths[
            min(paths, key=lambda state: paths[state][0] + self.step(state + " ")[1])
        ]
        reversed_chars = []
        while backpointer:
            backpointer, candidate = backpointer
            reversed_chars.append(candidate)
        return " ".join("".join(reversed(reversed_chars)).split())

    def decode_all(self, observed: pa.Array) -> pa.Array:
        return pa.array(map(self._remembered, to_object_array(observed)), pa.string())

    def restore(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate each text, returning lowercase words joined by single spaces."""
        tokens = _Tokens(texts)
        return tokens.restored(self.may_join(tokens.seams.vocabulary), self.decode_all)

    def may_join(self, boundaries: pa.Array) -> np.ndarray:
        """Flag word boundaries where any candidate costs less merged than split, or has a rare word ending."""
        candidates, parent_indices = _get_boundary_candidates(boundaries)
        suffixes, prefixes = (
            _substring(candidates, i, NGRAM_ORDER - 1).dictionary_encode()
            for i in (0, NGRAM_ORDER - 1)
        )
        end_probs = self._probabilities(pc.utf8_rpad(suffixes.dictionary, NGRAM_ORDER))[
            suffixes.indices.to_numpy()
        ]
        padded_prefixes = pc.utf8_lpad(prefixes.dictionary, 2 * (NGRAM_ORDER - 1))
        lengths = pc.utf8_length(pc.utf8_rtrim(prefixes.dictionary, " ")).to_numpy()[
            prefixes.indices.to_numpy()
        ]
        odds = math.exp(-_SPLITTING_COST) / end_probs
        likely_merge = np.zeros(len(candidates), bool)
        for i in range(NGRAM_ORDER - 1):
            # A short second word may be incomplete, since a third fragment may follow.
            likely_merge |= (lengths == i) & (odds > 1)
            split_probs = self._probabilities(
                _substring(padded_prefixes, i, NGRAM_ORDER)
            )[prefixes.indices.to_numpy()]
            odds *= np.where(
                lengths >= i,
                self._probabilities(_substring(candidates, i, NGRAM_ORDER))
                / split_probs,
                1,
            )
        # Letter spacing requires at least three characters; two single letters are initials or short words.
        is_letter_pair = (lengths == 1) & to_object_array(
            pc.starts_with(candidates, " " * (NGRAM_ORDER - 2))
        )
        return (
            np.bincount(
                parent_indices[
                    (end_probs < _RARE_ENDING_THRESHOLD)
                    | (likely_merge | (odds > 1)) & ~is_letter_pair
                ],
                minlength=len(boundaries),
            )
            > 0
        )

    def _probabilities(self, grams: pa.Array, length: int = NGRAM_ORDER) -> np.ndarray:
        """Compute ``probability`` for an array of n-grams of the same length."""
        if not length:
            return np.full(len(grams), self.probability(""))
        encoded, (known_grams, counts, contexts, context_stats) = (
            grams.dictionary_encode(),
            self._columns[length],
        )
        grams = encoded.dictionary
        count = counts[pc.index_in(grams, known_grams).fill_null(-1).to_numpy()]
        denominator, backoff_weight = context_stats[
            pc.index_in(_substring(grams, 0, length - 1), contexts)
            .fill_null(-1)
            .to_numpy()
        ].T
        backoff_probs = self._probabilities(
            _substring(grams, 1, length - 1), length - 1
        )
        return ((count + backoff_weight * backoff_probs) / denominator)[
            encoded.indices.to_numpy()
        ]

    @cached_property
    def _columns(self) -> dict[int, tuple]:
        """Arrays of n-grams, contexts and their counts, keyed by length. The last count is the default for unseen keys."""
        columns = {}
        for length in range(1, NGRAM_ORDER + 1):
            grams = [gram for gram in self._grams if len(gram) == length]
            contexts = [
                context for context in self._contexts if len(context) == length - 1
            ]
            columns[length] = (
                pa.array(grams, pa.string()),
                np.array([*map(self._grams.get, grams), 0]),
                pa.array(contexts, pa.string()),
                np.array([*map(self._contexts.get, contexts), (1, 1)]),
            )
        return columns

    def _remembered(self, observed: str) -> str:
        if len(observed) > _MAX_CACHE_KEY_LENGTH:
            return self.decode(observed)
        if len(self._restored) > _MAX_CACHE_ENTRIES:
            self._restored.clear()
        return self._restored.get(observed) or self._restored.setdefault(
            observed, self.decode(observed)
        )


class DistributedCharacterModel:
    """A character model too large to ship to executors. Words are joined to the n-gram counts they need."""

    START = CharacterModel.START

    def __init__(self, grams: DataFrame):
        """Initialize from a DataFrame with columns ``gram, count, total, kinds``."""
        self._counts = grams.select("gram", "count")
        self._contexts = stored(
            grams.selectExpr(f"{_CONTEXT_EXPR} AS context", "total", "kinds").distinct()
        )
        self._grams, self._last_read = grams, (None, None)

    def probability(self, gram: str) -> float:
        """Return the probability of the last character given its context. Each context change scans the table."""
        if self._last_read[0] != gram[:-1]:
            context_df = self._grams.where(
                expr(_CONTEXT_EXPR).isin([gram[i:-1] for i in range(NGRAM_ORDER)])
            )
            self._last_read = gram[:-1], CharacterModel(context_df.collect())
        return self._last_read[1].probability(gram)

    def restored(self, docs: DataFrame) -> DataFrame:
        """Return ``record, restored``: each row as a struct, and its text deobfuscated as by ``CharacterModel.restore``."""

        def extract_boundaries(texts: pa.Array) -> pa.Array:
            return _to_distinct_word_lists(_Tokens(texts).seams)

        def extract_suspicious_words(
            texts: pa.Array, merge_flags: pa.Array
        ) -> pa.Array:
            tokens = _Tokens(texts)
            words, is_suspicious = tokens.joined(
                np.asarray(_lookup_values(tokens.seams.vocabulary, merge_flags), bool)
            )
            return _to_distinct_word_lists(words.where(is_suspicious[words.codes]))

        def restore(
            texts: pa.Array, merge_flags: pa.Array, decoded_words: pa.Array
        ) -> pa.Array:
            tokens = _Tokens(texts)
            may_merge = np.asarray(
                _lookup_values(tokens.seams.vocabulary, merge_flags), bool
            )
            return tokens.restored(
                may_merge, lambda observed: _lookup_values(observed, decoded_words)
            )

        digest = unhex(sha2(clean_text("text"), 256)).alias("digest")
        texts_df = stored(
            docs.select(digest, clean_text("text").alias("text")).distinct()
        )
        keys_df = texts_df.withColumn(
            "asked", apply_text_udf(extract_boundaries, "ARRAY<STRING>")
        )
        merge_flags_df = self._answered(
            keys_df, _iter_boundary_ngrams, CharacterModel.may_join, "BOOLEAN"
        )
        texts_df = texts_df.join(
            merge_flags_df.toDF("digest", "joins"), "digest", "left"
        )
        keys_df = texts_df.withColumn(
            "asked",
            _make_sliced_udf(extract_suspicious_words, "ARRAY<STRING>")(
                "text", "joins"
            ),
        )
        decoded_words_df = self._answered(
            keys_df, _get_lattice_ngrams, CharacterModel.decode_all, "STRING"
        )
        texts_df = texts_df.join(
            decoded_words_df.toDF("digest", "spellings"), "digest", "left"
        )
        restored_df = texts_df.select(
            "digest",
            _make_sliced_udf(restore, "STRING")("text", "joins", "spellings").alias(
                "restored"
            ),
        )
        return lookup(
            docs.select(digest, struct("*").alias("record")),
            stored(restored_df),
            "digest",
        ).drop("digest")

    def _answered(
        self,
        texts_df: DataFrame,
        get_ngrams: Callable,
        predict: Callable,
        return_type: str,
    ) -> DataFrame:
        """Evaluate ``predict`` once per distinct key in the ``asked`` column and group the results by ``digest``."""

        def get_required_ngrams(keys: pa.Array) -> pa.Array:
            suffixes = (
                {gram[i:] for gram in get_ngrams(key) for i in range(NGRAM_ORDER)}
                for key in to_object_array(keys)
            )
            return pa.array(map(sorted, suffixes), pa.list_(pa.string()))

        def predict_batch(keys: pa.Array, grams: pa.Array) -> pa.Array:
            partial_model = CharacterModel(
                zip(
                    *(
                        to_object_array(field).tolist()
                        for field in grams.flatten().flatten()
                    )
                )
            )
            return pa.array(predict(partial_model, keys))

        keys_df = stored(texts_df.select("digest", explode("asked").alias("question")))
        distinct_keys_df = stored(keys_df.select("question").distinct())
        required_grams_df = distinct_keys_df.select(
            "question",
            explode(
                apply_text_udf(get_required_ngrams, "ARRAY<STRING>", "question")
            ).alias("gram"),
        )
        required_grams_df = stored(
            required_grams_df.withColumn("context", expr(_CONTEXT_EXPR))
        )
        with_context_df = stored(lookup(required_grams_df, self._contexts, "context"))
        grams_by_key = lookup(with_context_df, self._counts, "gram", "left").groupBy(
            "question"
        )
        grams_by_key = grams_by_key.agg(
            expr(
                "collect_list(struct(gram, zeroifnull(count) AS count, total, kinds)) AS grams"
            )
        )
        predictions_df = distinct_keys_df.join(grams_by_key, "question", "left")
        predictions_df = stored(
            predictions_df.select(
                "question",
                arrow_udf(predict_batch, return_type)("question", "grams").alias(
                    "answer"
                ),
            )
        )
        agg_expr = expr("collect_list(struct(question, answer)) AS answers")
        result_df = stored(
            lookup(keys_df, predictions_df, "question").groupBy("digest").agg(agg_expr)
        )
        release(
            keys_df,
            distinct_keys_df,
            required_grams_df,
            with_context_df,
            predictions_df,
        )
        return result_df


def fit_character_model(
    docs: DataFrame, max_grams: int = 200_000
) -> CharacterModel | DistributedCharacterModel:
    """Count the n-grams of every length up to ``NGRAM_ORDER``, and their contexts, over all texts.

    No counts are pruned. A model of up to ``max_grams`` n-grams is shipped to executors; a larger one stays
    in a materialized table and is accessed through joins, with the same results.
    """
    counts_df = docs.select(clean_text("text").alias("text")).mapInArrow(
        _count_ngrams, "gram STRING, count BIGINT"
    )
    count_sum = F.sum("count").alias("count")
    # Window partitions are bounded: a context has at most one row per letter.
    context_window = Window.partitionBy(expr(_CONTEXT_EXPR))
    grams_df = stored(
        counts_df.groupBy("gram")
        .agg(count_sum)
        .withColumn(
            "gram",
            expr(
                f"explode(transform(sequence(1, {NGRAM_ORDER}), size -> right(gram, size)))"
            ),
        )
        .groupBy("gram")
        .agg(count_sum)
        .select(
            "*",
            F.sum("count").over(context_window).alias("total"),
            F.count("*").over(context_window).alias("kinds"),
        )
    )
    if row_count(grams_df) > max_grams:
        return DistributedCharacterModel(grams_df)
    grams_table = grams_df.toArrow()
    release(grams_df)
    return CharacterModel(
        zip(*(column.to_numpy().tolist() for column in grams_table.columns))
    )


def restore_texts(
    docs: DataFrame, model: CharacterModel | DistributedCharacterModel
) -> DataFrame:
    """Add or replace the ``restored`` column with the deobfuscated, lowercased text without punctuation.

    Texts are not truncated. Null texts and texts without letters become empty. Cost ties resolve to the
    first path, so identical texts give identical results. All rows and other columns are preserved.
    """
    if isinstance(model, DistributedCharacterModel):
        records_df = model.restored(docs).select(
            col("record").withField("restored", col("restored")).alias("record")
        )
        return records_df.select("record.*")
    return docs.withColumn("restored", apply_text_udf(model.restore, "STRING"))


class _Tokens:
    """Model-independent tokenization of texts: their words and the boundaries (``seams``) between adjacent words."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts.of(pc.utf8_lower(texts))
        words = words.respelled(
            pc.utf8_rtrim(
                pc.utf8_ltrim(words.vocabulary, _LEADING_PUNCTUATION),
                _TRAILING_PUNCTUATION,
            )
        )
        words = _merge_spaced_letters(words)
        code_points, offsets = to_letter_code_points(words.vocabulary, 0)
        is_letter = code_points != ord(" ")
        letter_counts = segment_sums(is_letter, offsets)
        self._has_symbols = letter_counts < np.diff(offsets) - 1
        self._has_repeats = (
            segment_sums(is_letter & (code_points == np.roll(code_points, 1)), offsets)
            > 0
        )
        # A number is not leetspeak if any of its digits has no letter lookalike.
        is_leet = pc.match_substring_regex(
            words.vocabulary, rf"^\PN*([{_LOOKALIKE_CLASS}]\PN*)+$"
        )
        self._words = words = words.where(
            ((letter_counts > 0) | to_object_array(is_leet))[words.codes]
        )
        self._followed = _build_merge_mask(words, True)[1:]
        self.seams = _extract_word_boundaries(words, self._followed)

    def joined(self, may_merge: np.ndarray) -> tuple[TokenizedTexts, np.ndarray]:
        """Merge adjacent words where ``may_merge`` is set or both contain symbols, and flag the words to decode."""
        merge_mask = _build_merge_mask(self._words, False)
        has_symbols = self._has_symbols[self._words.codes]
        merge_mask[1:][self._followed] = may_merge[self.seams.codes]
        words = _merge_word_runs(
            self._words,
            merge_mask
            | _build_merge_mask(self._words, has_symbols[:-1] & has_symbols[1:]),
            _GAP_MARKER,
        )

        # Plain words have a single path, so skip them. Merged fragments come last in the vocabulary and are never plain.
        is_suspicious = words.frequencies > 0
        is_suspicious[: len(self._has_symbols)] &= self._has_symbols | self._has_repeats
        return words, is_suspicious

    def restored(
        self, may_merge: np.ndarray, decode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        words, is_suspicious = self.joined(may_merge)
        decoded_words = pc.replace_with_mask(
            words.vocabulary,
            is_suspicious,
            decode(words.vocabulary.filter(is_suspicious)),
        )
        words = words.respelled(decoded_words)
        return pc.binary_join(
            to_list_array(words.vocabulary.take(words.codes), words.offsets), " "
        )


def _extract_word_boundaries(
    words: TokenizedTexts, has_next: np.ndarray
) -> TokenizedTexts:
    """Concatenate the padded suffix and prefix of each adjacent word pair, keeping only letters and lookalikes."""
    stripped = pc.replace_substring_regex(
        words.vocabulary, rf"[^\pL{_LOOKALIKE_CLASS}]+", ""
    )
    size = NGRAM_ORDER - 1
    suffixes = pc.utf8_lpad(
        pc.utf8_slice_codeunits(stripped, -size), size
    ).dictionary_encode()
    prefixes = pc.utf8_rpad(_substring(stripped, 0, size), size).dictionary_encode()
    left_words = words.where(has_next)
    right_codes = words.codes[np.flatnonzero(has_next) + 1]
    left = suffixes.indices.to_numpy()[left_words.codes]
    right = prefixes.indices.to_numpy()[right_codes]
    pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
    distinct_pairs = pairs.dictionary.to_numpy()
    affixes = suffixes.dictionary.take(distinct_pairs >> 32), prefixes.dictionary.take(
        distinct_pairs & 0xFFFFFFFF
    )
    return TokenizedTexts(
        pc.binary_join_element_wise(*affixes, ""),
        pairs.indices.to_numpy(),
        left_words.offsets,
    )


def _substring(strings: pa.Array, start: int, length: int) -> pa.Array:
    return pc.utf8_slice_codeunits(strings, start, start + length)


def _expand_lookalikes(seam: str) -> list[str]:
    """Return every variant of a word boundary with its lookalikes replaced by letters."""
    return ["".join(letters) for letters in product(*map(LOOKALIKES.get, seam, seam))]


def _get_boundary_candidates(boundaries: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the candidates for all word boundaries, and the boundary index of each candidate."""
    has_lookalike = to_object_array(
        pc.match_substring_regex(boundaries, f"[{_LOOKALIKE_CLASS}]")
    )
    expanded = pa.array(
        map(_expand_lookalikes, to_object_array(boundaries.filter(has_lookalike))),
        pa.list_(pa.string()),
    )
    parent_indices = np.append(
        np.flatnonzero(~has_lookalike),
        np.flatnonzero(has_lookalike)[
            offsets_to_parent_indices(expanded.offsets.to_numpy())
        ],
    )
    return (
        pa.concat_arrays([boundaries.filter(~has_lookalike), expanded.flatten()]),
        parent_indices,
    )


def _iter_boundary_ngrams(seam: str) -> Iterator[str]:
    """Yield the n-grams that ``may_join`` looks up for a word boundary."""
    for candidate in _expand_lookalikes(seam):
        yield candidate[: NGRAM_ORDER - 1] + " "
        for letters in (candidate, CharacterModel.START + candidate[NGRAM_ORDER - 1 :]):
            yield from (letters[i : i + NGRAM_ORDER] for i in range(NGRAM_ORDER - 1))


def _get_lattice_ngrams(observed: str) -> Iterable[str]:
    """Return the n-grams on any path through the lattice. This set is independent of the model's counts."""
    empty_model, states, grams = CharacterModel([]), {CharacterModel.START}, set()
    for candidates in build_lattice(observed):
        next_grams = {
            state + candidate for state in states for candidate, _ in candidates
        }
        states = {empty_model.step(gram)[0] for gram in next_grams}
        grams |= {gram for gram in next_grams if len(gram) == NGRAM_ORDER}
    return grams | {state + " " for state in states}


def _to_distinct_word_lists(words: TokenizedTexts) -> pa.Array:
    distinct_words = words.once_each()
    return to_list_array(
        distinct_words.vocabulary.take(distinct_words.codes), distinct_words.offsets
    )


def _lookup_values(keys: pa.Array, entries: pa.Array) -> pa.Array:
    entry_keys, entry_values = entries.flatten().flatten()
    return entry_values.take(pc.index_in(keys, entry_keys))


def _make_sliced_udf(func: Callable[..., pa.Array], return_type: str) -> Callable:
    """Build a UDF that slices batches like ``apply_text_udf`` but accepts extra columns after the text column."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in iter_text_slices(columns[0])
            ]
        )

    return arrow_udf(apply_to_slices, return_type)


def _merge_spaced_letters(words: TokenizedTexts) -> TokenizedTexts:
    """Merge each run of three or more single characters into one word, keeping the spaces."""
    is_single_char = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.codes]
    merge_mask = _build_merge_mask(words, is_single_char[1:] & is_single_char[:-1])
    return _merge_word_runs(
        words, merge_mask & (np.roll(merge_mask, 1) | np.roll(merge_mask, -1)), " "
    )


def _build_merge_mask(words: TokenizedTexts, pair_mask: np.ndarray) -> np.ndarray:
    """Flag words that merge with the previous word, with a trailing sentinel. Merges never span two texts."""
    merge_mask = np.zeros(len(words.codes) + 1, bool)
    merge_mask[1:-1] = pair_mask
    merge_mask[words.offsets] = False
    return merge_mask


def _merge_word_runs(
    words: TokenizedTexts, merge_mask: np.ndarray, separator: str
) -> TokenizedTexts:
    """Join each run marked by ``merge_mask`` into one word using ``separator``, and append it to the vocabulary."""
    in_run = merge_mask[:-1] | merge_mask[1:]
    is_run_start = merge_mask[1:] & ~merge_mask[:-1]
    vocabulary = words.vocabulary.cast(pa.string())
    codes = words.codes.copy()
    run_offsets = np.append(np.flatnonzero(is_run_start[in_run]), in_run.sum())
    runs = pc.binary_join(
        to_list_array(vocabulary.take(codes[in_run]), run_offsets), separator
    ).dictionary_encode()
    codes[is_run_start] = len(vocabulary) + runs.indices.to_numpy()
    return TokenizedTexts(
        pa.concat_arrays([vocabulary, runs.dictionary]), codes, words.offsets
    ).where(~merge_mask[:-1])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            words = TokenizedTexts.of(pc.utf8_lower(batch["text"][row_slice]))
            if not len(words.codes):
                continue
            code_points, offsets = to_letter_code_points(
                words.vocabulary, NGRAM_ORDER - 1
            )
            windows = sliding_window_view(code_points, NGRAM_ORDER)
            in_word = (windows[:, -1] != ord(" ")) | (windows[:, -2] != ord(" "))
            grams = windows[in_word]
            for i in range(NGRAM_ORDER - 2, 0, -1):
                grams[grams[:, i] == ord(" "), i - 1] = ord(" ")
            counts = np.repeat(words.frequencies, np.diff(offsets))[NGRAM_ORDER - 1 :][
                in_word
            ]
            packed = pa.Array.from_buffers(
                pa.binary(4 * NGRAM_ORDER), len(grams), [None, pa.py_buffer(grams)]
            )
            encoded = packed.dictionary_encode()
            distinct_grams = np.frombuffer(
                encoded.dictionary.buffers()[1],
                f"U{NGRAM_ORDER}",
                len(encoded.dictionary),
            )
            totals = np.bincount(
                encoded.indices.to_numpy(), counts, len(distinct_grams)
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "gram": pa.array(distinct_grams.tolist(), pa.string()),
                    "count": totals,
                }
            )

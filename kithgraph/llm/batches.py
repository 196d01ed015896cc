"""Arrow and NumPy helpers for processing a record batch inside a task.

Texts are processed in slices, so memory usage is bounded by the slice size or the longest text.
Within a slice, per-word values are computed once for each distinct word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

MAX_SLICE_BYTES = 6 << 20


def limit_batch_size(spark: SparkSession, max_bytes: int = 4 << 20) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless a limit is already configured.

    Both the executor and the worker hold each batch off-heap, and text data fills batches of any size.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(max_bytes))


def clean_text(text: Column | str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 sequences."""
    return make_valid_utf8(coalesce(text, lit("")))


def release_unused_memory() -> None:
    """Release unused memory so that the Arrow and NumPy allocators do not each retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield consecutive slices within the byte and row limits. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end
        release_unused_memory()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives non-null texts and must return one value per text."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    return arrow_udf(apply_in_slices, return_type)(clean_text(text))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers this is many times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_object_array(strings: pa.Array) -> np.ndarray:
    """Convert strings or bytes to a NumPy object array. Several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = to_object_array(strings.cast(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def get_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes, and the offsets of each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_letter_code_points(
    words: pa.Array, left_padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of words, with ``left_padding`` spaces before each and one after.

    Non-letter characters are replaced with spaces.
    """
    padded = pc.binary_join_element_wise(
        " " * left_padding, words.cast(pa.string()), " ", ""
    )
    code_points = np.frombuffer(
        get_utf8_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    letters = np.where(
        np.strings.isalpha(code_points.view("U1")), code_points, np.uint32(ord(" "))
    )
    return letters, lengths_to_offsets(pc.utf8_length(padded).to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list column into values and offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths.to_numpy())


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Convert equal-length lists to matrix rows. ``width`` is required if the input may be empty."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens, where text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace (U+0009 to U+000D and U+0020)."""
        tokens = pc.ascii_split_whitespace(texts)
        return cls.from_parts(tokens.flatten(), tokens.offsets.to_numpy())

    @classmethod
    def from_parts(cls, tokens: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        """Build from a flat token array and per-text offsets, dropping empty tokens."""
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )._without_empty()

    def respelled(self, replacements: pa.Array) -> TokenizedTexts:
        """Map each vocabulary entry to its replacement. An empty replacement drops the token."""
        encoded = replacements.dictionary_encode()
        codes = encoded.indices.to_numpy()[self.codes]
        return TokenizedTexts(encoded.dictionary, codes, self.offsets)._without_empty()

    def _without_empty(self) -> TokenizedTexts:
        empty_code = pc.index(self.vocabulary, "").as_py()
        return self if empty_code < 0 else self.where(self.codes != empty_code)

    def where(self, mask: np.ndarray) -> TokenizedTexts:
        """Filter token occurrences with a boolean mask."""
        return TokenizedTexts(
            self.vocabulary, self.codes[mask], lengths_to_offsets(mask)[self.offsets]
        )

    def once_each(self) -> TokenizedTexts:
        """Deduplicate the tokens of each text, returning them in vocabulary order."""
        packed_pairs = distinct(self.owners << 32 | self.codes)
        offsets = np.searchsorted(packed_pairs, np.arange(len(self.offsets)) << 32)
        return TokenizedTexts(self.vocabulary, packed_pairs & 0xFFFFFFFF, offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return offsets_to_parent_indices(self.offsets)

    @property
    def frequencies(self) -> np.ndarray:
        """The occurrence count of each vocabulary entry."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    def totals(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum the token values of each text, given one value per vocabulary entry."""
        return segment_sums(vocab_values[self.codes], self.offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment independently, so that adjacent segments cannot affect its rounding."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums

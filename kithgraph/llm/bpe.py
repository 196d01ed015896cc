"""Byte-level BPE encoding and decoding, with the same results as the ``tokenizers`` library.

The vocabulary, merges, normalizer and split pattern come from a ``tokenizer.json`` file. Merges are
applied by ``merge_trees``, once per distinct word in a batch. No shuffle is required.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from kithgraph.llm.batches import (
    TokenizedTexts,
    clean_text,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    to_object_array,
    to_struct_array,
    iter_text_slices,
    get_utf8_buffers,
)
from kithgraph.llm.merge_trees import MergeTable

# Default byte-level pre-tokenizer pattern, used unless the tokenizer config specifies another.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Split patterns that are safe to chunk: no match crosses a space adjacent to a visible character.
_KNOWN_PATTERNS = (
    _BYTE_LEVEL_PATTERN,
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)
_KNOWN_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Beyond Cyrillic, letter classes vary by Unicode version, so only the library's pre-tokenizer is exact.
_UNSTABLE_UNICODE_PATTERN = re.compile(r"[^\x00-\u052f]")
# Visible Latin characters without combining marks. The supported normalizers can only change their case.
_LATIN_CHUNK_PATTERN = "^ ?[!-~\u00a1-\u024f]*$"


def _bytes_to_unicode() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    printable_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable_bytes else next(fallback_code_points))
        for byte in range(256)
    ]


def _steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _get_pretokenizer_pattern(config: dict) -> str:
    """Return the pre-tokenizer regex. Raise ``ValueError`` if the config's output cannot be reproduced."""
    model = config["model"]
    steps = _steps(config["pre_tokenizer"], "pretokenizers")
    layout = [
        (step["type"], step.get("invert", step.get("use_regex"))) for step in steps
    ]
    pattern = _BYTE_LEVEL_PATTERN if layout == [("ByteLevel", True)] else None
    if (
        layout == [("Split", True), ("ByteLevel", False)]
        and steps[0]["behavior"] == "Removed"
    ):
        pattern = steps[0]["pattern"].get("Regex")
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    violations = {
        "model": model["type"] != "BPE" or any(map(model.get, options)),
        "pre-tokenizer": pattern not in _KNOWN_PATTERNS
        or steps[-1]["add_prefix_space"],
        "normalizer": any(
            step not in _KNOWN_NORMALIZERS
            for step in _steps(config["normalizer"], "normalizers")
        ),
        "decoder": config["decoder"] and config["decoder"]["type"] != "ByteLevel",
        "added tokens": any(
            any(map(token.get, flags)) or " " in token["content"]
            for token in config["added_tokens"]
        ),
    }
    if unsupported := [
        component for component, violated in violations.items() if violated
    ]:
        raise ValueError(f"unsupported tokenizer: its {', '.join(unsupported)}")
    return pattern


class BytePairCodec:
    """A byte-level BPE tokenizer with an optional end-of-word suffix, loaded from ``path`` on the driver.

    It is serialized with the task closure. Special tokens in a text are encoded as such; none are added.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pattern = _get_pretokenizer_pattern(config)
        model = config["model"]
        empty_model_config = config | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._normalizer = tokenizers.Tokenizer.from_str(
            json.dumps(empty_model_config)
        ).normalizer
        self._lowers_case = {"type": "Lowercase"} in _steps(
            config["normalizer"], "normalizers"
        )
        self._pattern = regex.compile(pattern)
        self._exact_split = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", invert=True
        )

        vocab = model["vocab"]
        byte_chars = _bytes_to_unicode()
        suffixes = ("", model.get("end_of_word_suffix") or "")
        self._byte_ids = np.array(
            [[vocab[char + suffix] for char in byte_chars] for suffix in suffixes],
            np.int32,
        )
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        ranks = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._merges = MergeTable(ranks, [vocab[left + right] for left, right in pairs])

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        # Without a decoder, the library joins the raw vocabulary tokens with spaces.
        self._joiner, token_to_bytes = b" ", str.encode
        if config["decoder"]:
            char_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
            self._joiner, token_to_bytes = b"", lambda token: token.translate(
                char_to_byte
            ).encode("latin-1")
        id_to_bytes = {
            token_id: token_to_bytes(token) for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token ids."""
        chunks = _split_into_chunks(texts)
        ids, offsets = self._encode_chunks(to_object_array(chunks.vocabulary))
        return to_list_array(*_expand_codes(chunks.codes, chunks.offsets, ids, offsets))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 is replaced."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, len(self._spellings) - 1
        )
        is_known = self._spellings.is_valid().to_numpy(zero_copy_only=False)[ids]
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            to_list_array(self._spellings.take(ids[is_known]), offsets), self._joiner
        )
        return pa.array(
            [text.decode(errors="replace") for text in to_object_array(joined)],
            pa.string(),
        )

    def _encode_chunks(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split each chunk on special tokens, encode the text between them, and insert the special token ids."""
        if not self._special_pattern.search(" ".join(chunks)):
            return self._encode_plain(chunks)
        split_chunks = [self._special_pattern.split(chunk) for chunk in chunks]
        parts = list(chain.from_iterable(split_chunks))
        ids, offsets = self._encode_plain(
            ["" if part in self._special else part for part in parts]
        )
        special_ids = np.array([self._special.get(part, -1) for part in parts])
        ids = np.insert(
            ids, offsets[:-1][special_ids >= 0], special_ids[special_ids >= 0]
        )
        return (
            ids,
            (offsets + lengths_to_offsets(special_ids >= 0))[
                lengths_to_offsets(list(map(len, split_chunks)))
            ],
        )

    def _normalized(self, chunks: Sequence[str]) -> Iterable[str]:
        """Normalize chunks, calling the library's normalizer only where needed because its offset tracking is slow."""
        if not self._normalizer:
            return chunks
        latin_mask = to_object_array(
            pc.match_substring_regex(
                pa.array(chunks, pa.large_string()), _LATIN_CHUNK_PATTERN
            )
        ).tolist()
        fast_path = str.lower if self._lowers_case else str
        slow_path = self._normalizer.normalize_str
        return (
            fast_path(chunk) if is_latin else slow_path(chunk)
            for chunk, is_latin in zip(chunks, latin_mask)
        )

    def _encode_plain(self, chunks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        all_words, word_counts = [], []
        for chunk in self._normalized(chunks):
            if chunk.isascii() or not _UNSTABLE_UNICODE_PATTERN.search(chunk):
                chunk_words = self._pattern.findall(chunk)
            else:
                chunk_words = [
                    word for word, _ in self._exact_split.pre_tokenize_str(chunk)
                ]
            all_words += chunk_words
            word_counts.append(len(chunk_words))
        words = TokenizedTexts.from_parts(
            pa.array(all_words, pa.string()), lengths_to_offsets(word_counts)
        )
        data, offsets = get_utf8_buffers(words.vocabulary)
        symbols = self._byte_ids[0][data]
        word_ends = offsets[1:] - 1
        symbols[word_ends] = self._byte_ids[1][data[word_ends]]
        return _expand_codes(
            words.codes, words.offsets, *self._merges.apply(symbols, offsets)
        )


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace the ``token_ids`` column, encoding each text without truncation or padding.

    Null and empty texts have no tokens. Merges of equal rank are applied leftmost first. All rows and
    other columns are preserved, and empty input yields empty output.
    """
    return docs.withColumn(
        "token_ids", _apply_streaming_udf(codec.encode, "ARRAY<INT>")
    )


def decode_tokens(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace the ``decoded`` column by decoding ``token_ids``. Null or empty arrays yield an empty string."""
    return df.withColumn(
        "decoded", arrow_udf(lambda ids: codec.decode(ids), "STRING")("token_ids")
    )


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens` in a single pass through the Python worker."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return to_struct_array(token_ids=ids, decoded=codec.decode(ids))

    result_col = _apply_streaming_udf(
        round_trip, "token_ids ARRAY<INT>, decoded STRING"
    )
    return docs.withColumns(
        {name: result_col[name] for name in ("token_ids", "decoded")}
    )


def _apply_streaming_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` like ``apply_text_udf``, but yield one slice at a time because the results are large."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[row_slice])
            for texts in batches
            for row_slice in iter_text_slices(texts)
        )

    return arrow_udf(apply_to_slices, return_type)(clean_text("text"))


def _split_into_chunks(texts: pa.Array) -> TokenizedTexts:
    """Split texts before every space adjacent to a visible ASCII character. No token spans a chunk boundary."""
    data, offsets = get_utf8_buffers(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.append(
        (data == 0x20) & (np.roll(is_visible, 1) | np.roll(is_visible, -1)), True
    )
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return TokenizedTexts.from_parts(chunks, np.searchsorted(chunk_offsets, offsets))


def _expand_codes(
    codes: np.ndarray, offsets: np.ndarray, ids: np.ndarray, id_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each dictionary code with its sequence of ``ids``, returning the flat ids and updated offsets."""
    expanded_ids, expanded_offsets = flatten_lists(
        to_list_array(ids, id_offsets).take(codes)
    )
    return expanded_ids, expanded_offsets[offsets]

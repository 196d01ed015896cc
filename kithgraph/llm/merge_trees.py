"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of a word's adjacent pairs.

Each leaf holds ``rank * width + position`` for the pair starting at that position, and each internal node
holds the minimum of its children, so the root is the leftmost merge with the lowest rank. A merge updates
three leaves in logarithmic time each, so a word of n symbols takes O(n log n) overall.
"""

from collections.abc import Callable, Mapping
from functools import cached_property

import numpy as np
import pandas as pd

from kithgraph.llm.batches import distinct, lengths_to_offsets

# Sentinel for symbols removed by a merge and for padding after the end of a word.
_GAP = -1
_MAX_LEAVES_PER_BATCH = 1 << 16
# Below this many words, scalar operations are faster than vectorized ones.
_MIN_WORDS_PER_BATCH = 16


class MergeTable:
    """BPE merge rules. ``ranks`` maps each id pair, packed as ``left << 32 | right``, to its index in ``results``."""

    def __init__(self, ranks: Mapping[int, int], results: list[int]):
        self._pairs = np.fromiter(ranks, np.int64, len(ranks))
        self._ranks = np.array([*ranks.values(), len(results)])
        self.results = np.array(results, np.int64)
        self.no_rank = len(results)

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self._pairs)

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def ranks(self, pairs: np.ndarray) -> np.ndarray:
        return self._ranks[self._pair_index.get_indexer(pairs)]

    def rank(self, pair: int) -> int:
        return self._rank_by_pair.get(pair, self.no_rank)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges within each word (``symbols`` split at ``offsets``) and return new symbols and offsets."""
        symbols = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for depth in distinct(depths[depths > 0]).tolist():
            words = np.flatnonzero(depths == depth)
            batch_size = max(64, _MAX_LEAVES_PER_BATCH >> depth)
            for start in range(0, len(words), batch_size):
                batch = words[start : start + batch_size, None]
                in_word = np.arange(1 << depth) < lengths[batch]
                positions = (offsets[batch] + np.arange(1 << depth))[in_word]
                padded = np.full(in_word.shape, _GAP)
                padded[in_word] = symbols[positions]
                symbols[positions] = _MergeForest(self, padded).merged()[in_word]
        return symbols[symbols != _GAP], lengths_to_offsets(symbols != _GAP)[offsets]


class _MergeForest:
    """Segment trees for a batch of words padded to the same power-of-two width.

    Each word occupies ``2 * width`` entries in every array. Its tree starts at entry 1, and its symbols,
    stored as a doubly linked list, start at entry 0. A word is identified by its base offset in the arrays.
    """

    def __init__(self, merges: MergeTable, symbols: np.ndarray):
        self._merges = merges
        self._count, self._width = count, width = symbols.shape
        padded = np.pad(symbols, [(0, 0), (0, width)], constant_values=_GAP)
        ranks = merges.ranks(
            (padded[:, :width] << 32 | padded[:, 1 : width + 1]).ravel()
        )
        tree = np.zeros((count, 2 * width), np.int64)
        tree[:, width:] = ranks.reshape(count, width) * width + np.arange(width)
        level = width
        while level := level // 2:
            children = tree[:, 2 * level : 4 * level]
            tree[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])
        positions = np.arange(2 * width, dtype=np.int32)
        self._tree = tree.ravel()
        self._symbols = padded.ravel()
        self._after = np.tile(positions + 1, count)
        self._before = np.tile(np.maximum(positions - 1, 0), count)

    def merged(self) -> np.ndarray:
        """Apply all merges and return the symbols. Steps are vectorized across words while enough remain active."""
        symbols = self._symbols.reshape(self._count, -1)[:, : self._width]
        bases = np.arange(self._count) * 2 * self._width
        no_merge_key = self._merges.no_rank * self._width
        while (
            len(bases := bases[self._tree[bases + 1] < no_merge_key])
            >= _MIN_WORDS_PER_BATCH
        ):
            self._merge(bases, self._merges.results, self._merges.ranks, np.minimum)

        arrays = (
            self._tree,
            self._symbols,
            self._after,
            self._before,
            self._merges.results,
        )
        self._tree, self._symbols, self._after, self._before, results = map(
            memoryview, arrays
        )
        for base in bases.tolist():
            while self._tree[base + 1] < no_merge_key:
                self._merge(base, results, self._merges.rank, min)
        return symbols

    def _merge(
        self, base: np.ndarray | int, results, rank_fn: Callable, min_fn: Callable
    ) -> None:
        """Apply the merge at the tree root for the word at offset ``base``, or for each offset in an array."""
        tree = self._tree
        symbols = self._symbols
        next_pos = self._after
        prev_pos = self._before
        width = self._width
        depth = width.bit_length() - 1
        root = tree[base + 1]
        left = root & width - 1
        right = next_pos[base + left]
        symbols[base + left], symbols[base + right] = results[root >> depth], _GAP
        next_pos[base + left] = successor = next_pos[base + right]
        prev_pos[base + successor] = left
        for pos in (right, left, prev_pos[base + left]):
            node = width + pos
            rank = rank_fn(
                symbols[base + pos] << 32 | symbols[base + next_pos[base + pos]]
            )
            tree[base + node] = value = rank * width + pos
            for _ in range(depth):
                value = min_fn(value, tree[base + (node ^ 1)])
                node = node >> 1
                tree[base + node] = value

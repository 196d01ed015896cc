"""Jaccard similarity join within a bounded group of sets. A token is the 64-bit hash of a shingle."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithgraph.llm.batches import (
    TokenizedTexts,
    distinct,
    flatten_lists,
    offsets_to_parent_indices,
    find_sorted_indices,
    segment_sums,
    hash_strings,
)
from kithgraph.llm.linking import compute_link_tallies

TOKENS_TYPE = pa.list_(pa.int64())
MEMBER_SCHEMA = (
    "node BIGINT, root BIGINT, links BIGINT, cell BIGINT, copies BIGINT, "
    "tokens ARRAY<BIGINT>, token_union ARRAY<BIGINT>"
)
QUERY_SCHEMA = (
    "cell BIGINT, node BIGINT, copies BIGINT, size BIGINT, "
    "tokens ARRAY<BIGINT>, probes ARRAY<BIGINT>, anchors ARRAY<BIGINT>"
)

# Flattened token sets as (tokens, offsets).
TokenSets = tuple[np.ndarray, np.ndarray]

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_CELLS_PER_BATCH = 1 << 22


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct tokens. Texts under ``width`` words yield one shingle, or none if empty."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.codes]
    token_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        shingle_width = min(width, end - start)
        count = end - start - shingle_width + 1 if shingle_width else 0
        shingles = np.zeros(count, np.uint64)
        for offset in range(start, start + shingle_width):
            shingles = shingles * _HASH_MULTIPLIER + hashes[offset : offset + count]
        token_sets.append(distinct(shingles.view(np.int64)))
    return token_sets


def count_shared_tokens(
    left: TokenSets, right: TokenSets, common_tokens: np.ndarray
) -> np.ndarray:
    """Return the overlap of each (left, right) pair of sets, counting only the sorted ``common_tokens``."""

    def to_coordinates(
        tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        return (
            offsets_to_parent_indices(offsets),
            find_sorted_indices(common_tokens, tokens),
            len(offsets) - 1,
        )

    sides = (
        [to_coordinates(*left)] * 2
        if left is right
        else [to_coordinates(*left), to_coordinates(*right)]
    )
    overlaps = np.zeros([num_rows for *_, num_rows in sides], np.int64)
    batch_size = _MAX_CELLS_PER_BATCH // max(overlaps.shape)
    for start in range(0, len(common_tokens), batch_size):
        num_columns = min(batch_size, len(common_tokens) - start)
        blocks = []
        for rows, columns, num_rows in sides:
            in_batch = (columns >= start) & (columns < start + num_columns)
            blocks.append(np.zeros((num_rows, num_columns), np.float32))
            blocks[-1][rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (blocks[0] @ blocks[1].T).astype(np.int64)
    return overlaps


@dataclass(frozen=True)
class GroupMatcher:
    """Matches sets of ``width``-word shingles against a Jaccard ``threshold`` using exact integer arithmetic."""

    width: int
    threshold: Fraction

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required to match a set of any size."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def needed_with_larger(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required to match a set of equal or greater size."""
        ratio = 2 * self.threshold / (1 + self.threshold)
        return -(-sizes * ratio.numerator // ratio.denominator)

    def similar(
        self, overlaps: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlaps * (numerator + denominator)
            >= left_sizes[:, None] * numerator + right_sizes * numerator
        )

    def members(self, group: pa.Table) -> pa.Table:
        """Return a group's token sets and within-group links. Only the first row stores the token union."""
        token_sets = pa.array(
            build_shingle_sets(group["text"].combine_chunks(), self.width), TOKENS_TYPE
        )
        tokens, offsets = flattened = flatten_lists(token_sets)
        sorted_tokens = np.sort(tokens)
        sizes = np.diff(offsets)
        repeated_tokens = distinct(
            sorted_tokens[1:][sorted_tokens[1:] == sorted_tokens[:-1]]
        )
        is_match = self.similar(
            count_shared_tokens(flattened, flattened, repeated_tokens), sizes, sizes
        )
        tallies = compute_link_tallies(group, np.triu(is_match, 1))
        token_union = pa.array(
            [distinct(sorted_tokens), *[None] * (len(group) - 1)], TOKENS_TYPE
        )
        columns = [
            *tallies.columns,
            group["cell"],
            group["copies"],
            token_sets,
            token_union,
        ]
        return pa.table(
            columns, [*tallies.column_names, "cell", "copies", "tokens", "token_union"]
        )

    def queries(self, members: pa.Table, token_frequencies: pa.Table) -> pa.Table:
        """Return the candidates for cross-group matches, given the tokens shared with other groups.

        Prefix filtering ranks tokens by the number of groups containing them. If two sets match, their rarest
        shared token is in the ``probes`` of the larger and the ``anchors`` of the smaller (Xiao et al., 2008).
        """
        shared_tokens = token_frequencies["token"].to_numpy()
        group_counts = token_frequencies["groups"].to_numpy()
        token_order = np.argsort(shared_tokens)
        tokens, offsets = flatten_lists(members["tokens"])
        positions = find_sorted_indices(shared_tokens[token_order], tokens)
        sizes = np.diff(offsets)
        min_overlap = self.needed(sizes)
        min_overlap_with_larger = self.needed_with_larger(sizes)
        candidate_rows = np.flatnonzero(
            segment_sums(positions >= 0, offsets) >= min_overlap
        )

        token_lists = {"tokens": [], "probes": [], "anchors": []}
        for row in candidate_rows:
            indices = positions[offsets[row] : offsets[row + 1]]
            indices = token_order[indices[indices >= 0]]
            rarest_first = shared_tokens[
                indices[np.argsort(group_counts[indices], kind="stable")]
            ]
            token_lists["tokens"].append(shared_tokens[indices])
            token_lists["probes"].append(
                rarest_first[: len(indices) - min_overlap[row] + 1]
            )
            token_lists["anchors"].append(
                rarest_first[: max(0, len(indices) - min_overlap_with_larger[row] + 1)]
            )
        member_columns = {
            name: members[name].to_numpy()[candidate_rows]
            for name in ("cell", "node", "copies")
        }
        token_columns = {
            name: pa.array(values, TOKENS_TYPE) for name, values in token_lists.items()
        }
        return pa.table(
            {**member_columns, "size": sizes[candidate_rows], **token_columns}
        )

    def compare(self, queries: pa.Table, members: pa.Table) -> np.ndarray:
        """Return a mask of matches between query sets and smaller group members, breaking size ties by node id.

        A query's overlap with the group's token union is an upper bound on its overlap with any member, so
        pairwise overlaps are computed only for queries whose bound reaches the threshold.
        """
        member_sets, (tokens, offsets) = flatten_lists(
            members["tokens"]
        ), flatten_lists(queries["tokens"])
        query_sizes = queries["size"].to_numpy()
        member_sizes = members["size"].to_numpy()
        in_union = find_sorted_indices(distinct(member_sets[0]), tokens) >= 0
        is_candidate = segment_sums(in_union, offsets) >= self.needed(query_sizes)
        is_match = np.zeros((len(queries), len(members)), bool)
        if is_candidate.any():
            common_tokens = distinct(
                tokens[in_union & is_candidate[offsets_to_parent_indices(offsets)]]
            )
            overlaps = count_shared_tokens(
                flatten_lists(queries["tokens"].filter(is_candidate)),
                member_sets,
                common_tokens,
            )
            is_match[is_candidate] = self.similar(
                overlaps, query_sizes[is_candidate], member_sizes
            )
        has_higher_id = queries["node"].to_numpy()[:, None] > members["node"].to_numpy()
        return is_match & (query_sizes[:, None] + has_higher_id > member_sizes)

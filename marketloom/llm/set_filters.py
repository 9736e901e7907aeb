"""Candidate filtering and verification for one pair of blocks in the Jaccard join.

Based on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008). Each filter
uses an upper bound on the intersection size, so there are no false negatives.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from marketloom.llm.corpus import mark_run_starts

_SUFFIX_RANGES = 8
_WORKING_CELLS = 1 << 19


def suffix_length(size: int | np.ndarray, threshold: Fraction) -> int | np.ndarray:
    """Return how many of a set's most common tokens follow its prefix. These alone cannot meet the threshold."""
    return -(-size * threshold.numerator // threshold.denominator) - 1


@dataclass(frozen=True)
class Block:
    """Concatenated token sets, each sorted rarest first. Tokens unique to one set are omitted but count in ``sizes``."""

    threshold: Fraction
    sizes: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray
    following: np.ndarray
    in_prefix: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Mapping], threshold: Fraction) -> "Block":
        """Build a block from rows holding each set's size (``n_shingles``) and its sorted, packed ``tokens``."""
        sizes, stored_counts = np.array(
            [(row["n_shingles"], len(row["tokens"]) // 8) for row in rows]
        ).T
        tokens = np.frombuffer(b"".join(row["tokens"] for row in rows), np.int64)
        set_indices = np.repeat(np.arange(len(rows)), stored_counts)
        n_following = np.cumsum(stored_counts)[set_indices] - 1 - np.arange(len(tokens))
        return cls(
            threshold,
            sizes,
            tokens,
            set_indices,
            n_following,
            n_following >= suffix_length(sizes, threshold)[set_indices],
        )

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each prefix token with the minimum size and maximum *reach* of the sets whose prefix contains it.

        If a token is the first that two sets share, only the tokens from it onwards can overlap. A set's reach is
        the largest set size it can still match with those tokens, which combines the length and positional filters.
        """
        prefix_idx = np.flatnonzero(self.in_prefix)
        prefix_idx = prefix_idx[np.argsort(self.tokens[prefix_idx])]
        tokens = self.tokens[prefix_idx]
        sizes = self.sizes[self.owners[prefix_idx]]
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_sizes = (self.following[prefix_idx] + 1) * (
            numerator + denominator
        ) // numerator - sizes
        starts = np.flatnonzero(mark_run_starts(tokens))
        return (
            tokens[starts],
            np.minimum.reduceat(sizes, starts),
            np.maximum.reduceat(max_match_sizes, starts),
        )


def find_similar_pairs(
    one: Block, other: Block | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique index pairs of sets that meet the threshold, across two blocks or within a single block."""
    is_self_join, other = other is None, other or one
    overlap, max_remaining = _join_prefixes(one, other)
    left, right = np.nonzero(np.triu(overlap, 1) if is_self_join else overlap)

    numerator, denominator = one.threshold.as_integer_ratio()
    min_overlap = -(
        -(one.sizes[left] + other.sizes[right]) * numerator // (numerator + denominator)
    )
    length_mask = np.minimum(one.sizes[left], other.sizes[right]) >= min_overlap
    position_mask = overlap[left, right] + max_remaining[left, right] >= min_overlap
    mask = length_mask & position_mask
    for overlap_fn in _suffix_overlap_bound, _intersection_sizes:
        left = left[mask]
        right = right[mask]
        min_overlap = min_overlap[mask]
        if not len(left):
            return left, right
        mask = overlap_fn(one, other, left, right) >= min_overlap
    return left[mask], right[mask]


def label_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node id in its component. Edges must be given in both directions."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _join_prefixes(one: Block, other: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's prefix overlap and an upper bound on the matches after its last shared prefix token."""
    shape = len(one.sizes), len(other.sizes)
    overlap = np.zeros(shape[0] * shape[1], np.int64)
    max_remaining = np.full(shape[0] * shape[1], one.sizes.max())
    probes = np.flatnonzero(one.in_prefix)
    index = np.flatnonzero(other.in_prefix)
    index = index[np.argsort(other.tokens[index])]
    indexed_tokens = other.tokens[index]
    for chunk in _iter_row_slices(len(probes), shape[1]):
        start, stop = (
            np.searchsorted(indexed_tokens, one.tokens[probes[chunk]], side)
            for side in ("left", "right")
        )
        left_pos = np.repeat(probes[chunk], stop - start)
        right_pos = index[
            np.arange(len(left_pos))
            + np.repeat(stop - np.cumsum(stop - start), stop - start)
        ]
        pair_idx = one.owners[left_pos] * shape[1] + other.owners[right_pos]
        overlap += np.bincount(pair_idx, minlength=len(overlap))
        np.minimum.at(
            max_remaining,
            pair_idx,
            np.minimum(one.following[left_pos], other.following[right_pos]),
        )
    return overlap.reshape(shape), max_remaining.reshape(shape)


def _suffix_overlap_bound(
    one: Block, other: Block, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Bound each pair's overlap by splitting the tokens at suffix pivots and summing the smaller count per range."""
    suffixes = np.sort(one.tokens[~one.in_prefix])
    pivots = suffixes[:: len(suffixes) // _SUFFIX_RANGES + 1]
    n_ranges = len(pivots) + 1

    def count_per_range(block: Block) -> np.ndarray:
        bin_idx = block.owners * n_ranges + np.searchsorted(pivots, block.tokens)
        return np.bincount(bin_idx, minlength=len(block.sizes) * n_ranges).reshape(
            -1, n_ranges
        )

    return np.minimum(count_per_range(one)[left], count_per_range(other)[right]).sum(
        axis=1
    )


def _intersection_sizes(
    one: Block, other: Block, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact intersection sizes using bitsets over the first block's vocabulary."""
    vocabulary = np.unique(one.tokens)
    width = len(vocabulary) // 64 + 1

    def build_bitsets(block: Block) -> np.ndarray:
        positions = np.searchsorted(vocabulary, block.tokens).clip(
            max=len(vocabulary) - 1
        )
        in_vocabulary = vocabulary[positions] == block.tokens
        positions = positions[in_vocabulary]
        bits = np.zeros(len(block.sizes) * width, np.uint64)
        np.add.at(
            bits,
            block.owners[in_vocabulary] * width + positions // 64,
            np.uint64(1) << (positions % 64).astype(np.uint64),
        )
        return bits.reshape(-1, width)

    left_bitsets = build_bitsets(one)
    right_bitsets = build_bitsets(other)
    popcounts = (
        np.bitwise_count(left_bitsets[left[chunk]] & right_bitsets[right[chunk]])
        for chunk in _iter_row_slices(len(left), width)
    )
    return np.hstack([counts.sum(axis=1, dtype=np.int64) for counts in popcounts])


def _iter_row_slices(n_rows: int, cells_per_row: int) -> Iterator[slice]:
    step = max(1, _WORKING_CELLS // cells_per_row)
    return (slice(start, start + step) for start in range(0, n_rows, step))

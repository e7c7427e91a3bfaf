"""Similarity join over a bounded group of token sets, by dual traversal of a signature tree.

A leaf holds one set's tokens as a bitmap. A node holds the OR of the bitmaps below it and the range
of their sizes, which together bound the overlap of any two sets under two nodes. A pair of nodes
whose bound is below the threshold is pruned along with its descendants (Mamoulis, Cheung and
Lian, "Similarity search in sets and categorical data using the signature tree", 2003).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from repeatscan.llm import ragged

# Keeps bitmaps sparse for the lowest few levels, where unrelated node pairs are pruned.
_BITS_PER_TOKEN = 32
_WORDS_PER_STEP = 1 << 18

# Takes the first and last leaves of the left and right nodes, and returns a mask of pairs to visit.
PairFilter = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class _TreeLevel(NamedTuple):
    """The nodes at one level of the tree.

    Attributes:
        smallest: Minimum size of any set below a node.
        largest: Maximum number of tokens that a set below it shares with other sets in the tree.
        hidden: Maximum number of tokens in one set that are lost to bit collisions in its bitmap.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> _TreeLevel:
        pair_starts = np.arange(0, len(self.smallest), 2)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return _TreeLevel(
            *(op.reduceat(values, pair_starts) for op, values in zip(reducers, self))
        )


class SignatureTree:
    """A binary tree over sets in the given order, for a Jaccard threshold in percent."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, percent: int) -> None:
        self._percent = percent
        self._sizes = np.diff(offsets)
        # A token unique to one set counts towards its size, but never towards an overlap.
        _, token_ids, token_counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = token_counts[token_ids] > 1
        self._tokens = token_ids[is_shared]
        self._lengths = ragged.row_sums(is_shared, offsets)
        self._starts = ragged.lengths_to_offsets(self._lengths)
        self._marked = np.zeros(len(token_counts), bool)

        num_words = int(self._lengths.mean() * _BITS_PER_TOKEN) // 64 + 1
        word, bit = np.divmod(tokens[is_shared] % (64 * num_words), 64)
        bitmaps = np.zeros((len(self._sizes), num_words), np.uint64)
        flat_indices = ragged.lengths_to_row_ids(self._lengths) * num_words + word
        np.bitwise_or.at(
            bitmaps.ravel(), flat_indices, np.uint64(1) << bit.astype(np.uint64)
        )
        leaves = _TreeLevel(
            bitmaps,
            self._sizes,
            self._lengths,
            self._lengths - _count_set_bits(bitmaps),
        )
        self._levels = [leaves]
        while len(self._levels[-1].smallest) > 1:
            self._levels.append(self._levels[-1].parents())

    def candidates(self, pair_filter: PairFilter) -> Iterator[tuple[int, np.ndarray]]:
        """Yield leaves, each with the higher-indexed leaves that the bounds cannot rule out.

        The traversal is depth-first and batched, so memory use is bounded and ``pair_filter`` can
        use the results of earlier candidates.
        """
        batch_size = max(64, _WORDS_PER_STEP // self._levels[0].bitmaps.shape[1])
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            mask = pair_filter(
                *self._leaves(height, left), *self._leaves(height, right)
            )
            left, right = self._prune(self._levels[height], left[mask], right[mask])
            if height:
                left, right = self._children(height, left, right)
                for i in reversed(range(0, len(left), batch_size)):
                    stack.append(
                        (
                            height - 1,
                            left[i : i + batch_size],
                            right[i : i + batch_size],
                        )
                    )
            elif len(order := np.argsort(left[left < right], kind="stable")):
                left, right = left[left < right][order], right[left < right][order]
                leaves, starts = np.unique(left, return_index=True)
                yield from zip(leaves.tolist(), np.split(right, starts[1:]))

    def linked(self, leaf: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to ``leaf`` meets the threshold."""
        leaf_tokens = self._tokens[self._starts[leaf] : self._starts[leaf + 1]]
        lengths = self._lengths[candidates]
        self._marked[leaf_tokens] = True
        in_leaf = self._marked[
            self._tokens[ragged.ranges(self._starts[candidates], lengths)]
        ]
        self._marked[leaf_tokens] = False
        overlap = ragged.row_sums(in_leaf, ragged.lengths_to_offsets(lengths))
        return candidates[
            self._enough(overlap, self._sizes[leaf] + self._sizes[candidates])
        ]

    def _enough(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self._percent * (size_sums - overlap)

    def _prune(
        self, level: _TreeLevel, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        size_sums = level.smallest[left] + level.smallest[right]
        size_mask = self._enough(
            np.minimum(level.largest[left], level.largest[right]), size_sums
        )
        left, right = left[size_mask], right[size_mask]
        max_overlap = _count_set_bits(level.bitmaps[left] & level.bitmaps[right])
        max_overlap += np.minimum(level.hidden[left], level.hidden[right])
        bitmap_mask = self._enough(max_overlap, size_sums[size_mask])
        return left[bitmap_mask], right[bitmap_mask]

    def _children(
        self, height: int, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        left = (2 * left[:, None] + (0, 0, 1, 1)).ravel()
        right = (2 * right[:, None] + (0, 1, 0, 1)).ravel()
        is_valid = (left <= right) & (right < len(self._levels[height - 1].smallest))
        return left[is_valid], right[is_valid]

    def _leaves(self, height: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return nodes << height, np.minimum((nodes + 1) << height, len(self._sizes)) - 1


def _count_set_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def link_leaves(
    tree: SignatureTree,
    copies: np.ndarray,
    build_count: int,
    self_join: bool,
    count_links: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Join the first ``build_count`` leaves with the rest, and with each other if ``self_join``.

    Unless ``count_links`` is set, nodes whose leaves are already connected are skipped, so that a
    cluster of near-duplicates needs far fewer comparisons than it has pairs.

    Returns:
        For each leaf, the lowest leaf index in its connected component, and the total ``copies``
        of the matches found for it.
    """
    labels = np.arange(len(copies))
    links = np.zeros(len(copies), np.int64)

    def should_visit(left, left_end, right, right_end):
        mask = (left < build_count) & (self_join | (right_end >= build_count))
        if count_links:
            return mask
        run_ids = np.cumsum(np.diff(labels, prepend=0) != 0)
        is_uniform = (run_ids[left] == run_ids[left_end]) & (
            run_ids[right] == run_ids[right_end]
        )
        return mask & ~(is_uniform & (labels[left] == labels[right]))

    for leaf, candidates in tree.candidates(should_visit):
        if not count_links:
            candidates = candidates[labels[candidates] != labels[leaf]]
        if len(candidates) and len(candidates := tree.linked(leaf, candidates)):
            links[leaf] += copies[candidates].sum()
            links[candidates] += copies[leaf]
            to_merge = np.zeros(len(labels), bool)
            to_merge[labels[candidates]] = to_merge[labels[leaf]] = True
            labels[to_merge[labels]] = to_merge.argmax()
    return labels, links

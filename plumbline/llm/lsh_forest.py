"""Task-local components of a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Every text has one label per tree, a string of MinHash digits. Two texts of Jaccard similarity s share the first d
digits of a label with probability s^d. Sorted labels form an implicit prefix trie: each node is a contiguous range.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from plumbline.llm.batches import (
    expand_ranges,
    sizes_to_offsets,
    find_run_offsets,
    slice_by_weight,
)
from plumbline.llm.text import SPACE, TextBatch, mix64, find_true_runs, hash_word_ngrams

DIGIT_DTYPE = np.dtype("<u2")
_PAIR_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity threshold and search parameters for the LSH forest.

    A pair with similarity exactly `threshold` is found with probability at least `target_recall`; recall is much
    higher for more similar pairs. A task compares two blocks, each limited to roughly `block_texts` texts or
    `block_shingles` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    trees: int = 32
    depth: int = 6
    block_texts: int = 512
    block_shingles: int = 500_000

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.target_recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the target recall in (0, 1)."
            )
        if self.falls_short(1, crowd=2):
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.target_recall} at {self.threshold}."
            )

    def falls_short(
        self, prefix_length: int, crowd: int | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether `prefix_length` misses the target recall for a text with up to `crowd` matches."""
        return (
            crowd * (1 - self.threshold**prefix_length) ** self.trees
            > 1 - self.target_recall
        )

    @property
    def shortest_prefix(self) -> int:
        """The prefix length that meets the target recall for a full block. Work is partitioned at this depth."""
        return next(
            (
                d
                for d in range(self.depth, 1, -1)
                if not self.falls_short(d, max(2, self.block_texts))
            ),
            1,
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature digits for a candidate pair.

        This cutoff uses at most 0.1% of the false negative rate allowed by `target_recall`.
        """
        num_digits = self.trees * self.depth
        s = self.threshold
        cdf = 0.0
        for num_matches in range(num_digits if s < 1 else 0):
            log_comb = math.log(math.comb(num_digits, num_matches))
            cdf += math.exp(
                log_comb
                + num_matches * math.log(s)
                + (num_digits - num_matches) * math.log1p(-s)
            )
            if cdf > (1 - self.target_recall) / 1000:
                return num_matches
        return num_digits

    def shingle_sets(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, splitting on whitespace and ignoring case."""
        batch = TextBatch(texts)
        starts, stops = find_true_runs(batch.classes() < SPACE)
        ngrams, offsets = hash_word_ngrams(
            batch.hashes(starts, stops), batch.bounds_among(starts), self.shingle_words
        )
        sorted_shingles = (
            np.sort(ngrams[start:stop]) for start, stop in zip(offsets, offsets[1:])
        )
        return [
            shingles[find_run_offsets(shingles)[:-1]] for shingles in sorted_shingles
        ]

    def sign(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute a MinHash signature of `trees * depth` digits per set. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        non_empty = np.flatnonzero(sizes)
        starts = sizes_to_offsets(sizes)[non_empty]
        hashes = np.concatenate(shingle_sets).astype(np.uint32)
        factors = mix64(
            np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)
        ).astype(np.uint32) | np.uint32(1)
        signatures = np.zeros((len(shingle_sets), len(factors)), DIGIT_DTYPE)
        permuted = np.empty_like(hashes)
        for column, factor in enumerate(factors):
            np.multiply(hashes, factor, out=permuted)
            signatures[non_empty, column] = np.minimum.reduceat(permuted, starts)
        return signatures


class TrieIndex:
    """An index of LSH subtrees stored as one sorted array. Rows with the same tile ID belong to the same subtree."""

    def __init__(
        self,
        config: LshForestConfig,
        tile_ids: np.ndarray,
        trees: np.ndarray,
        signatures: np.ndarray,
    ):
        self._forest, self._trees = config, trees
        digits = signatures.reshape(len(trees), config.trees, config.depth)
        self._by_level = np.ascontiguousarray(digits.transpose(2, 0, 1))
        labels = digits[np.arange(len(trees)), trees]
        self._order = np.lexsort([*labels.T[::-1], trees, tile_ids])
        keys = np.column_stack([tile_ids, trees, labels])[self._order]
        self._shared_with_previous = np.append(
            -2, np.cumprod(keys[1:] == keys[:-1], axis=1).sum(axis=1) - 2
        )

    def prefixes_for_recall(self) -> np.ndarray:
        """Return the shortest prefix length to search for each row.

        Starting from the full label, drop one digit at a time while the expected number of missed matches in the
        parent node exceeds what the target recall allows. Dense regions are therefore searched more widely.
        """
        prefix_lengths = np.full(len(self._order), self._forest.depth)
        for depth in range(
            self._forest.depth - 1, self._forest.shortest_prefix - 1, -1
        ):
            starts, stops = self._nodes(depth)
            prefix_lengths[
                self._order[self._forest.falls_short(depth + 1, stops - starts)]
            ] = depth
        return prefix_lengths

    def candidates(
        self, prefix_lengths: np.ndarray, sides: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of candidate row pairs, searching from full labels down to `prefix_lengths`.

        Each pair is assigned to the first tree with its longest common prefix, so it is emitted once per forest.
        Pairs on the same non-zero side, or whose set sizes or signatures rule out a match, are skipped.
        """
        positions = np.arange(len(self._order))
        prev_stops = positions + 1
        min_matches = self._forest.least_agreement
        for depth in range(self._forest.depth, self._forest.shortest_prefix - 1, -1):
            stops = np.where(
                prefix_lengths[self._order] <= depth, self._nodes(depth)[1], prev_stops
            )
            for row_slice in slice_by_weight(stops - prev_stops, _PAIR_BATCH_SIZE):
                range_idx, right_positions = expand_ranges(
                    prev_stops[row_slice], stops[row_slice]
                )
                left = self._order[positions[row_slice][range_idx]]
                right = self._order[right_positions]
                size_ratio = np.minimum(sizes[left], sizes[right]) / np.maximum(
                    sizes[left], sizes[right]
                )
                is_candidate = (sides[left] + sides[right] == 0) & (
                    size_ratio >= self._forest.threshold
                )
                yield self._owned(left[is_candidate], right[is_candidate], min_matches)
            prev_stops = stops

    def _nodes(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each sorted position, return the range of positions sharing its first `prefix_length` digits."""
        is_first = self._shared_with_previous < prefix_length
        offsets = np.append(np.flatnonzero(is_first), len(is_first))
        node_idx = np.cumsum(is_first) - 1
        return offsets[node_idx], offsets[node_idx + 1]

    def _owned(
        self, left: np.ndarray, right: np.ndarray, min_matches: int
    ) -> tuple[np.ndarray, np.ndarray]:
        shape = (len(left), self._forest.trees)
        in_prefix = np.ones(shape, np.uint8)
        prefix_lengths = np.zeros(shape, np.uint8)
        matches = np.zeros(shape, np.uint8)
        for digits in self._by_level:
            is_equal = (digits.take(left, axis=0) == digits.take(right, axis=0)).view(
                np.uint8
            )
            in_prefix &= is_equal
            prefix_lengths += in_prefix
            matches += is_equal
        pair_idx = np.flatnonzero(prefix_lengths.argmax(axis=1) == self._trees[left])
        pair_idx = pair_idx[matches[pair_idx].sum(axis=1) >= min_matches]
        return left[pair_idx], right[pair_idx]


def count_shared_shingles(
    shingle_sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of each pair of sets, using bitmaps of shingles that occur more than once."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    set_idx = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )[order]
    counts = np.diff(find_run_offsets(shingles[order]))
    shared_counts = counts[counts > 1]
    bit_idx = np.repeat(np.arange(len(shared_counts)), shared_counts)
    width = len(shared_counts) // 64 + 1
    bitmaps = np.zeros((len(shingle_sets), width), np.uint64)
    flat_idx = set_idx[np.repeat(counts > 1, counts)] * width + bit_idx // 64
    np.add.at(
        bitmaps.reshape(-1), flat_idx, np.uint64(1) << (bit_idx % 64).astype(np.uint64)
    )
    step = max(1, 2**18 // width)
    intersections = (
        bitmaps[left[i : i + step]] & bitmaps[right[i : i + step]]
        for i in range(0, len(left), step)
    )
    return np.concatenate(
        [np.bitwise_count(bits).sum(axis=1, dtype=np.int64) for bits in intersections]
    )

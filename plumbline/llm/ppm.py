"""Static prediction by partial matching (PPM), using escape method C with exclusion.

Each byte is encoded in the longest known context. If it was never seen in that context, the model encodes an escape
and backs off to the next shorter context, excluding bytes seen in the longer one. Below the empty context, all
remaining bytes are equally likely. An n-gram packs a context and its next byte into an integer, with the next byte
in the least significant position.
"""

from typing import NamedTuple

import numpy as np

from plumbline.llm.batches import find_run_offsets

MAX_ORDER = 6


class _Level(NamedTuple):
    """The tree nodes for one context length, stored as sorted keys with their code lengths in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """A PPM model for one language, built from counts of n-grams with `order` context bytes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_Level] = []
        prev_counts = prev_totals = None
        for length in range(order + 1):
            keys, inverse = np.unique(_suffix(ngrams, length + 1), return_inverse=True)
            ngram_counts = np.bincount(inverse, counts)
            offsets = find_run_offsets(keys >> 8)
            contexts = keys[offsets[:-1]] >> 8
            distinct_counts = np.diff(offsets)
            totals = np.add.reduceat(ngram_counts, offsets[:-1]) + distinct_counts
            # Exclusions depend only on the context being escaped, so include their adjustment in the escape cost.
            if length:
                prev_level = self._levels[-1]
                excluded_counts = prev_counts[
                    np.searchsorted(prev_level.grams, _suffix(keys, length))
                ]
                backoff_totals = prev_totals[
                    np.searchsorted(prev_level.contexts, _suffix(contexts, length - 1))
                ]
                remaining_mass = (
                    1 - np.add.reduceat(excluded_counts, offsets[:-1]) / backoff_totals
                )
            else:
                remaining_mass = np.maximum(256 - distinct_counts, 1) / 256
            ngram_bits = np.log2(np.repeat(totals, distinct_counts) / ngram_counts)
            self._levels.append(
                _Level(
                    keys,
                    ngram_bits,
                    contexts,
                    np.log2(totals / distinct_counts * remaining_mass),
                )
            )
            prev_counts, prev_totals = ngram_counts, totals

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length, in bits, of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            keys = _suffix(ngrams[pending], length + 1)
            indices, has_ngram = _lookup_keys(level.grams, keys)
            bits[pending[has_ngram]] += level.gram_bits[indices[has_ngram]]
            pending = pending[~has_ngram]
            indices, has_context = _lookup_keys(level.contexts, keys[~has_ngram] >> 8)
            bits[pending[has_context]] += level.escape_bits[indices[has_context]]
        bits[pending] += 8
        return bits


def extract_ngrams(data: bytes, order: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte from position `order` onwards."""
    padded = bytes(7 - order) + data
    sliding_windows = np.ndarray(max(0, len(data) - order), ">i8", padded, strides=1)
    return _suffix(sliding_windows.astype(np.int64), order + 1)


def _suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (256**length - 1)


def _lookup_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == query_keys

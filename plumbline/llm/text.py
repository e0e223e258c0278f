"""Store a batch of texts as one code point array for vectorised word splitting and hashing."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from plumbline.llm.batches import expand_ranges, sizes_to_offsets

# Character classes. Caseless letters and combining marks are treated as lowercase.
LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, SPACE, NEWLINE = CLASSES = range(7)

_PROSE_PUNCTUATION = ".,;:!?'\"()-‘’“”«»¿¡–—…。、，"
_HASH_BASE = 0x9E3779B97F4A7C15


class TextBatch:
    """Concatenated, newline-terminated texts. `bounds` holds each start offset, followed by the total length."""

    def __init__(self, texts: Sequence[str]):
        self.count = len(texts)
        self.bounds = sizes_to_offsets([len(text) + 1 for text in texts])
        self.points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.int32
        )
        self._alphabet = np.flatnonzero(np.bincount(self.points))

    def translate(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through `func`, calling it once per distinct character."""
        lookup = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        lookup[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup.take(self.points)

    def classes(self) -> np.ndarray:
        return self.translate(character_class, np.uint8)

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a case-insensitive, position-independent 64-bit hash of each character span."""
        prefix_sums = np.zeros(len(self.points) + 1, np.uint64)
        prefix_sums[1:] = _powers(_HASH_BASE, len(self.points))
        prefix_sums[1:] *= self.translate(
            lambda character: ord(character.lower()[0]) + 1, np.uint32
        )
        np.cumsum(prefix_sums, out=prefix_sums)
        return mix64(
            (prefix_sums[stops] - prefix_sums[starts])
            * _powers(pow(_HASH_BASE, -1, 2**64), len(self.points))[starts]
        )

    def bounds_among(self, positions: np.ndarray) -> np.ndarray:
        """Return each text's start offset into the sorted character `positions`, followed by the total count."""
        return np.searchsorted(positions, self.bounds)


def character_class(character: str) -> int:
    if character.isalpha() or unicodedata.category(character).startswith("M"):
        return UPPER if character.isupper() else LOWER
    if character.isspace():
        return NEWLINE if character == "\n" else SPACE
    if character.isdecimal():
        return DIGIT
    return PUNCTUATION if character in _PROSE_PUNCTUATION else SYMBOL


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def hash_word_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams and the per-text offsets into them.

    A text with fewer than `ngram_size` words yields one n-gram of all its words. A text with no words yields none.
    """
    word_counts = np.diff(offsets)
    ngram_counts = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    text_indices, ngram_starts = expand_ranges(
        offsets[:-1], offsets[:-1] + ngram_counts
    )
    available_words = word_counts[text_indices]
    ngram_hashes = np.zeros(len(ngram_starts), np.uint64)
    for step in range(ngram_size):
        ngram_hashes *= np.uint64(_HASH_BASE)
        ngram_hashes += word_hashes.take(ngram_starts + step, mode="clip") * (
            step < available_words
        )
    return mix64(ngram_hashes), sizes_to_offsets(ngram_counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finaliser so that each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)

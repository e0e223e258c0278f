"""Tokenization and feature extraction for the PII tagger, based on the shapes of tokens and their neighbours.

A token is a run of letters, a run of digits, or any other single non-space character. Features encode only a
word's shape and whether it is a cue word, never the word itself, so the tagger generalises to unseen names.
"""

import numpy as np

from plumbline.llm.text import DIGIT, LOWER, SPACE, UPPER, TextBatch

# Cue words that signal PII or form part of it, grouped by category.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau madame monsieur mme señor señora sr sra",
    "street": "street st avenue ave road rd lane drive boulevard blvd court",
    "month": "january february march april may june july august september october november december",
    "birth": "born birth birthday dob",
    "phone": "phone telephone tel mobile cell fax call",
    "insurance": "ssn security",
    "name": "name",
    "at": "at",
    "dot": "dot",
    "domain": "com org net edu gov io",
    "reference": "order invoice isbn version build ticket serial item",
}
_PUNCTUATION = "\n@.,-+()/:[]_'#"

_EDGE, _LOWER_WORD, _CAPITALISED, _UPPER_WORD, _INITIAL, _OTHER_MARK = range(6)
_MAX_NUMBER_LENGTH = 12
_FIRST_PUNCTUATION_SHAPE = _OTHER_MARK + _MAX_NUMBER_LENGTH + 1
# Each shape has two variants: preceded by whitespace, or attached to the previous token.
_SHAPE_COUNT = 2 * (_FIRST_PUNCTUATION_SHAPE + len(_PUNCTUATION))
_TOKEN_TYPE_COUNT = _SHAPE_COUNT * (len(CUES) + 1)

# Relative token offsets for unigram features (shape and cue) and bigram features (shape and next token's shape).
_SINGLES = (-3, -2, -1, 0, 1, 2, 3)
_PAIRS = (-2, -1, 0, 1)
_CONTEXT_RADIUS = 3
FEATURE_COUNT = len(_SINGLES) * _TOKEN_TYPE_COUNT + len(_PAIRS) * _SHAPE_COUNT**2


class TokenBatch:
    """The tokens of a batch of texts. `starts` and `stops` are code point offsets within each token's source text."""

    def __init__(self, texts: list[str]):
        batch = TextBatch(texts)
        classes = batch.classes()
        caseless_classes = np.maximum(classes, UPPER)
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = (caseless_classes[1:] != caseless_classes[:-1]) | (
            caseless_classes[1:] > DIGIT
        )
        boundaries = np.flatnonzero(is_boundary)
        non_space_indices = np.flatnonzero(classes[boundaries[:-1]] != SPACE)
        starts = boundaries[non_space_indices]
        stops = boundaries[non_space_indices + 1]

        self.bounds = batch.bounds_among(starts)
        self.owners = np.repeat(np.arange(batch.count), np.diff(self.bounds))
        self.starts, self.stops = (
            starts - batch.bounds[self.owners],
            stops - batch.bounds[self.owners],
        )
        self._shapes = 2 * _shapes(batch, classes, starts, stops) + (
            classes[starts - 1] < SPACE
        )
        self._cues = _cues(batch.hashes(starts, stops))

    def features(self) -> np.ndarray:
        """Return weight indices by feature template (rows) and token (columns). Texts are padded with `_EDGE`."""
        positions = np.arange(len(self.owners)) + _CONTEXT_RADIUS * (self.owners + 1)
        shapes, token_types = np.zeros(
            (2, positions[-1] + _CONTEXT_RADIUS + 1), np.int32
        )
        shapes[positions], token_types[positions] = (
            self._shapes,
            self._shapes + _SHAPE_COUNT * self._cues,
        )
        bigrams = (
            shapes * _SHAPE_COUNT
            + np.roll(shapes, -1)
            + len(_SINGLES) * _TOKEN_TYPE_COUNT
        )
        return np.array(
            [
                token_types[positions + offset] + index * _TOKEN_TYPE_COUNT
                for index, offset in enumerate(_SINGLES)
            ]
            + [
                bigrams[positions + offset] + index * _SHAPE_COUNT**2
                for index, offset in enumerate(_PAIRS)
            ]
        )


def _shapes(
    batch: TextBatch, classes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    first_class = classes[starts]
    last_class = classes[stops - 1]
    lengths = stops - starts
    punctuation_shapes = np.full(129, _OTHER_MARK)
    punctuation_shapes[list(_PUNCTUATION.encode())] = (
        _FIRST_PUNCTUATION_SHAPE + np.arange(len(_PUNCTUATION))
    )
    capitalised_shapes = np.where(
        lengths == 1, _INITIAL, np.where(last_class == UPPER, _UPPER_WORD, _CAPITALISED)
    )
    return np.select(
        [first_class == LOWER, first_class == UPPER, first_class == DIGIT],
        [
            _LOWER_WORD,
            capitalised_shapes,
            _OTHER_MARK + np.minimum(lengths, _MAX_NUMBER_LENGTH),
        ],
        punctuation_shapes.take(batch.points[starts], mode="clip"),
    )


def _cues(hashes: np.ndarray) -> np.ndarray:
    """Return each token's cue category as a 1-based index into `CUES`, or 0 if it is not a cue word."""
    category_by_word = {
        word: category
        for category, words in enumerate(CUES.values(), 1)
        for word in words.split()
    }
    lexicon = TextBatch(list(category_by_word))
    cue_hashes = lexicon.hashes(lexicon.bounds[:-1], lexicon.bounds[1:] - 1)
    # Prefilter on the low 16 bits to rule out most tokens, then compare full hashes for the remaining candidates.
    candidates = np.flatnonzero(
        np.isin(hashes.astype(np.uint16), cue_hashes.astype(np.uint16), kind="table")
    )
    match_indices, word_indices = np.nonzero(hashes[candidates, None] == cue_hashes)
    cues = np.zeros(len(hashes), np.int32)
    cues[candidates[match_indices]] = np.array(list(category_by_word.values()))[
        word_indices
    ]
    return cues

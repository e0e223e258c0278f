"""Tokenize documents with a per-word cache, producing exactly the same ids as the `tokenizers` library."""

import json
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plumbline.llm.batches import (
    to_binary_array,
    byte_sizes,
    flatten_bytes,
    sizes_to_offsets,
    slice_by_weight,
)
from plumbline.llm.tables import sanitise_text

_CHUNK_BYTES = 2**22
_CACHED_WORDS = 600_000

# Tokenizer settings that allow per-word encoding: lowercase, drop whitespace, never merge letters with punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1 letters that the normalisation above leaves unchanged.
_PLAIN_LETTERS = "".join(
    letter
    for letter in map(chr, range(256))
    if letter.isalpha() and letter == letter.lower()
)
# These settings always split on this whitespace, and between an ASCII letter and one of these punctuation marks.
_WHITESPACE = b" \t\n\r"
_PUNCTUATION = b'!"#$%&()*,.:;?'


class Vocabulary:
    """A `tokenizers` definition and the end-of-document id. The file is read once and serialised with the tasks."""

    def __init__(self, path: str, end_id: int):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        max_id = max(end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
        self.dtype = np.dtype(np.uint16 if max_id < 2**16 else np.uint32)
        settings = json.loads(self.definition)
        self.is_wordwise = (
            (settings["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
            and (settings["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORDWISE_PRE_TOKENIZERS
            and all(_is_unsplittable(token) for token in settings["added_tokens"])
        )


def tokenize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `text` with `ids` (token ids plus the end id, packed as `vocabulary.dtype`) and a `doc_tokens` count."""
    passthrough_columns = [name for name in documents.columns if name != "text"]
    texts = documents.select(*passthrough_columns, sanitise_text("text").alias("text"))
    # Workers reuse their copy of a broadcast variable across tasks, which preserves the encoder's word cache.
    encoder_cache = documents.sparkSession.sparkContext.broadcast([])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not encoder_cache.value:
            encoder_cache.value.append(Encoder(vocabulary))
        encoder = encoder_cache.value[0]
        for batch in batches:
            for row_slice in slice_by_weight(byte_sizes(batch["text"]), _CHUNK_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                terminated_ids = to_binary_array(
                    np.insert(ids, offsets[1:], vocabulary.end_id),
                    offsets + np.arange(len(offsets)),
                )
                yield batch[row_slice].select(passthrough_columns).append_column(
                    "ids", terminated_ids
                )

    encoded = texts.mapInArrow(
        encode_batches,
        texts.select(*passthrough_columns, F.lit(b"").alias("ids")).schema,
    )
    return encoded.withColumn(
        "doc_tokens", (F.octet_length("ids") / vocabulary.dtype.itemsize).cast("long")
    )


class Encoder:
    """Per-worker tokenizer that caches encoded words when the vocabulary supports per-word encoding."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = (
            _WordCache(self._tokenizer, vocabulary.dtype)
            if vocabulary.is_wordwise
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        dtype = self._vocabulary.dtype
        if not self._vocabulary.is_wordwise:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            id_arrays = [np.array(encoding.ids, dtype) for encoding in encodings]
            return np.concatenate(id_arrays), sizes_to_offsets(
                [len(ids) for ids in id_arrays]
            )
        words, word_offsets = _split_words(texts)
        dictionary_array = words.dictionary_encode()
        distinct_words = dictionary_array.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
        encoded = pa.array(
            [self._known[word] for word in distinct_words], pa.large_binary()
        )
        self._known.trim()
        data, byte_offsets = flatten_bytes(encoded.take(dictionary_array.indices))
        return data.view(dtype), byte_offsets[word_offsets] // dtype.itemsize


class _WordCache(dict):
    """Cache of packed token ids by word. Evicts the newest entries first, since common words tend to appear early."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._code = dtype.char
        self._spelling = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in _PLAIN_LETTERS
        }

    def __missing__(self, word: str) -> bytes:
        is_ascii = word.isascii()
        if not (word.isalpha() and (is_ascii or max(word) <= "\xff")):
            encoded = array(
                self._code, self._tokenizer.encode(word, add_special_tokens=False).ids
            ).tobytes()
        elif (lower := word.lower()) != word:
            encoded = self[lower]
        else:
            # Skip normalisation and pre-tokenization: they dominate the tokenizer's cost and are no-ops here.
            tokens = self._merge(word if is_ascii else word.translate(self._spelling))
            encoded = array(self._code, [token.id for token in tokens]).tobytes()
        self[word] = encoded
        return encoded

    def trim(self) -> None:
        for _ in range(len(self) - _CACHED_WORDS):
            self.popitem()


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries. Return the words and the per-text offsets into them."""
    data, offsets = flatten_bytes(texts)
    is_word_byte = ~_byte_mask(data, _WHITESPACE)
    is_punctuation = _byte_mask(data, _PUNCTUATION)
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    is_word_start = np.ones(len(data) + 1, bool)
    is_word_start[1:-1] = ~is_word_byte[:-1] | (is_letter[:-1] & is_punctuation[1:])
    is_word_start[offsets] = True
    is_word_start = is_word_start[:-1] & is_word_byte
    word_bytes = data[is_word_byte]
    words = to_binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_values for byte in range(256))),
        bool,
    )


def _is_unsplittable(added_token: dict) -> bool:
    content = added_token["content"]
    is_plain = not (
        added_token["normalized"] or added_token["single_word"] or content.isalpha()
    )
    return is_plain and not set(content.encode()) & set(_WHITESPACE + _PUNCTUATION)

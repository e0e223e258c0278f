"""Compression-based language identification: predict the language whose PPM model encodes a text in the fewest bits."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.batches import (
    byte_sizes,
    sizes_to_offsets,
    slice_by_weight,
    map_text_batches,
)
from plumbline.llm.ppm import MAX_ORDER, ContextTree, extract_ngrams
from plumbline.llm.tables import sanitise_text
from plumbline.llm.text import UPPER, TextBatch, character_class

UNDETERMINED = "und"
_BYTES_AT_ONCE = 2**20
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """One byte-level context tree per language, over lower-cased text with each run of non-letters replaced by a space."""

    trees: dict[str, ContextTree]
    order: int

    def identify(self, text: Column | str) -> Column:
        """Predict the language of the full text, returning a struct (lang, score, bits_per_byte).

        `score` is the predicted language's posterior probability, normalised over all languages and an uncompressed
        baseline, so unknown scripts score near 0. Ties are broken by language name. If the text is null or has no
        letters, or the model has no languages, the result is `und` with score 0 and null `bits_per_byte`.
        """
        return map_text_batches(
            text,
            self._identify,
            "lang string, score double, bits_per_byte double",
            _BYTES_AT_ONCE,
        )

    def code_lengths(self, streams: list[bytes]) -> np.ndarray:
        """Return the code length in bits of each non-empty normalised text (rows) under each language (columns)."""
        offsets = sizes_to_offsets([self.order + len(stream) for stream in streams])
        padded_bytes = b"".join(b" " * self.order + stream for stream in streams)
        total_bits = np.zeros((len(streams), len(self.trees)))
        for chunk_start in range(0, len(padded_bytes) - self.order, _BYTES_AT_ONCE):
            ngrams = extract_ngrams(
                padded_bytes[chunk_start : chunk_start + _BYTES_AT_ONCE + self.order],
                self.order,
            )
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            sort_order = np.argsort(unique_ngrams)
            ngram_bits = np.empty(len(unique_ngrams))
            position_bits = np.zeros(len(ngrams) + 1)
            # Skip the n-grams between consecutive streams, which only encode padding.
            spans = np.clip(
                np.column_stack([offsets[:-1], offsets[1:] - self.order]) - chunk_start,
                0,
                len(ngrams),
            )
            rows_in_chunk = np.flatnonzero(spans[:, 1] > spans[:, 0])
            for lang_index, tree in enumerate(self.trees.values()):
                ngram_bits[sort_order] = tree.code_lengths(unique_ngrams[sort_order])
                ngram_bits.take(indices, out=position_bits[:-1], mode="clip")
                total_bits[rows_in_chunk, lang_index] += np.add.reduceat(
                    position_bits, spans[rows_in_chunk].reshape(-1)
                )[::2]
        return total_bits

    def _identify(self, texts: list[str]) -> pa.Array:
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        valid_rows = [
            row
            for row, text in enumerate(texts)
            if self.trees and any(map(str.isalpha, text))
        ]
        if valid_rows:
            streams = normalise_texts([texts[row] for row in valid_rows])
            sizes = np.array([len(stream) for stream in streams])
            bits = self.code_lengths(streams)
            bits_with_baseline = np.column_stack([bits, 8.0 * sizes])
            likelihoods = np.exp2(
                bits_with_baseline.min(axis=1, keepdims=True) - bits_with_baseline
            )
            langs[valid_rows] = np.array(list(self.trees), object)[bits.argmin(axis=1)]
            scores[valid_rows], bits_per_byte[valid_rows] = (
                likelihoods[:, :-1].max(axis=1) / likelihoods.sum(axis=1),
                bits.min(axis=1) / sizes,
            )
        fields = [
            pa.array(langs, pa.string()),
            pa.array(scores),
            pa.array(bits_per_byte, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "bits_per_byte"])


def fit_languages(
    training_df: DataFrame,
    order: int = 4,
    max_documents: int = 5000,
    max_bytes: int = 2**23,
    max_languages: int = 512,
) -> LanguageModel:
    """Fit one context tree per language from the n-gram counts in `training_df` (text, lang).

    Each language is trained on at most `max_documents` distinct, untruncated texts, sampled by hash until `max_bytes`
    is reached. This bounds the size of the model, which is sent to every task. Rows with a null language or no
    letters are ignored. Raises ValueError if there are more than `max_languages` labels.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}.")
    texts = training_df.select(
        F.col("lang").cast("string"), sanitise_text("text").alias("text")
    )
    hashed_texts = texts.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53)
    text_counts = (
        hashed_texts.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages.")
    if not text_counts:
        return LanguageModel({}, order)

    # Downsample each language with a safety margin before the shuffle, then apply the exact limits to the smaller set.
    sampling_rates = F.create_map(
        *(
            F.lit(x)
            for lang, n_texts in text_counts
            for x in (lang, (1.5 * max_documents + 50) / max(n_texts, 1))
        )
    )
    preceding_window = (
        Window.partitionBy("lang")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_limits = (F.count("*").over(preceding_window) < max_documents) & (
        F.zeroifnull(F.sum(F.octet_length("text")).over(preceding_window)) < max_bytes
    )
    downsampled = hashed_texts.filter(
        F.col("draw") < sampling_rates[F.col("lang")]
    ).distinct()
    sample = (
        downsampled.withColumn("has_room", within_limits)
        .filter("has_room")
        .select("lang", "text")
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in slice_by_weight(byte_sizes(lang_texts), _BYTES_AT_ONCE):
                    ngrams = [
                        extract_ngrams(b" " * order + stream, order)
                        for stream in normalise_texts(lang_texts[chunk].to_pylist())
                    ]
                    unique_ngrams, counts = np.unique(
                        np.concatenate(ngrams), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(unique_ngrams)),
                            "gram": unique_ngrams,
                            "times": counts,
                        }
                    )

    partial_counts = sample.mapInArrow(
        count_ngrams, "lang string, gram long, times long"
    )
    ngram_counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    by_language = ngram_counts.group_by("lang", use_threads=False).aggregate(
        [("gram", "list"), ("times", "list")]
    )
    trees = {
        lang.as_py(): ContextTree(
            ngrams.values.to_numpy(), counts.values.to_numpy(), order
        )
        for lang, ngrams, counts in zip(
            *by_language.sort_by("lang")
            .select(["lang", "gram_list", "times_list"])
            .columns
        )
    }
    return LanguageModel(trees, order)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep documents identified as one of `languages` with a score of at least `min_score`, preserving all columns.

    `languages` defaults to every language in the model.
    """
    allowed_languages = F.lit(
        list(model.trees if languages is None else languages)
    ).cast("array<string>")
    prediction = model.identify("text")
    return documents.filter(
        F.array_contains(allowed_languages, prediction["lang"])
        & (prediction["score"] >= min_score)
    )


def normalise_texts(texts: list[str]) -> list[bytes]:
    """Convert texts to model input: lower-cased words, each followed by a single space, encoded as UTF-8."""
    batch = TextBatch(texts)
    code_points = batch.translate(
        lambda char: ord(char.lower()[0]) if character_class(char) <= UPPER else _SPACE,
        np.uint32,
    )
    is_letter = code_points != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    offsets = sizes_to_offsets(
        np.add.reduceat(keep_mask, batch.bounds[:-1], dtype=np.int64)
    )
    normalised = code_points[keep_mask].tobytes().decode("utf-32-le")
    return [
        normalised[start:stop].encode() for start, stop in zip(offsets, offsets[1:])
    ]

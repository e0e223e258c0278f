"""PII detection and redaction using validated regexes, plus a conditional random field (CRF) for what they miss.

The CRF tags names, street addresses, birth dates, national phone and insurance numbers, spelled-out email
addresses, and card numbers adjacent to other digits. Labels use BIO encoding: 0 for "outside" and, for each kind,
one label for a span's first token and one for its remaining tokens.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.batches import expand_ranges, map_text_batches
from plumbline.llm.crf import ChainCrf, fit_crf
from plumbline.llm.pii_patterns import (
    PATTERNS,
    Span,
    is_card_number,
    find_pattern_spans,
)
from plumbline.llm.tables import sanitise_text
from plumbline.llm.word_shapes import FEATURE_COUNT, TokenBatch

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# Decoding window size and context margin on each side, in tokens. The margin is much wider than a span.
_WINDOW, _MARGIN = 192, 24
_WINDOW_BATCH_SIZE = 768


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF and the kinds of PII it tags."""

    crf: ChainCrf
    kinds: tuple[str, ...]

    def find(self, text: Column | str) -> Column:
        """Detect PII and return a struct of `patterns` (regex spans only) and `spans` (regex and CRF spans).

        Both are sorted by kind, regex kinds first, and then by start. CRF spans are dropped if they overlap a regex
        span or are a `card_number` that fails validation. A null or empty text has no spans.
        """

        def find_batch_spans(texts: list[str]) -> pa.Array:
            span_arrays = [
                pa.array(spans, _ARROW_SPANS_TYPE) for spans in self._spans(texts)
            ]
            return pa.StructArray.from_arrays(span_arrays, ["patterns", "spans"])

        return map_text_batches(
            text, find_batch_spans, f"patterns {SPANS_TYPE}, spans {SPANS_TYPE}"
        )

    def redact(self, text: Column | str) -> Column:
        """Replace each span with its kind, e.g. `<EMAIL>`. Overlapping spans are merged and nulls are preserved."""

        def redact_batch(texts: list[str]) -> pa.Array:
            return pa.array(
                list(map(_redact_spans, texts, self._spans(texts)[1])), pa.string()
            )

        return F.when(F.isnotnull(text), map_text_batches(text, redact_batch, "string"))

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """Return the spans predicted for each text by the CRF alone."""
        tokens = TokenBatch(texts)
        labels = self._decode(tokens)
        kind_ids = np.append((labels + 1) // 2, 0)
        continues_span = np.append(
            False, (kind_ids[1:] == kind_ids[:-1]) & (np.append(labels[1:], 0) % 2 == 0)
        )
        continues_span[tokens.bounds] = False
        first_tokens = np.flatnonzero((labels > 0) & ~continues_span[:-1])
        last_tokens = np.flatnonzero((labels > 0) & ~continues_span[1:])
        spans: list[list[Span]] = [[] for _ in texts]
        for first, last, text_idx in zip(
            first_tokens, last_tokens, tokens.owners[first_tokens]
        ):
            start = int(tokens.starts[first])
            end = min(int(tokens.stops[last]), len(texts[text_idx]))
            if start < end:
                spans[text_idx].append(
                    Span(self.kinds[kind_ids[first] - 1], start, end)
                )
        return spans

    def _decode(self, tokens: TokenBatch) -> np.ndarray:
        """Predict each token's label. Windows restart at each text, so labels do not depend on adjacent texts."""
        features = tokens.features()
        labels = np.zeros(len(tokens.owners), np.intp)
        starts = tokens.bounds[:-1]
        ends = tokens.bounds[1:]
        text_idx, window_idx = expand_ranges(
            np.zeros_like(starts), -(-(ends - starts) // _WINDOW)
        )
        offsets = np.arange(-_MARGIN, _WINDOW + _MARGIN)[:, None]
        for i in range(0, len(text_idx), _WINDOW_BATCH_SIZE):
            batch_text_idx = text_idx[i : i + _WINDOW_BATCH_SIZE]
            positions = (
                starts[batch_text_idx]
                + window_idx[i : i + _WINDOW_BATCH_SIZE] * _WINDOW
                + offsets
            )
            in_text = (positions >= starts[batch_text_idx]) & (
                positions < ends[batch_text_idx]
            )
            min_position = max(positions[0, 0], 0)
            emissions = self.crf.emissions(
                features[:, min_position : positions[-1, -1] + 1]
            )
            paths = self.crf.viterbi(
                emissions.take(np.where(in_text, positions - min_position, -1), axis=0)
            )
            in_window = in_text & (offsets >= 0) & (offsets < _WINDOW)
            labels[positions[in_window]] = paths[in_window]
        return labels

    def _spans(self, texts: list[str]) -> tuple[list[list[Span]], list[list[Span]]]:
        kind_order = list(dict.fromkeys([*PATTERNS, *self.kinds]))
        pattern_spans_by_text = [find_pattern_spans(text) for text in texts]
        all_spans_by_text = []
        for text, pattern_spans, crf_spans in zip(
            texts, pattern_spans_by_text, self.tag(texts)
        ):
            crf_spans = [
                span
                for span in crf_spans
                if span.kind != "card_number"
                or is_card_number(text[span.start : span.end])
            ]
            if pattern_spans and crf_spans:
                pattern_mask = np.zeros(len(text), bool)
                for span in pattern_spans:
                    pattern_mask[span.start : span.end] = True
                crf_spans = [
                    span
                    for span in crf_spans
                    if not pattern_mask[span.start : span.end].any()
                ]
            all_spans_by_text.append(
                sorted(
                    pattern_spans + crf_spans,
                    key=lambda span: (kind_order.index(span.kind), span.start),
                )
            )
        return pattern_spans_by_text, all_spans_by_text


def fit_tagger(labelled_df: DataFrame, max_rows: int = 10_000) -> PiiTagger:
    """Train a tagger on `labelled_df` (text, spans of kind, start, end): short texts with all PII annotated.

    At most `max_rows` distinct rows are sampled by hash. Null texts and null span lists are treated as empty, and
    spans with a null field are skipped. If there are no spans, the tagger detects only regex matches.
    """
    examples_df = labelled_df.select(
        sanitise_text("text").alias("text"), "spans"
    ).distinct()
    rows = examples_df.orderBy(F.xxhash64("text", "spans")).take(max_rows)
    annotations = (
        [Span(span.kind, span.start, span.end) for span in row.spans or () if span]
        for row in rows
    )
    return _fit_local_tagger(
        [row.text for row in rows],
        [[span for span in spans if None not in span] for spans in annotations],
    )


def _fit_local_tagger(texts: list[str], annotations: list[list[Span]]) -> PiiTagger:
    kinds = tuple(sorted({span.kind for spans in annotations for span in spans}))
    features = []
    label_sequences = []
    if kinds:
        tokens = TokenBatch(texts)
        features = np.split(tokens.features(), tokens.bounds[1:-1], axis=1)
        starts_by_text = np.split(tokens.starts, tokens.bounds[1:-1])
        label_sequences = [
            _spans_to_labels(starts, spans, kinds)
            for starts, spans in zip(starts_by_text, annotations)
        ]
    labels = np.arange(2 * len(kinds) + 1)
    is_outside_or_begin = (labels == 0) | (labels % 2 == 1)
    allowed_transitions = is_outside_or_begin | (
        (labels[:, None] + 1) // 2 == labels // 2
    )
    return PiiTagger(
        fit_crf(features, label_sequences, FEATURE_COUNT, allowed_transitions), kinds
    )


def _spans_to_labels(
    token_starts: np.ndarray, spans: list[Span], kinds: tuple[str, ...]
) -> np.ndarray:
    labels = np.zeros(len(token_starts), np.intp)
    for span in spans:
        span_labels = labels[
            slice(*np.searchsorted(token_starts, [span.start, span.end]))
        ]
        span_labels[:] = 2 * kinds.index(span.kind) + 2
        span_labels[:1] -= 1
    return labels


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])

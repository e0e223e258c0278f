"""Mixture-controlled packing: every training sequence holds the sources in their target token proportions.

Each source is a queue of its documents' tokens, ordered by a seeded hash of the document ID. Deficit round-robin
merges the queues into one stream, which is split into windows; a turn that crosses a window boundary continues in
the next window. Prefix sums give each document's offset in its queue, so tasks split documents independently and
the result matches a single sequential pass regardless of partitioning. Only the last sequence can be incomplete.

The schedule size is quadratic in the number of queues. When there are many sources, the smaller ones are therefore
first interleaved proportionally into one shared queue, again using prefix sums to compute offsets.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.batches import (
    to_binary_array,
    expand_ranges,
    flatten_bytes,
    sizes_to_offsets,
    find_run_offsets,
    slice_by_weight,
)
from plumbline.llm.prefix_sums import with_prefix_sums
from plumbline.llm.round_robin import DeficitRoundRobin
from plumbline.llm.tables import stored, sanitise_text
from plumbline.llm.tokens import Vocabulary, tokenize
from plumbline.runtime import broadcast_if_small, get_cpu_bound_partition_count

PIECES_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"
_TURNS_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, ids binary, sent long, due double"
_TOKEN_BATCH_SIZE = 2**20


def pack_documents(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    window: int = 4096,
    weights: Mapping[str, float] | None = None,
    other_weight: float = 1.0,
    max_queues: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Split `documents_df` (doc_id, source, text) into pieces and assign each to a sequence of `window` tokens.

    The result has `PIECES_SCHEMA`: a piece is `length` tokens from `start` in its document, placed at `offset` in
    its sequence. `ids` holds the token IDs as little-endian uint32. Every token belongs to exactly one piece.

    `weights` sets the proportions of the named sources; all others share one queue with weight `other_weight`.
    No tokens are repeated or dropped, so when a source is exhausted the others fill its share. Without `weights`,
    each source keeps its share of the corpus throughout, regardless of the number of sources: the `max_queues`
    largest get dedicated queues, and the rest are interleaved proportionally in a shared queue.

    A null source is treated as "". A null or empty text yields only the end token, duplicate rows are each packed,
    and empty input yields no pieces.
    """
    if window < 1 or not all(
        0 < weight < math.inf for weight in [other_weight, *(weights or {}).values()]
    ):
        raise ValueError("The window and all weights must be positive.")
    source = sanitise_text(F.col("source").cast("string")).alias("source")
    tokens_df = stored(
        tokenize(
            documents_df.select(F.col("doc_id").cast("long"), source, "text"),
            vocabulary,
        ),
        "tokens",
    )

    named_sources = sorted(
        _get_largest_sources(tokens_df, max_queues) if weights is None else weights
    )
    queued_df = tokens_df.withColumn("queue", _queue_id(named_sources))
    tokens_by_queue = dict(
        queued_df.groupBy("queue").agg(F.sum("doc_tokens")).collect()
    )
    queue_lengths = [
        tokens_by_queue.get(queue, 0) for queue in range(len(named_sources) + 1)
    ]
    queue_weights = (
        queue_lengths
        if weights is None
        else [other_weight, *(weights[name] for name in named_sources)]
    )
    schedule = DeficitRoundRobin(queue_lengths, queue_weights, window)

    if weights is None and queue_lengths[0]:
        pooled_df = _interleave_sources(
            queued_df.filter(F.col("queue") == 0),
            sum(queue_lengths) / window,
            seed,
            vocabulary.dtype,
        )
        offsets_df = (
            _with_queue_offsets(queued_df.filter(F.col("queue") > 0), "queue", seed)
            .select(pooled_df.columns)
            .union(pooled_df)
        )
    else:
        offsets_df = _with_queue_offsets(queued_df, "queue", seed)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = find_run_offsets(batch["queue"].to_numpy())
            for queue_batch in (
                batch[start:stop] for start, stop in zip(offsets, offsets[1:])
            ):
                for row_slice in slice_by_weight(
                    queue_batch["length"].to_numpy(), _TOKEN_BATCH_SIZE
                ):
                    yield _split_into_pieces(
                        queue_batch[row_slice], schedule, window, dtype
                    )

    dtype = vocabulary.dtype
    return offsets_df.mapInArrow(split_batches, PIECES_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into (sequence_id, length, input_ids, pieces), keeping `pieces` for attention masking.

    A sequence is padded to `window` unless its length is a power of two.
    """
    piece_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )

    @F.arrow_udf("array<int>")
    def concat_ids(id_lists: pa.Array) -> pa.Array:
        data, byte_offsets = flatten_bytes(id_lists.flatten())
        token_offsets = (
            byte_offsets[sizes_to_offsets(id_lists.value_lengths().to_numpy())] // 4
        )
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), data.view("<i4")
        )

    pad_length = (
        F.when(F.bit_count("length") == 1, 0)
        .otherwise(window - F.col("length"))
        .cast("int")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        F.concat(
            concat_ids("pieces.ids"), F.array_repeat(F.lit(pad_id), pad_length)
        ).alias("input_ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _get_largest_sources(tokens_df: DataFrame, limit: int) -> list[str]:
    totals_df = tokens_df.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    return [
        row.source for row in totals_df.orderBy(F.desc("tokens"), "source").take(limit)
    ]


def _queue_id(named_sources: list[str]) -> Column:
    """Return the source's queue ID: its 1-based position in `named_sources`, or 0 for all other sources."""
    return F.array_position(F.lit(named_sources).cast("array<string>"), F.col("source"))


def _with_queue_offsets(tokens_df: DataFrame, group_col: str, seed: int) -> DataFrame:
    """Add `queue_start`, the token offset of each whole document within its `group_col` group."""
    # Bucketing by the hash's leading bits splits a queue of any length into evenly sized, order-preserving ranges.
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    bucketed_df = tokens_df.withColumn(
        "part",
        F.shiftright(
            doc_hash,
            62 - get_cpu_bound_partition_count(tokens_df.sparkSession).bit_length(),
        ),
    )
    order_by = [doc_hash, "doc_id", "source", F.xxhash64("ids")]
    offsets_df = with_prefix_sums(
        bucketed_df,
        {"queue_start": F.col("doc_tokens")},
        "part",
        order_by,
        within=[group_col],
    )
    return offsets_df.withColumns(
        {"start": F.lit(0).cast("long"), "length": F.col("doc_tokens")}
    )


def _interleave_sources(
    tokens_df: DataFrame, num_windows: float, seed: int, dtype: np.dtype
) -> DataFrame:
    """Interleave document segments from any number of sources into queue 0, spreading each source evenly.

    A source's quantum is its token count divided by `num_windows`, and at least one token. Its turns are scheduled
    at regular intervals with a hash-based phase offset, so small sources of equal size are not all scheduled at once.
    """
    totals_df = tokens_df.groupBy("source").agg(F.sum("doc_tokens").alias("total"))
    quantum = F.greatest(F.col("total") / num_windows, F.lit(1.0))
    phase = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(2**32)) / 2**32
    source_offsets_df = _with_queue_offsets(tokens_df, "source", seed).join(
        broadcast_if_small(totals_df), "source"
    )
    scheduled_df = source_offsets_df.withColumns({"quantum": quantum, "phase": phase})

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_weight(
                batch["length"].to_numpy(), _TOKEN_BATCH_SIZE
            ):
                yield _split_into_turns(batch[row_slice], dtype)

    turns_df = stored(scheduled_df.mapInArrow(split_batches, _TURNS_SCHEMA), "turns")
    bucketed_df = turns_df.withColumn(
        "part",
        F.floor(
            F.col("due") * 4 * get_cpu_bound_partition_count(tokens_df.sparkSession)
        ),
    )
    offsets_df = with_prefix_sums(
        bucketed_df, {"queue_start": F.col("length")}, "part", ["due", "source", "sent"]
    )
    return offsets_df.drop("part", "due", "sent").withColumn("queue", F.lit(0))


def _split_into_turns(documents: pa.RecordBatch, dtype: np.dtype) -> pa.RecordBatch:
    """Split documents at their source's turn boundaries. `due` is a segment's fractional position in the stream."""
    starts, sizes, total, quantum, phase = (
        documents[name].to_numpy()
        for name in ("queue_start", "length", "total", "quantum", "phase")
    )
    first_turn, last_turn = (
        (offset / quantum).astype(np.int64) for offset in (starts, starts + sizes)
    )
    doc_idx, turn_idx = expand_ranges(first_turn, last_turn + 1)
    begin, end = (
        np.clip(
            (boundary * quantum[doc_idx]).astype(np.int64) - starts[doc_idx],
            0,
            sizes[doc_idx],
        )
        for boundary in (turn_idx, turn_idx + 1)
    )
    doc_columns = {
        name: documents[name].take(doc_idx)
        for name in ("doc_id", "source", "doc_tokens")
    }
    turn_columns = {
        "start": begin,
        "length": end - begin,
        "ids": to_binary_array(
            flatten_bytes(documents["ids"])[0].view(dtype),
            sizes_to_offsets(end - begin),
        ),
        "sent": starts[doc_idx] + begin,
        "due": (turn_idx + phase[doc_idx]) * (quantum / total)[doc_idx],
    }
    return pa.RecordBatch.from_pydict(doc_columns | turn_columns).filter(
        pa.array(end > begin)
    )


def _split_into_pieces(
    documents: pa.RecordBatch, schedule: DeficitRoundRobin, window: int, dtype: np.dtype
) -> pa.RecordBatch:
    """Split the documents of a single queue into pieces, first at turn boundaries and then at window boundaries."""
    starts = documents["queue_start"].to_numpy()
    sizes = documents["length"].to_numpy()
    doc_idx, turn_starts, turn_lengths = schedule.turns(
        documents["queue"][0].as_py(), starts, starts + sizes
    )
    turn_ends = turn_starts + turn_lengths
    turn_idx, sequence_ids = expand_ranges(
        turn_starts // window, (turn_ends - 1) // window + 1
    )
    piece_starts = np.maximum(turn_starts[turn_idx], sequence_ids * window)
    piece_lengths = (
        np.minimum(turn_ends[turn_idx], (sequence_ids + 1) * window) - piece_starts
    )

    # Pieces preserve the documents' token order, so the token IDs only need new offsets.
    offsets = sizes_to_offsets(piece_lengths)
    token_ids = flatten_bytes(documents["ids"])[0].view(dtype).astype("<u4")
    doc_columns = {
        name: documents[name].take(doc_idx[turn_idx])
        for name in ("doc_id", "source", "doc_tokens")
    }
    piece_columns = {
        "start": offsets[:-1]
        + (documents["start"].to_numpy() - sizes_to_offsets(sizes)[:-1])[
            doc_idx[turn_idx]
        ],
        "length": piece_lengths,
        "sequence_id": sequence_ids,
        "offset": piece_starts - sequence_ids * window,
        "ids": to_binary_array(token_ids, offsets),
    }
    return pa.RecordBatch.from_pydict(doc_columns | piece_columns)

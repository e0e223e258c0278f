"""Tests for sequence packing against direct tokenizer output and a sequential deficit round-robin reference."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumbline.llm.packing import pack_documents, assemble_sequences
from plumbline.llm.queries import load_vocabulary
from plumbline.llm.round_robin import (
    CREDIT_PER_TOKEN,
    DeficitRoundRobin,
    compute_quanta,
)
from plumbline.llm.tokens import Encoder, Vocabulary
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aJsÉßİΣς7.,!'<|=_ \n\t\x0b\x1c\xa0̸̌😀",
    "'ll",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Encoder(Vocabulary(path, end_id=2)), Tokenizer.from_file(path)


def reference_interleave(lengths, weights, window):
    """Return the source queue index of each token in the interleaved stream."""
    remaining = list(lengths)
    deficits = [0] * len(lengths)
    stream = []
    while any(remaining):
        for queue, quantum in enumerate(
            compute_quanta(np.array(weights) * (np.array(remaining) > 0), window)
        ):
            token_budget, deficits[queue] = divmod(
                deficits[queue] + quantum, CREDIT_PER_TOKEN
            )
            stream += [queue] * min(token_budget, remaining[queue])
            remaining[queue] -= min(token_budget, remaining[queue])
    return stream


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 150), st.floats(0.01, 5)), min_size=1, max_size=5
    ),
    st.integers(1, 40),
)
def test_schedule_for_any_range_matches_sequential_reference(queues, window):
    lengths, weights = zip(*queues)
    schedule = DeficitRoundRobin(lengths, weights, window)
    stream = reference_interleave(lengths, weights, window)
    for queue in np.flatnonzero(lengths):
        starts = np.arange(0, lengths[queue], 13)
        _, offsets, sizes = schedule.turns(
            queue, starts, np.minimum(starts + 13, lengths[queue])
        )
        positions = [
            position
            for offset, size in zip(offsets, sizes)
            for position in range(offset, offset + size)
        ]
        assert positions == [
            position
            for position, source_queue in enumerate(stream)
            if source_queue == queue
        ]


def test_packs_each_token_once_and_pads_only_last_sequence(
    spark, vocabulary, uncoalesced
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 30_000),
        *(generate_text(n, n) for n in range(80)),
    ]
    df = documents(
        spark, texts, source=[[None, "a", "b", "c"][n % 4] for n in range(len(texts))]
    )
    pieces_df = pack_documents(
        with_conflicting_columns(df), vocabulary, window=100, max_queues=2
    )
    sequences = sorted(assemble_sequences(pieces_df, window=100, pad_id=7).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.length for row in sequences[:-1]} == {100}
    assert sequences[-1].input_ids[sequences[-1].length :] == [7] * (
        100 - sequences[-1].length
    )

    tokens_by_doc = defaultdict(list)
    for row in sequences:
        for piece in row.pieces:
            tokens_by_doc[piece.doc_id] += enumerate(
                row.input_ids[piece.offset : piece.offset + piece.length], piece.start
            )
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for doc_id, text in enumerate(texts):
        assert sorted(tokens_by_doc[doc_id]) == list(
            enumerate([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        )
    assert rows(
        pack_documents(df.repartition(3), vocabulary, window=100, max_queues=2)
    ) == rows(pieces_df)


def test_windows_match_target_mix_until_source_is_exhausted(
    spark, vocabulary, uncoalesced
):
    sources = ["code", "books", "web", "forum"] * 30
    df = documents(spark, [generate_text(n, 100) for n in range(120)], source=sources)
    token_counts = defaultdict(Counter)
    for piece in pack_documents(
        df,
        vocabulary,
        window=256,
        weights={"code": 0.5, "books": 0.3},
        other_weight=0.2,
    ).collect():
        token_counts[piece.sequence_id][
            piece.source if piece.source in ("code", "books") else "other"
        ] += piece.length
    last_code_seq, last_books_seq = (
        max(seq_id for seq_id in token_counts if token_counts[seq_id][source])
        for source in ("code", "books")
    )
    assert 30 < last_code_seq < last_books_seq - 10
    for seq_id in range(last_code_seq - 1):
        assert token_counts[seq_id] == pytest.approx(
            {"code": 128, "books": 76.8, "other": 51.2}, abs=2
        )
    for seq_id in range(last_code_seq + 2, last_books_seq - 1):
        assert token_counts[seq_id] == pytest.approx(
            {"books": 153.6, "other": 102.4}, abs=2
        )


def test_preserves_shares_of_sources_without_dedicated_queue(
    spark, vocabulary, uncoalesced
):
    texts = [generate_text(n, 60 if n % 400 < 300 else 5) for n in range(800)]
    df = documents(spark, texts, source=[f"site{n % 400}" for n in range(800)])
    pieces = sorted(
        pack_documents(df, vocabulary).collect(),
        key=lambda piece: (piece.sequence_id, piece.offset),
    )
    source_totals = Counter()
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        source_totals[piece.source] += piece.length
    encodings = Tokenizer.from_str(vocabulary.definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert tokens_by_doc == {
        doc_id: [*encoding.ids, 2] for doc_id, encoding in enumerate(encodings)
    }

    # A round-robin queue deviates from its share by at most one turn plus its deficit. This must hold for every source.
    shares = {
        source: total / source_totals.total() for source, total in source_totals.items()
    }
    emitted, position = Counter(), 0
    for piece in pieces:
        assert divmod(position, 4096) == (piece.sequence_id, piece.offset)
        emitted[piece.source] += piece.length
        position += piece.length
        if position % 4096 == 0:
            assert all(
                abs(emitted[source] - share * position) <= share * 4096 + 1
                for source, share in shares.items()
            )
    assert position > 10 * 4096


def test_packs_duplicate_rows_and_does_not_pad_power_of_two_length(spark, vocabulary):
    pieces_df = pack_documents(
        documents(spark, [""] * 4, doc_id=[5, 5, 5, None]), vocabulary
    )
    assert rows(assemble_sequences(pieces_df), "length", "input_ids") == [
        (4, [2, 2, 2, 2])
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).isEmpty()

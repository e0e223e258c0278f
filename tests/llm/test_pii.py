"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import queries
from plumbline.llm.crf import ChainCrf
from plumbline.llm.pii import SPANS_TYPE, fit_tagger
from plumbline.llm.pii_examples import generate_pii_examples
from plumbline.llm.pii_patterns import passes_luhn, find_pattern_spans
from plumbline.llm.word_shapes import TokenBatch
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"a0@.-_+ (é",
    "256",
    "1.2",
    "10.0.0.1",
    "b.org",
    "4111111111111111",
    "4111 1111 ",
    "+1 (555) 010-0199",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_pii_examples(spark))


def reference_pii_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


def test_validators_reject_bad_checksums_and_oversized_tokens():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert (
        find_pattern_spans(f"{'a' * 500_000} {'1' * 500_000} @ 1.2.3.{'9' * 5000}")
        == []
    )


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    model = ChainCrf(np.zeros((1, 3)), rng.normal(size=(3, 3)))
    emissions = rng.normal(size=(5, 8, 3))
    paths = np.array(list(itertools.product(range(3), repeat=5)))
    for seq_idx in range(8):
        transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        scores = emissions[np.arange(5), seq_idx, paths].sum(axis=1) + transition_scores
        marginals = np.einsum(
            "p,ptl->tl", np.exp(scores) / np.exp(scores).sum(), np.eye(3)[paths]
        )
        assert (
            model.viterbi(emissions)[:, seq_idx].tolist()
            == paths[scores.argmax()].tolist()
        )
        np.testing.assert_allclose(
            model.expectations(emissions)[0][:, seq_idx], marginals
        )


def test_tagger_held_out_precision_and_recall(spark, tagger):
    held_out = generate_pii_examples(spark, rows=600, seed=1).collect()
    expected = {
        (n, span.kind, span.start, span.end)
        for n, row in enumerate(held_out)
        for span in row.spans
    }
    predicted = {
        (n, *span)
        for n, spans in enumerate(tagger.tag([row.text for row in held_out]))
        for span in spans
    }
    assert len(expected & predicted) > 0.93 * max(len(expected), len(predicted))


def test_detects_no_names_or_addresses_in_sample_documents(sample_dir, tagger):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    assert {span.kind for spans in tagger.tag(texts) for span in spans} <= {
        "local_phone",
        "card_number",
    }


def test_windowed_decoding_matches_full_text_viterbi(spark, tagger):
    text = " ".join(
        row.text for row in generate_pii_examples(spark, rows=300, seed=2).collect()
    )
    tokens = TokenBatch([text])
    expected_path = tagger.crf.viterbi(
        tagger.crf.emissions(tokens.features())[
            np.arange(-1, len(tokens.starts) + 1), None
        ]
    )
    starts = [span.start for span in tagger.tag(["Mr", text, "Smith"])[1]]
    assert starts == tokens.starts[expected_path[1:-1, 0] % 2 == 1].tolist()


def test_redaction_masks_only_pii(spark, tagger):
    cases = {
        "😀 Write to Dr. Quenby Farrow at q.f@mail.example or call 555-0142 today.": (
            "😀 Write to Dr. <NAME> at <EMAIL> or call <LOCAL_PHONE> today."
        ),
        "She was born on 12 March 1984 and lives at 221 Alder Street in town.": (
            "She was born on <BIRTH_DATE> and lives at <ADDRESS> in town."
        ),
        "Paid with 4111 1111 1111 1111 from 192.0.2.7, mail jo [at] post [dot] org now": (
            "Paid with <CARD> from <IP>, mail <SPELLED_EMAIL> now"
        ),
        "so +1 (555) 010-0199 4111111111111111 is not 4111111111111112 then": (
            "so +1 <LOCAL_PHONE> <CARD_NUMBER> is not 4111111111111112 then"
        ),
        "One span for 192.0.2.7@host.example here": "One span for <EMAIL> here",
        f"{generate_text('long', 200_000)} +1 (555) 010-0199": f"{generate_text('long', 200_000)} <PHONE>",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Version 2.0 came out on 12 March 1984 in New York.",
        "at " * 50,
        "junk.### St.&&& More",
    ] * 2
    df = with_conflicting_columns(documents(spark, [*cases, *clean_texts]))
    redacted = rows(df.select("doc_id", tagger.redact("text").alias("masked")))
    assert [text for _, text in redacted] == [*cases.values(), *clean_texts]


@pytest.mark.parametrize(
    "labelled",
    [[], [(None, None), ("a", [None, (None, 0, 1)])]],
    ids=["empty", "nulls"],
)
def test_untrained_tagger_still_redacts_pattern_matches(spark, labelled):
    untrained_tagger = fit_tagger(
        spark.createDataFrame(labelled, f"text string, spans {SPANS_TYPE}")
    )
    assert (
        documents(spark, ["Mr Farrow, 192.0.2.7"])
        .select(untrained_tagger.redact("text"))
        .first()[0]
        == "Mr Farrow, <IP>"
    )


def test_personal_data_query_lists_pattern_spans_first(spark, tmp_path):
    df = documents(spark, ["ask Mrs Farrow on 192.0.2.7 or é a@b.example", None])
    df.write.parquet(f"{tmp_path}/documents.parquet")
    pattern_spans = "email:33:44,ip:18:27"
    assert rows(queries.personal_data(spark, str(tmp_path))) == [
        (
            0,
            1,
            1,
            0,
            0,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},name:8:14",
        ),
        (1, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]

"""Test decontamination against a brute-force comparison of every document window with every benchmark item."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumbline.llm.decontamination import (
    MAX_SHINGLE_WEIGHT,
    DecontaminationConfig,
    drop_contaminated,
    find_contamination,
)
from tests.compare import get_query_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
    words,
)

INSTRUCTION = "Read the question and answer it in one short sentence."
BENCHMARK_ITEMS = [
    *(generate_text(("item", size), size) for size in (5, 14, 40, 70, 90, 120)),
    *(f"{INSTRUCTION} {generate_text(('task', n), 12)}" for n in range(4)),
    "la la la la la la la la mi la la la la la",
    "too short",
    None,
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{generate_text(n, n)} {item} {generate_text(-n, 9)}"
        for n, item in enumerate(BENCHMARK_ITEMS[:-1])
    ),
    *(
        f"{generate_text(n, 20)} {edited(BENCHMARK_ITEMS[3 + n % 3], n, 1 + n % 4)}"
        for n in range(24)
    ),
    BENCHMARK_ITEMS[2].upper().replace(" ", " | "),
    " ".join(BENCHMARK_ITEMS[4].split()[:-6]),
    " ".join(BENCHMARK_ITEMS[4].split()[45:]),
    f"{INSTRUCTION} {generate_text('unrelated', 30)}",
    "la " * 40,
    " ".join(BENCHMARK_ITEMS[:-2] * 2),
]


def benchmark(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


def shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").upper())
    return [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]


def find_similar_windows(spark, texts, item_texts):
    """Return (doc_id, item_id, start, similarity, hamming) for each similar window starting on a benchmark shingle."""
    items = [Counter(shingles(item)) for item in item_texts]
    item_frequency = Counter(shingle for item in items for shingle in item)
    weights = {
        shingle: math.ceil(MAX_SHINGLE_WEIGHT / (1 + math.log(count)))
        for shingle, count in item_frequency.items()
    }
    hashed = (
        spark.createDataFrame(list(weights))
        .select(F.array("*"), F.xxhash64("*"))
        .collect()
    )
    signs = {
        tuple(tokens): np.array([2 * (value >> bit & 1) - 1 for bit in range(64)])
        for tokens, value in hashed
    }

    def sum_weights(counts):
        return sum(
            weights.get(shingle, MAX_SHINGLE_WEIGHT) * count
            for shingle, count in counts.items()
        )

    def simhash(counts):
        return (
            sum(
                weights[shingle] * count * signs[shingle]
                for shingle, count in counts.items()
                if shingle in signs
            )
            > 0
        )

    matches = []
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for item_id, item in (
            (index, item) for index, item in enumerate(items) if item
        ):
            for start in (
                start
                for start in range(len(doc_shingles))
                if doc_shingles[start] in weights
            ):
                window = Counter(doc_shingles[start : start + item.total()])
                if (
                    similarity := sum_weights(window & item)
                    / sum_weights(window | item)
                ) >= 0.8:
                    matches.append(
                        (
                            doc_id,
                            item_id,
                            start,
                            similarity,
                            (simhash(window) != simhash(item)).sum(),
                        )
                    )
    return matches


def select_best_windows(windows):
    best = {}
    for row in sorted(windows, key=lambda row: (-row[3], row[2])):
        best.setdefault(row[:2], row)
    return sorted(best.values())


@pytest.fixture(scope="module")
def windows(spark):
    return find_similar_windows(spark, TEXTS, BENCHMARK_ITEMS)


@pytest.mark.parametrize(
    "search",
    [DecontaminationConfig(), DecontaminationConfig(radius=5, blocks=2)],
    ids=["default", "narrow"],
)
def test_finds_best_window_regardless_of_radius(spark, windows, search):
    matches_df = find_contamination(
        with_conflicting_columns(documents(spark, TEXTS)),
        benchmark(spark, BENCHMARK_ITEMS),
        search,
    )
    actual = rows(
        matches_df, "doc_id", "item_id", "start_word", "similarity", "hamming"
    )
    assert actual == select_best_windows(windows)
    assert any(0 < row[-1] for row in actual) and not re.search(
        "Python|Pandas|Arrow|Cartesian", get_query_plan(matches_df)
    )


def test_default_radius_finds_all_matches_in_test_corpus(spark, windows):
    matches_df = find_contamination(
        documents(spark, TEXTS), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert {row[:2] for row in windows} == set(rows(matches_df, "doc_id", "item_id"))


def test_finds_and_drops_edited_items_beyond_radius(spark):
    # Synthetic data: items with one word changed, which leaves them just above the similarity threshold.
    items = [" ".join(words(("edited", size), size)) for size in range(49, 60)]
    texts = [
        f"{generate_text(n, 3)} {edited(items[n % len(items)], n, 1)} {generate_text(-n, 6)}"
        for n in range(110)
    ]
    expected = select_best_windows(find_similar_windows(spark, texts, items))
    assert len(expected) == len(texts) and any(
        row[-1] > DecontaminationConfig().radius for row in expected
    )
    tables = documents(spark, texts), benchmark(spark, items)
    assert (
        rows(
            find_contamination(*tables),
            "doc_id",
            "item_id",
            "start_word",
            "similarity",
            "hamming",
        )
        == expected
    )
    assert drop_contaminated(*tables).isEmpty()


def test_window_is_truncated_at_end_of_document(spark):
    # Synthetic data: fragments of an item, and a question without the low-weight instruction that follows it.
    item = words("partial", 59)
    question = words("question", 30)
    tasks = [f"{generate_text(('task', n), 30)} {INSTRUCTION}" for n in range(60)]
    items = [" ".join(item), " ".join([*question, INSTRUCTION]), *tasks]
    filler = words("other", 20, "north")
    instruction_prefix = INSTRUCTION.split()[:2]
    matching = [
        item[:50],
        item[5:55],
        filler + item[:50],
        item[:50] + filler[:2],
        item[:48],
        question + instruction_prefix,
    ]
    below_threshold = [item[:47], item[:50] + filler[:3], item[:50] + filler]
    matches_df = find_contamination(
        documents(spark, [" ".join(tokens) for tokens in matching + below_threshold]),
        benchmark(spark, items),
    )
    instruction_weight = math.ceil(MAX_SHINGLE_WEIGHT / (1 + math.log(61)))
    assert rows(
        matches_df, "doc_id", "item_id", "start_word", "n_words", "similarity"
    ) == [
        (0, 0, 0, 50, 46 / 55),
        (1, 0, 0, 50, 46 / 55),
        (2, 0, 20, 50, 46 / 55),
        (3, 0, 0, 52, 46 / 57),
        (4, 0, 0, 48, 44 / 55),
        (
            5,
            1,
            0,
            32,
            28
            * MAX_SHINGLE_WEIGHT
            / (30 * MAX_SHINGLE_WEIGHT + 6 * instruction_weight),
        ),
    ]


def test_drops_only_contaminated_rows_including_long_duplicate_and_null_id_rows(spark):
    long_text = generate_text("long", 200_000)
    records = [
        (1, f"{long_text} {BENCHMARK_ITEMS[2]}"),
        (2, long_text),
        (None, BENCHMARK_ITEMS[1]),
        *[(3, BENCHMARK_ITEMS[1]), (4, None)] * 2,
    ]
    doc_ids, texts = zip(*records)
    docs_df = with_conflicting_columns(documents(spark, texts, doc_id=doc_ids))
    clean_df = drop_contaminated(
        docs_df,
        benchmark(spark, BENCHMARK_ITEMS).union(benchmark(spark, BENCHMARK_ITEMS)),
    )
    assert clean_df.columns == docs_df.columns and rows(clean_df, "doc_id") == [
        (2,),
        (4,),
        (4,),
    ]


def test_empty_corpus_or_benchmark_returns_no_rows(spark):
    assert find_contamination(documents(spark, TEXTS), benchmark(spark, [])).isEmpty()
    assert find_contamination(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()

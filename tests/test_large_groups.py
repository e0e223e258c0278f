"""Tests for the large-group operators, with thresholds lowered so that small groups count as oversized."""

import random
import statistics

from pyspark.sql import functions as F

from plumbline.operators import large_groups
from tests.build import create_df
from tests.compare import rows


def test_range_narrowing_returns_exact_median(spark):
    rng = random.Random(0)
    groups = {
        "odd": [rng.gauss(0, 1) for _ in range(4001)],
        "heavy tail": [rng.paretovariate(0.2) for _ in range(3000)],
        "two far clusters": [
            sign * (1e6 + rng.random()) for sign in (-1, 1) for _ in range(500)
        ],
        "ties": [float(rng.randint(0, 3)) for _ in range(1000)],
        "constant": [2.5] * 500,
        "small": [1.0, 4.0],
    }
    input_df = create_df(
        spark,
        "key string, x double",
        [{"key": key, "x": x} for key in groups for x in groups[key]],
    )
    medians_df = large_groups.exact_median(input_df, "key", F.col("x"), task_rows=50)
    assert dict(rows(medians_df)) == {
        key: statistics.median(group) for key, group in groups.items()
    }


def test_counts_greater_pairs_across_range_partitions(spark, uncoalesced):
    rng = random.Random(0)
    records = [
        {
            "key": key,
            "value": rng.randint(0, 60),
            "n_left": rng.randint(0, 3),
            "n_right": rng.randint(0, 3),
        }
        for key in "a" * 300 + "bbbc"
    ]
    expected = dict.fromkeys("abc", 0)
    for left in records:
        smaller_records = [
            right
            for right in records
            if right["key"] == left["key"] and right["value"] < left["value"]
        ]
        expected[left["key"]] += left["n_left"] * sum(
            right["n_right"] for right in smaller_records
        )
    input_df = create_df(
        spark, "key string, value int, n_left int, n_right int", records
    )
    assert dict(rows(large_groups.count_greater_pairs(input_df, ["key"]))) == expected


def test_assigns_row_numbers_across_range_partitions(spark, uncoalesced):
    numbered_df = large_groups.with_global_row_number(spark.range(1000), [-F.col("id")])
    assert rows(numbered_df, "position", "id") == [
        (1000 - row_id, row_id) for row_id in reversed(range(1000))
    ]

"""Compare corrected-gap statistics with brute-force reference implementations."""

import math
from fractions import Fraction

import numpy as np
import pytest

from plumbline.operators import effects, gap_patterns, profiling, robust, uncertainty
from plumbline.operators.large_groups import MAX_ROWS_PER_TASK
from tests.build import dhs_row, create_df, who_row
from tests.compare import rows

CORRECTED_GAPS_SCHEMA = (
    "pair_id bigint, country_iso3 string, country_name string, survey_year int, era string, "
    "dhs_value double, diff double, pct double"
)
RNG = np.random.default_rng(5)
GAPS = {
    1: RNG.standard_t(1.5, 400) * 4 + 2,
    2: np.concatenate([RNG.normal(0, 1, 59), [30, 300, 3000]]),
    3: np.array([0.1] * 40),
    4: np.array([5.0] * 35 + [6.0, 90.0]),
    5: np.array([-7.0]),
    6: np.array([1.0, 2.0]),
}
PARAMETRIZE_TASK_ROWS = pytest.mark.parametrize(
    "task_rows", [MAX_ROWS_PER_TASK, 35], ids=["in tasks", "by aggregation"]
)


def corrected(spark, gaps=GAPS):
    """Build a corrected-gaps DataFrame indexed by `dhs_value`, plus two rows with a null percentage."""
    records = [
        {
            "pair_id": pair,
            "country_iso3": "AAA",
            "era": str(pair),
            "dhs_value": n,
            "diff": x,
            "pct": x,
        }
        for pair, values in gaps.items()
        for n, x in enumerate(values)
    ]
    return create_df(
        spark, CORRECTED_GAPS_SCHEMA, [*records, {"pair_id": 1}, {"pair_id": 99}]
    )


def huber_by_bisection(values):
    median = np.median(values)
    scale = 1.4826 * np.median(np.abs(values - median))
    low, high = (values.min(), values.max()) if scale else (median, median)
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if np.clip((values - mid) / scale, -1.345, 1.345).sum() > 0
            else (low, mid)
        )
    return len(values), median, scale, low


@PARAMETRIZE_TASK_ROWS
def test_robust_mean(spark, task_rows):
    expected = [(pair, *huber_by_bisection(values)) for pair, values in GAPS.items()]
    np.testing.assert_allclose(
        rows(robust.compute_robust_mean(corrected(spark), task_rows)),
        expected,
        rtol=0,
        atol=1e-9,
    )


@PARAMETRIZE_TASK_ROWS
def test_sigma_clipping_iterates_until_convergence(spark, task_rows):
    expected = []
    for pair, values in GAPS.items():
        inlier_mask = np.ones(len(values), dtype=bool)
        for iteration in range(1, len(values)):
            inliers = values[inlier_mask]
            outlier_mask = inlier_mask & (
                np.abs(values - inliers.mean()) > 3 * inliers.std(ddof=1)
            )
            expected += [
                (pair, index, iteration) for index in np.flatnonzero(outlier_mask)
            ]
            inlier_mask &= ~outlier_mask
    assert max(iteration for *_, iteration in expected) > 3
    outliers_df = robust.clip_outliers(corrected(spark), task_rows=task_rows)
    assert rows(outliers_df, "pair_id", "dhs_value", "removed_in") == sorted(expected)


@pytest.mark.parametrize("chunk_rows", [20_000, 100], ids=["whole", "in chunks"])
def test_bootstrap_matches_analytic_standard_error_and_is_deterministic(
    spark, chunk_rows
):
    result = rows(uncertainty.bootstrap_mean(corrected(spark), chunk_rows=chunk_rows))
    assert [row[:2] for row in result] == [(1, 400), (2, 62), (3, 40), (4, 37)]
    for pair, n, mean, se, low, high in result:
        expected_se = GAPS[pair].std() / math.sqrt(n)
        assert (mean, se) == (
            pytest.approx(GAPS[pair].mean()),
            pytest.approx(expected_se, rel=0.1, abs=1e-12),
        )
        assert all(
            0.8 * expected_se - 1e-12 <= margin <= 3.5 * expected_se + 1e-12
            for margin in (mean - low, high - mean)
        )
    repartitioned_result = rows(
        uncertainty.bootstrap_mean(
            corrected(spark).repartition(5), chunk_rows=chunk_rows
        )
    )
    np.testing.assert_allclose(repartitioned_result, result, rtol=1e-12)


def test_resample_chunks_share_one_multinomial_draw():
    sizes = np.array([10, 300, 40, 150, 500])
    counts = np.array(
        [
            uncertainty.draw_chunk_counts(sizes, index, seed=3, resamples=20_000)
            for index in range(5)
        ]
    )
    assert set(counts.sum(axis=0)) == {1000}
    np.testing.assert_allclose(counts.mean(axis=1), sizes, atol=0.5)
    np.testing.assert_allclose(
        np.cov(counts),
        np.diag(sizes) - np.outer(sizes, sizes) / 1000,
        rtol=0.05,
        atol=2,
    )


def test_sign_test_matches_exact_p_values_in_extreme_tails(spark):
    splits = [
        (0, 0),
        (1, 0),
        (3, 3),
        (26, 19),
        (2, 40),
        (5000, 5300),
        (10, 900),
        (0, 1200),
    ]
    gaps = {
        pair: [1.0] * higher + [-1.0] * lower + [1e-10]
        for pair, (higher, lower) in enumerate(splits, 10)
    }
    result = rows(
        uncertainty.sign_test(
            corrected(spark, gaps), spark.range(0).toDF("pair_id")
        ).filter("n_tied > 0")
    )
    assert [row[1:4] for row in result] == [(*split, 1) for split in splits]
    assert result[0][4] is None
    for _, higher, lower, _, p_value in result[1:]:
        n = higher + lower
        exact = min(
            1,
            Fraction(
                2 * sum(math.comb(n, k) for k in range(min(higher, lower) + 1)), 2**n
            ),
        )
        assert p_value == pytest.approx(
            float(exact) if exact >= 1e-300 else 0, rel=1e-9, abs=0
        )


@pytest.mark.parametrize("error", [1e-9, 1e-3])
def test_effects_match_closed_form_ridge_solution(spark, error):
    rng = np.random.default_rng(1)
    levels = [
        (int(rng.integers(4)), "AAB"[rng.integers(3)], int(rng.integers(2000, 2003)))
        for _ in range(80)
    ]
    levels += [(7, "lone", 1950)] * 3
    gaps = rng.normal(3, 10, len(levels))
    records = [
        dict(zip(effects.FACTORS.values(), level), pct=gap)
        for level, gap in zip(levels, gaps)
    ]
    fitted = effects.fit_country_year_effects(
        create_df(spark, CORRECTED_GAPS_SCHEMA, [*records, {"pair_id": 9}]), error
    ).collect()

    columns = [(effects.FACTORS[row.factor], row) for row in fitted]
    design = np.array(
        [
            [record[column] == row[column] for column, row in columns]
            for record in records
        ],
        dtype=float,
    )
    expected = np.linalg.solve(
        design.T @ design + np.eye(len(fitted)), design.T @ (gaps - gaps.mean())
    )
    assert (
        len(fitted) == 5 + 3 + 4
        and [row.n for row in fitted] == design.sum(axis=0).tolist()
    )
    np.testing.assert_allclose(
        [row.effect for row in fitted], expected, rtol=0, atol=error
    )


def assert_near_rank(values, percentile, estimate, points):
    assert (values < estimate).sum() <= len(values) * (percentile + points) / 100 + 1
    assert (values > estimate).sum() <= len(values) * (
        100 - percentile + points
    ) / 100 + 1


def test_gap_quantiles_are_within_rank_tolerance(spark):
    gaps = GAPS | {7: np.random.default_rng(2).lognormal(size=30_000)}
    quantiles = rows(gap_patterns.compute_gap_quantiles(corrected(spark, gaps)))
    assert len(quantiles) == 5 * len(gaps)
    for era, percentile, n, estimate in quantiles:
        assert n == len(gaps[int(era)])
        assert_near_rank(gaps[int(era)], percentile, estimate, points=0.25)


def test_value_quantiles_and_distinct_counts_are_within_tolerance_and_ignore_non_finite_values(
    spark,
):
    values = np.random.default_rng(3).integers(0, 9000, 60_000) / 4
    valid_rows = [
        who_row(year=2000 + n % 3, value=value) for n, value in enumerate(values)
    ]
    invalid_rows = [
        who_row(value=math.nan),
        who_row(value=math.inf, year=None),
        who_row(value=None, country_iso3=None),
    ]
    staged_dfs = create_df(spark, "who_rows", valid_rows + invalid_rows), create_df(
        spark, "dhs_rows", [dhs_row(year=None, value=None)]
    )

    quantiles = rows(
        profiling.profile_value_quantiles(*staged_dfs), "percentile", "n", "value"
    )
    assert [row[:2] for row in quantiles] == [
        (percentile, len(values)) for percentile in (1, 25, 50, 75, 99)
    ]
    for percentile, _, estimate in quantiles:
        assert_near_rank(values, percentile, estimate, points=0.25)

    n_distinct = len({(row["year"], row["value"]) for row in valid_rows})
    assert rows(profiling.profile_country_coverage(*staged_dfs)) == [
        ("DHS", "AA", 1, 1, 0, 0),
        ("WHO", "AAA", len(values) + 2, 1, 4, pytest.approx(n_distinct, rel=0.03)),
    ]

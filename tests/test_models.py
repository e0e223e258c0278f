"""Tests that fitted models recover known parameters, generalise to unseen data and are deterministic."""

import math

import numpy as np
import pytest

from plumbline.operators import attribution, gap_models, matching, series
from plumbline.operators.align import align
from plumbline.queries import gap_statistics, time_series
from plumbline.schemas import FACTS_SCHEMA
from plumbline.sources.inputs import Inputs
from tests.build import PAIRS, estimate, create_df, survey
from tests.compare import assert_same_table, rows, run_sql

EDGE_CASE_FACTS = [
    estimate(None, 2001, 1.0),
    estimate("C0", None, 1.0),
    estimate("C0", 2001, math.nan),
    estimate("C0", 2002, 0.0),
]


def align_facts(spark, facts):
    return align(
        create_df(spark, "stored_facts", facts), create_df(spark, "series_pairs", PAIRS)
    )


def area_under_curve(predictions):
    labels, scores = map(np.array, zip(*predictions))
    differences = scores[labels][:, None] - scores[~labels][None, :]
    return (np.sign(differences).mean() + 1) / 2


def test_forecasts_are_robust_to_outliers_and_ignore_holdout_years(spark):
    def compute_forecasts(holdout_factor):
        def generate_value(year, outlier_year):
            return 0.9 ** (year - 2020) * (
                10 if year == outlier_year else holdout_factor if year > 2020 else 1
            )

        facts = [
            estimate(f"C{n}", year, generate_value(year, 2019 + n))
            for n in (0, 1)
            for year in range(2008, 2025)
        ]
        facts += [estimate("SHORT", year, 1.0) for year in range(2012, 2024)]
        return rows(
            series.backtest_forecast(
                create_df(spark, "stored_facts", facts + EDGE_CASE_FACTS)
            ),
            "year",
            "predicted",
        )

    expected = [
        (year, pytest.approx(0.9 ** (year - 2020)))
        for year in (2021, 2022, 2023)
        for _ in range(2)
    ]
    assert compute_forecasts(1) == expected
    assert compute_forecasts(7) == compute_forecasts(1)


def test_forecasts_outperform_last_value_baseline_on_realistic_series(
    spark, sample_dir
):
    backtest_df = time_series.backtest_trend_forecast(spark, sample_dir)
    actual, baseline, predicted = np.array(
        rows(backtest_df, "actual", "last_value", "predicted")
    ).T
    assert np.median(np.abs(predicted / actual - 1)) < 0.5 * np.median(
        np.abs(baseline / actual - 1)
    )


def test_clustering_recovers_known_shapes_regardless_of_scale(spark):
    rng = np.random.default_rng(0)
    time = np.arange(20)
    true_shapes = [
        -0.08 * time,
        0 * time,
        0.05 * time,
        np.where(abs(time - 10) < 3, 0.9, 0),
    ]
    log_values = np.array(
        [
            true_shapes[n % 4] + rng.normal(0, 0.02, 20) + rng.uniform(0, 8)
            for n in range(120)
        ]
    )
    facts = [
        estimate(f"{n:03}", 2000 + year, math.exp(log_value))
        for (n, year), log_value in np.ndenumerate(log_values)
    ]
    facts_df = create_df(spark, "stored_facts", facts + EDGE_CASE_FACTS)
    result = rows(
        series.cluster_shapes(facts_df), "country_iso3", "cluster", "distance"
    )

    clusters = np.array([cluster for _, cluster, _ in result])
    assert (
        sorted(clusters[:4]) == [0, 1, 2, 3]
        and (clusters == np.tile(clusters[:4], 30)).all()
    )
    shapes = log_values - log_values.mean(axis=1, keepdims=True)
    centroids = np.array(
        [shapes[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    np.testing.assert_allclose(
        [row[2] for row in result],
        np.linalg.norm(shapes - centroids, axis=1),
        atol=1e-6,
    )
    assert (
        rows(
            series.cluster_shapes(facts_df.repartition(3)),
            "country_iso3",
            "cluster",
            "distance",
        )
        == result
    )


def test_effective_lag_of_five_year_mean_is_two_years(spark):
    facts = [
        estimate(f"C{decline}", 2004 - lag, 100.0 + decline * lag)
        for decline in (1, 2, 5)
        for lag in range(5)
    ]
    facts += [survey(f"C{decline}", 2004, 103.0 + 2 * decline) for decline in (1, 2, 5)]
    assert rows(gap_models.estimate_effective_lag(align_facts(spark, facts))) == [
        (1, 3, pytest.approx(2), pytest.approx(3))
    ]


def test_large_gaps_are_predicted_out_of_sample_on_realistic_data(spark, sample_dir):
    predictions = rows(
        gap_statistics.predict_large_gaps(spark, sample_dir), "is_large", "probability"
    )
    positive_rate, mean_probability = np.mean(predictions, axis=0)
    assert area_under_curve(predictions) > 0.7 and mean_probability == pytest.approx(
        positive_rate, abs=0.02
    )


def test_surveys_do_not_leak_into_scores_of_their_own_fold(spark):
    def score_folds(even_year_value):
        years = range(1990, 2020)
        facts = [estimate(country, year, 100.0) for country in "AB" for year in years]
        facts += [
            survey(c, year, 100.0 + year % 20 if year % 2 else even_year_value)
            for c in "AB"
            for year in years
        ]
        predictions_df = gap_models.predict_large_gaps(align_facts(spark, facts))
        predictions = rows(predictions_df, "survey_year", "country_iso3", "probability")
        return [
            [row for row in predictions if row[0] % 2 == parity] for parity in (0, 1)
        ]

    (even_before, odd_before), (even_after, odd_after) = score_folds(
        100.0
    ), score_folds(150.0)
    assert even_before == even_after and odd_before != odd_after


def test_matching_with_small_blocks_equals_exhaustive_search(spark, sample_dir):
    expected = run_sql(time_series.SUGGEST_SERIES_PAIRS_SQL, sample_dir).drop_columns(
        "is_listed"
    )
    assert_same_table(
        matching.suggest_pairs(
            Inputs(spark, sample_dir).stored_facts, block_patches=700
        ),
        expected,
    )


def test_match_is_found_regardless_of_outlier_position(spark):
    facts = [estimate("AAA", 2000 + n, 100.0) for n in range(10)]
    for start in range(8):
        values = [140.0 if 0 <= n - start < 3 else 100.0 for n in range(10)]
        facts += [
            survey("AAA", year, value, indicator=str(start))
            for year, value in enumerate(values, 2000)
        ]
    suggestions_df = matching.suggest_pairs(create_df(spark, "stored_facts", facts))
    assert rows(suggestions_df) == [
        (str(start), "deaths", 10, pytest.approx(0.3 * math.log(1.4)))
        for start in range(8)
    ]


def test_match_requires_ten_shared_years_half_survey_coverage_and_similar_values(spark):
    def build_surveys(indicator, value, n_shared, n_unshared=0):
        country_years = [("AAA", 2000 + n) for n in range(n_shared)] + [
            ("BBB", 2000 + n) for n in range(n_unshared)
        ]
        return [
            survey(*country_year, value, indicator=indicator)
            for country_year in country_years
        ]

    facts = [
        estimate("AAA", year, 100.0) for year in range(2000, 2020)
    ] + EDGE_CASE_FACTS
    facts += build_surveys("just enough", 120.0, 10, 10) + build_surveys(
        "few", 100.0, 9
    )
    facts += build_surveys("mostly elsewhere", 100.0, 10, 11) + build_surveys(
        "far", 125.0, 20
    )
    suggestions_df = matching.suggest_pairs(create_df(spark, "stored_facts", facts))
    assert rows(suggestions_df) == [
        ("just enough", "deaths", 10, pytest.approx(math.log(1.2)))
    ]


@pytest.mark.parametrize(
    ("cause", "first_estimate", "survey_values"),
    [
        ("smoothing", 100.0, [110, 110, 110]),
        ("survey_error", 100.0, [110, 90, 110]),
        ("revision", 90.0, [110, 90, 110]),
    ],
)
def test_gap_is_fully_attributed_to_its_single_known_cause(
    spark, cause, first_estimate, survey_values
):
    facts = []
    for run_date, estimate_value in (("1", first_estimate), ("2", 100.0)):
        facts += [
            estimate("AAA", year, estimate_value, run_date=run_date)
            for year in range(1995, 2010)
        ]
        facts += [
            survey("AAA", 2001 + 3 * n, value, run_date=run_date)
            for n, value in enumerate(survey_values)
        ]
    input_dfs = create_df(spark, f"run_date string, {FACTS_SCHEMA}", facts), create_df(
        spark, "series_pairs", PAIRS
    )
    assert rows(
        attribution.attribute_remaining_gap(*input_dfs),
        "n",
        "rms_pct",
        f"{cause}_share",
    ) == [(3, 10.0, 100.0)]

"""Tests for alignment and gap summaries, using a panel small enough to verify by hand."""

import random

import pytest

from plumbline.functions.periods import Eras
from plumbline.operators import evidence, gaps, progress
from plumbline.operators.align import align
from tests.build import PAIRS, estimate, create_df, survey
from tests.compare import rows

# AAA decreases by 4 per year. BBB is constant, is missing 2002 and ends in 2010.
PANEL = [
    *(estimate("AAA", year, 200.0 - 4 * (year - 1995)) for year in range(1995, 2013)),
    *(estimate("BBB", year, 100.0) for year in range(2001, 2011) if year != 2002),
    *(
        survey("AAA", year, value)
        for year, value in [(1999, 192.0), (2003, 220.0), (2012, 126.0)]
    ),
    *(
        survey("BBB", year, value)
        for year, value in [(2005, 110.0), (2010, 105.0), (2011, 90.0)]
    ),
]


@pytest.fixture
def aligned(spark):
    def build_alignment(facts=PANEL, **options):
        return align(
            create_df(spark, "stored_facts", facts),
            create_df(spark, "series_pairs", PAIRS),
            **options
        )

    return build_alignment


def test_only_surveys_with_a_complete_window_are_corrected(aligned):
    assert rows(
        aligned().corrected(), "country_iso3", "survey_year", "era", "who_window", "pct"
    ) == [
        ("AAA", 1999, "pre-2000", 192.0, 0.0),
        ("AAA", 2003, "2000s", 176.0, 25.0),
        ("AAA", 2012, "2010+", 140.0, -10.0),
        ("BBB", 2010, "2010+", 100.0, 5.0),
    ]
    assert rows(
        evidence.find_unmatched_surveys(aligned()),
        "survey_year",
        "n_estimates",
        "reason",
    ) == [
        (2005, 4, "partial"),
        (2011, 4, "partial"),
    ]


def test_sweep_matches_each_shift_independently(aligned):
    assert rows(gaps.sweep_shifts(aligned()), "shift_years", *gaps.SUMMARY_COLUMNS) == [
        (0, 5, 13.8, 9.2, 4),
        (1, 6, 7.8, 4.6, 4),
        (2, 6, 5.8, 3.3, 3),
        (3, 5, 2.6, 0.5, 2),
        (4, 6, 1.8, 1.0, 3),
    ]


@pytest.mark.parametrize(
    ("shift", "matches", "summary"),
    [
        (
            0,
            [(1999, 184), (2003, 168), (2005, 100), (2010, 100), (2012, 132)],
            (5, 13.8, 9.2, 4),
        ),
        (
            2,
            [
                (1999, 192),
                (2003, 176),
                (2005, 100),
                (2010, 100),
                (2011, 100),
                (2012, 140),
            ],
            (6, 5.8, 3.3, 3),
        ),
        (7, [(2003, 196), (2010, 100), (2011, 100), (2012, 160)], (4, -3.8, -3.5, 2)),
        (-9, [(1999, 148), (2003, 132)], (2, 66.0, 48.2, 2)),
    ],
)
def test_single_shift_returns_expected_matches_and_summary(
    aligned, shift, matches, summary
):
    assert rows(aligned().shifted(shift), "survey_year", "who_value") == matches
    assert rows(gaps.summarise_shift(aligned(), shift)) == [(1, shift, *summary)]


def test_progress_is_measured_per_source(aligned):
    changes = rows(
        progress.compare_progress_by_source(aligned().corrected()),
        "from_year",
        "to_year",
        "who_change",
        "verdict",
    )
    assert changes == [
        (1999, 2003, -100 / 12, "conflict"),
        (2003, 2012, -3600 / 176, "agree"),
    ]


def test_corrected_gap_summaries(aligned):
    alignment = aligned()
    corrected_df = alignment.corrected()
    assert rows(gaps.summarise_corrected_gaps(corrected_df, alignment.pairs)) == [
        (1, 4, 8.8, 5.0, 2)
    ]
    assert rows(
        gaps.summarise_by_era(corrected_df), "position", "era", "n", "mean_pct"
    ) == [
        (1, "pre-2000", 1, 0.0),
        (2, "2000s", 1, 25.0),
        (3, "2010+", 2, -2.5),
    ]
    assert rows(gaps.largest(corrected_df, limit=3), "position", "survey_year") == [
        (1, 2003),
        (2, 2012),
        (3, 2010),
    ]


def test_naive_gap_by_era(aligned):
    assert rows(gaps.compare_gaps_by_era(aligned()), "era", "naive_n", "naive_pct") == [
        ("2000s", 2, 20.5),
        ("2010+", 2, 0.2),
        ("pre-2000", 1, 4.3),
    ]


def test_pure_misalignment_crosses_zero_mid_window_and_is_fully_explained(aligned):
    declining_estimates = [
        estimate("AAA", year, 3000.0 - year) for year in range(1990, 2010)
    ]
    alignment = aligned(
        [*declining_estimates, survey("AAA", 2000, 1002.0), survey("AAA", 2005, 997.0)]
    )
    assert rows(gaps.find_zero_crossing(alignment), "crossing") == [(2.0,)]
    assert rows(
        gaps.compute_share_explained(alignment), "corrected_pct", "share_pct"
    ) == [(0.0, pytest.approx(100))]


def test_no_zero_crossing_without_sign_change(aligned):
    assert gaps.find_zero_crossing(aligned()).isEmpty()


def test_duplicate_estimate_invalidates_complete_window_and_completes_partial_window(
    aligned,
):
    duplicates = [estimate("AAA", 2001, 176.0), estimate("BBB", 2001, 150.0)]
    window_means = dict(
        rows(aligned(PANEL + duplicates).corrected(), "survey_year", "who_window")
    )
    assert 2003 not in window_means
    assert window_means[2005] == 110.0


def test_one_year_window_equals_same_year_match(aligned):
    columns = ["country_iso3", "survey_year", "diff", "pct"]
    assert rows(aligned(window_years=1).corrected(), *columns) == rows(
        aligned().same_year(), *columns
    )


@pytest.mark.parametrize("window_years", [2, 3, 7])
def test_window_mean_supports_arbitrary_lengths_and_years(aligned, window_years):
    years = range(-9, 10)
    facts = [
        make_fact("AAA", year, float(year))
        for year in years
        for make_fact in (estimate, survey)
    ]
    expected = [
        (year, year - (window_years - 1) / 2) for year in years[window_years - 1 :]
    ]
    assert (
        rows(
            aligned(facts, window_years=window_years).corrected(),
            "survey_year",
            "who_window",
        )
        == expected
    )


def test_summary_of_skewed_years_matches_cross_join(aligned):
    rng = random.Random(1)
    surveys, estimates = (
        [float(rng.randint(0, 40)) for _ in range(size)] for size in (300, 501)
    )
    facts = [survey("AAA", 2003, value) for value in surveys] + [
        estimate("AAA", 2002, value) for value in estimates
    ]
    value_pairs = [(a, b) for a in surveys for b in estimates]
    pcts = [100 * (a - b) / b for a, b in value_pairs if b]
    mean_diff = sum(a - b for a, b in value_pairs) / len(value_pairs)
    expected = (
        len(value_pairs),
        round(mean_diff, 1),
        round(sum(pcts) / len(pcts), 1),
        sum(a > b for a, b in value_pairs),
    )
    assert rows(gaps.sweep_shifts(aligned(facts)), *gaps.SUMMARY_COLUMNS) == [
        (0, None, None, None)
    ] * 4 + [expected]


def test_supports_custom_eras(aligned):
    corrected_df = aligned(eras=Eras((2005,), ("early", "late"))).corrected()
    assert rows(gaps.summarise_by_era(corrected_df), "era", "n") == [
        ("early", 2),
        ("late", 2),
    ]


def test_invalid_settings_raise_value_error(aligned):
    with pytest.raises(ValueError):
        aligned(window_years=0)
    with pytest.raises(ValueError):
        Eras((2010, 2000), ("a", "b", "c"))

"""Regression models of the relationship between surveys and estimates."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.numeric import clamp, percent_gap
from plumbline.operators.align import SURVEY_KEY, Alignment
from plumbline.runtime import materialise, run_concurrently

LARGE_GAP_PCT = 10.0


def estimate_effective_lag(alignment: Alignment) -> DataFrame:
    """Estimate, per pair, how many years surveys lag the estimates and the remaining bias on a flat series.

    A retrospective value is inflated by its lag times the annual decline, so the naive gap is regressed on
    the decline across the window: `lag_years` is the slope and `bias_pct` is the intercept.
    """
    span = alignment.window_years - 1
    survey = F.col("survey_max")
    current = F.col("maxima")[0]
    earlier = F.col("maxima")[span]
    gap = percent_gap(survey, current)
    decline = F.try_divide(percent_gap(earlier, current), F.lit(span))
    can_fit = (F.count("*") >= 3) & (F.min(decline) < F.max(decline))
    return (
        alignment.history("maxima", of=alignment.grouped_surveys())
        .filter((current > 0) & earlier.isNotNull())
        .groupBy("pair_id")
        .agg(
            F.count("*").alias("n"),
            F.when(can_fit, F.regr_slope(gap, decline)).alias("lag_years"),
            F.when(can_fit, F.regr_intercept(gap, decline)).alias("bias_pct"),
        )
    )


def source_calibration(corrected: DataFrame) -> DataFrame:
    """Regress log survey value on log window mean per pair, and report the leave-one-country-out RMSE.

    All fits and errors are derived from per-country moments, so the surveys are scanned only once.
    """
    x, y = F.log("who_window"), F.log("dhs_value")
    country_stats = (
        corrected.filter((F.col("dhs_value") > 0) & (F.col("who_window") > 0))
        .groupBy("pair_id", "country_iso3")
        .agg(
            F.count("*").alias("n"),
            F.avg(x).alias("x"),
            F.avg(y).alias("y"),
            F.regr_sxx(y, x).alias("xx"),
            F.regr_sxy(y, x).alias("xy"),
            F.regr_syy(y, x).alias("yy"),
            F.min("who_window").alias("least"),
            F.max("who_window").alias("greatest"),
        )
    )
    n, x, y, xx, xy, yy = map(F.col, ("n", "x", "y", "xx", "xy", "yy"))
    pair_window = Window.partitionBy("pair_id")
    # Centre the values within each pair so that subtracting the sums is numerically stable.
    centred = country_stats.withColumns(
        {"dx": x - F.avg(x).over(pair_window), "dy": y - F.avg(y).over(pair_window)}
    )
    dx, dy = F.col("dx"), F.col("dy")
    moments = [n, n * dx, n * dy, xx + n * dx * dx, xy + n * dx * dy]

    preceding, following = (
        pair_window.orderBy(order("country_iso3")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        for order in (F.asc, F.desc)
    )
    train_slope, train_intercept = _fit_least_squares(
        [
            F.zeroifnull(F.sum(moment).over(preceding))
            + F.zeroifnull(F.sum(moment).over(following))
            for moment in moments
        ],
        F.least(F.min("least").over(preceding), F.min("least").over(following))
        < F.greatest(
            F.max("greatest").over(preceding), F.max("greatest").over(following)
        ),
    )
    held_out = centred.withColumns(
        {"others_slope": train_slope, "others_intercept": train_intercept}
    )
    train_slope = F.col("others_slope")
    train_intercept = F.col("others_intercept")
    within_country_sse = F.greatest(
        yy - 2 * train_slope * xy + train_slope * train_slope * xx, F.lit(0.0)
    )
    squared_error = (
        within_country_sse + n * (dy - train_intercept - train_slope * dx) ** 2
    )

    slope, _ = _fit_least_squares(
        [F.sum(moment) for moment in moments], F.min("least") < F.max("greatest")
    )
    return held_out.groupBy("pair_id").agg(
        F.sum(n).alias("n"),
        F.count("*").alias("n_countries"),
        slope.alias("slope"),
        ((F.sum(n * y) - slope * F.sum(n * x)) / F.sum(n)).alias("intercept"),
        F.sqrt(
            F.sum(squared_error) / F.sum(F.when(squared_error.isNotNull(), n))
        ).alias("holdout_rmse"),
    )


def _fit_least_squares(sums: list[Column], can_fit: Column) -> tuple[Column, Column]:
    """Compute the least-squares slope and intercept from the sums of 1, x, y, x*x and x*y."""
    n, x, y, xx, xy = sums
    slope = F.when(can_fit, F.try_divide(xy - x * y / n, xx - x * x / n))
    return slope, (y - slope * x) / n


def predict_large_gaps(
    alignment: Alignment, threshold: float = LARGE_GAP_PCT
) -> DataFrame:
    """Return, per survey key, whether a corrected gap exceeds `threshold` percent and the predicted probability.

    The logistic regression's only features are the country, the era and the range and trend of the window's estimates.
    Even years are scored by a model trained on odd years and vice versa, so every score is out of sample.
    """
    corrected = alignment.corrected(alignment.history("maxima"))

    def scale_by_window_mean(value: Column) -> Column:
        return clamp(F.zeroifnull(F.max(F.try_divide(value, "who_window"))), -1.0, 1.0)

    examples = (
        corrected.filter(F.isnotnull("pct"))
        .groupBy(*SURVEY_KEY, "era")
        .agg(
            (F.max("pct") > threshold).cast("double").alias("label"),
            scale_by_window_mean(F.array_max("maxima") - F.array_min("maxima")).alias(
                "unevenness"
            ),
            scale_by_window_mean(F.col("maxima")[0] - F.col("who_window")).alias(
                "trend"
            ),
        )
    )
    feature_cols = ["country_iso3", "era", "unevenness", "trend"]
    hashed = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=2**12
    ).transform(materialise(examples))
    even_years, odd_years = (
        hashed.filter(F.pmod("survey_year", 2) == parity) for parity in (0, 1)
    )
    scored_folds = run_concurrently(
        hashed.sparkSession,
        lambda: _fit_and_score(even_years, odd_years),
        lambda: _fit_and_score(odd_years, even_years),
    )
    return scored_folds[0].unionByName(scored_folds[1])


def _fit_and_score(test_df: DataFrame, train_df: DataFrame) -> DataFrame:
    n_examples = train_df.count()
    if n_examples == 0:
        probability = F.lit(0.5)
    else:
        # A unit prior on the unscaled coefficients regularises countries with few surveys and weakens as data grows.
        regression = LogisticRegression(
            regParam=1 / n_examples, standardization=False, tol=1e-4
        )
        test_df = regression.fit(train_df).transform(test_df)
        # Digits beyond this precision only reflect the order in which partitions were summed.
        probability = F.round(vector_to_array("probability")[1], 6)
    return test_df.select(
        *SURVEY_KEY,
        (F.col("label") == 1).alias("is_large"),
        probability.alias("probability")
    )

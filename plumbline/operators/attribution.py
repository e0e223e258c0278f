"""Attribute the residual gap after correction to three possible causes.

The mean squared gap is decomposed into one component per cause:

* *Pending revisions.* Estimates that changed between runs are likely to change by a similar amount again. This
  component is the mean squared range of each window's mean across runs.
* *Model smoothing.* Where the modelled curve misses the true level, a country's consecutive surveys deviate in
  the same direction. This component is the mean product of the gaps of consecutive surveys.
* *Survey error.* The unexplained remainder is specific to individual surveys.

These are moment estimates that assume the causes are independent. They do not establish causation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.numeric import clamp, percent_gap
from plumbline.functions.periods import ERAS
from plumbline.operators.align import SURVEY_KEY, align, is_complete_window


def attribute_remaining_gap(facts_by_run: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the RMS gap and each cause's percentage share of the mean squared gap, per pair and era.

    Each survey occasion counts once, using the mean of its surveys from the latest run with a complete window.
    """
    windows = align(facts_by_run, pairs, by=["run_date"]).occasion_windows()
    latest = F.max(F.struct("run_date", "survey_mean", "who_window"))
    revision_range = F.max("who_window") - F.min("who_window")
    previous_gap = F.lag("pct").over(
        Window.partitionBy("pair_id", "country_iso3").orderBy("survey_year")
    )
    pct = F.col("pct")
    total = F.col("total")
    revision = F.col("revision")
    components = (
        windows.filter(is_complete_window())
        .groupBy(*SURVEY_KEY)
        .agg(
            percent_gap(latest["survey_mean"], latest["who_window"]).alias("pct"),
            F.try_divide(100 * revision_range, latest["who_window"]).alias(
                "revised_pct"
            ),
        )
        .filter(pct.isNotNull())
        .withColumn("previous_pct", previous_gap)
        .groupBy("pair_id", ERAS.label("survey_year"))
        .agg(
            F.count("*").alias("n"),
            F.avg(pct * pct).alias("total"),
            F.avg(F.col("revised_pct") ** 2).alias("revision"),
            F.zeroifnull(F.avg(pct * F.col("previous_pct"))).alias("smoothing"),
        )
        .withColumn("revision", F.least(revision, total))
        .withColumn("smoothing", clamp(F.col("smoothing"), 0.0, total - revision))
        .withColumn("survey_error", total - revision - F.col("smoothing"))
    )
    causes = ("smoothing", "revision", "survey_error")
    shares = [
        F.try_divide(100 * F.col(cause), total).alias(f"{cause}_share")
        for cause in causes
    ]
    return components.select(
        "pair_id", "era", "n", F.sqrt(total).alias("rms_pct"), *shares
    )

"""Significance tests and uncertainty estimates for corrected gaps."""

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.numeric import array_sum, sorted_quantile
from plumbline.operators.align import Alignment
from plumbline.runtime import get_cpu_bound_partition_count, materialise

# Differences within this tolerance are floating-point error and count as ties.
TIE_TOLERANCE = 1e-9
SMALLEST_P_VALUE = 1e-300

_DRAWS_PER_BATCH = 1_000_000


def sign_test(corrected_df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Run an exact two-sided sign test per pair of whether surveys are equally likely to be higher or lower."""
    diff = F.col("diff")
    counts_df = (
        corrected_df.unionByName(pairs.select("pair_id"), allowMissingColumns=True)
        .groupBy("pair_id")
        .agg(
            F.count_if(diff > TIE_TOLERANCE).alias("n_higher"),
            F.count_if(diff < -TIE_TOLERANCE).alias("n_lower"),
            F.count_if(F.abs(diff) <= TIE_TOLERANCE).alias("n_tied"),
        )
    )
    n_trials = F.col("n_higher") + F.col("n_lower")
    p_value = F.least(
        2 * _binomial_cdf(F.least("n_higher", "n_lower"), n_trials), F.lit(1.0)
    )
    return counts_df.withColumn("p_value", F.when(n_trials > 0, p_value)).withColumn(
        "p_value",
        F.when(F.col("p_value") < SMALLEST_P_VALUE, 0.0).otherwise(F.col("p_value")),
    )


def _binomial_cdf(n_successes: Column, n_trials: Column) -> Column:
    """Compute the binomial CDF for p = 0.5 using the incomplete beta function in Spark's bundled Commons Math."""
    beta_method = [
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
    ]
    shape_params = [
        (n_trials - n_successes).cast("double"),
        (n_successes + 1).cast("double"),
    ]
    return F.java_method(*beta_method, F.lit(0.5), *shape_params).cast("double")


def add_mean_bounds(alignment: Alignment, of: DataFrame | None = None) -> DataFrame:
    """Return corrected gaps with `low` and `high`, the model's uncertainty bounds averaged over the window.

    Both are null if any estimate in the window has missing or inverted bounds. See `Alignment.history` for `of`.
    """
    n_estimates = F.col("n_estimates")
    is_bounded = F.col("bounded_counts") == F.col("counts")
    return alignment.corrected(
        alignment.history("bounded_counts", "low_sums", "high_sums", of=of)
    ).withColumns(
        {
            bound: F.when(is_bounded, array_sum(F.col(f"{bound}_sums")) / n_estimates)
            for bound in ("low", "high")
        }
    )


def summarise_bounds_coverage(alignment: Alignment) -> DataFrame:
    """Count surveys below, within and above the model's mean uncertainty bounds, per pair and era."""
    corrected_df = add_mean_bounds(alignment)
    is_below = F.col("low") - F.col("dhs_value") > TIE_TOLERANCE
    is_above = F.col("dhs_value") - F.col("high") > TIE_TOLERANCE
    return corrected_df.groupBy("pair_id", "era").agg(
        F.count_if(F.isnull("low")).alias("n_unbounded"),
        F.count_if(is_below).alias("n_below"),
        F.count_if(~is_below & ~is_above).alias("n_inside"),
        F.count_if(is_above).alias("n_above"),
    )


def bootstrap_mean(
    corrected_df: DataFrame,
    resamples: int = 1000,
    min_surveys: int = 20,
    seed: int = 0,
    chunk_rows: int = 20_000,
) -> DataFrame:
    """Bootstrap the standard error and 95% percentile interval of each pair's mean gap by resampling surveys.

    A pair's gaps are hashed into chunks of about `chunk_rows` rows, processed in parallel. For each resample, a
    multinomial draw sets the sample count per chunk, so the result is a standard bootstrap at any data size.
    Sampling depends only on the data and `seed`, not on partitioning or task retries.
    """
    row_hash = F.xxhash64(
        "country_iso3", "country_name", "survey_year", "dhs_value"
    ).alias("shuffler")
    gaps_df = materialise(
        corrected_df.where(F.isnotnull("pct")).select("pair_id", row_hash, "pct")
    )
    n = F.col("n")
    mean = F.col("mean_pct")
    deltas = F.col("shifts")
    pair_stats_df = (
        gaps_df.groupBy("pair_id")
        .agg(F.count("*").alias("n"), F.min("pct").alias("least"))
        .where(n >= min_surveys)
    )
    chunked_df = gaps_df.join(pair_stats_df, "pair_id").withColumn(
        "chunk", F.pmod("shuffler", F.ceil(n / chunk_rows))
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "count"))).alias(
        "chunks"
    )
    chunk_sizes_df = (
        chunked_df.groupBy("pair_id", "chunk")
        .count()
        .groupBy("pair_id")
        .agg(sorted_chunks)
    )

    @F.pandas_udf("array<double>")
    def resample_udf(
        values: pd.Series,
        chunk_indices: pd.Series,
        chunk_sizes: pd.Series,
        seeds: pd.Series,
    ) -> pd.Series:
        chunks = zip(values, chunk_indices, chunk_sizes, seeds)
        return pd.Series(
            [_resample_sum_deltas(*chunk, resamples) for chunk in chunks], dtype=object
        )

    # Subtract the pair's minimum so that constant gaps become exact zeros and add no rounding error.
    shifted_gaps = F.transform("gaps", lambda gap: gap - F.col("least"))
    chunk_index = F.array_position("chunks.chunk", F.col("chunk")) - 1
    chunk_deltas = resample_udf(
        shifted_gaps,
        chunk_index,
        F.col("chunks")["count"],
        F.xxhash64(F.lit(seed), "pair_id"),
    )
    sum_squares = (
        array_sum(F.transform(deltas, lambda delta: delta * delta))
        - array_sum(deltas) ** 2 / resamples
    )
    return (
        chunked_df.groupBy("pair_id", n, "least", "chunk")
        .agg(F.sort_array(F.collect_list("pct")).alias("gaps"))
        .join(chunk_sizes_df, "pair_id")
        .repartition(
            get_cpu_bound_partition_count(gaps_df.sparkSession), "pair_id", "chunk"
        )
        .withColumn("shifts", array_to_vector(chunk_deltas))
        .groupBy("pair_id", n)
        .agg(
            (F.sum(array_sum(F.col("gaps"))) / n).alias("mean_pct"),
            Summarizer.sum(deltas).alias("shifts"),
        )
        .withColumn("shifts", F.sort_array(vector_to_array(deltas)))
        .select(
            "pair_id",
            n,
            mean,
            (F.sqrt(F.greatest(sum_squares, F.lit(0.0)) / (resamples - 1)) / n).alias(
                "std_error"
            ),
            (mean + sorted_quantile(deltas, 0.025) / n).alias("ci_low"),
            (mean + sorted_quantile(deltas, 0.975) / n).alias("ci_high"),
        )
    )


def draw_chunk_counts(
    chunk_sizes: np.ndarray, chunk_index: int, seed: int, resamples: int
) -> np.ndarray:
    """Return one chunk's sample count per resample, from multinomial draws that are consistent across chunks.

    Repeatedly bisects the chunk range down to `chunk_index`, with one binomial draw per split.
    """
    start = 0
    stop = len(chunk_sizes)
    counts = np.full(resamples, chunk_sizes.sum())
    while stop - start > 1:
        mid = (start + stop) // 2
        left_probability = chunk_sizes[start:mid].sum() / chunk_sizes[start:stop].sum()
        left_counts = np.random.default_rng([seed, start, stop]).binomial(
            counts, left_probability
        )
        start, stop, counts = (
            (start, mid, left_counts)
            if chunk_index < mid
            else (mid, stop, counts - left_counts)
        )
    return counts


def _resample_sum_deltas(
    values: np.ndarray,
    chunk_index: int,
    chunk_sizes: np.ndarray,
    seed: int,
    resamples: int,
) -> np.ndarray:
    """Return this chunk's resampled sum minus its original sum, for each resample."""
    seed = abs(int(seed))
    counts = draw_chunk_counts(chunk_sizes, chunk_index, seed, resamples)
    rng = np.random.default_rng([seed, chunk_index, chunk_index + 1])
    batch_size = max(1, _DRAWS_PER_BATCH // len(values))
    sums = []
    for batch_counts in (
        counts[start : start + batch_size] for start in range(0, resamples, batch_size)
    ):
        resample_ids = np.repeat(np.arange(len(batch_counts)), batch_counts)
        sums.append(
            np.bincount(
                resample_ids, rng.choice(values, len(resample_ids)), len(batch_counts)
            )
        )
    return np.concatenate(sums) - values.sum()

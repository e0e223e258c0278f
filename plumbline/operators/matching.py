"""Similarity join that finds DHS and WHO indicators measuring the same quantity, using only their values.

Two indicators match if they share enough country-years and their values there are close. Joining on country and
year would produce a row for every indicator pair in every country-year, and the data is skewed: some countries
report nearly every indicator. The search instead runs on sketches and prunes with a bound that has no false negatives:

1. *Sketch.* Split each indicator's data into segments (the `patch` column) of one country and a few years. Each
   segment stores a bitmap of its years and its minimum and maximum log value.
2. *Prune.* Probe the WHO sketches with the DHS sketches, block by block. The bitmaps give the exact number of
   shared country-years, and the gap between two segments' value ranges gives a lower bound on their distance.
   Indicators are hash-partitioned into blocks by name, which spreads a skewed country across all blocks.
3. *Verify.* Compute the exact distance for the few remaining candidate pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.series import get_yearly_values
from plumbline.runtime import get_cpu_bound_partition_count, materialise

MIN_SHARED_COUNTRY_YEARS = 10
MAX_DISTANCE = 0.2
SEGMENTS_PER_BLOCK = 1_000_000

_COUNTRY_YEAR_KEY = ["country_iso3", "year"]
_MATCH_KEY = ["dhs_indicator", "who_indicator"]
_BLOCK_PAIR_KEY = ["dhs_block", "who_block"]
_SEGMENT_YEARS = 6
# Prevents floating-point error from pushing a lower bound over the distance threshold.
_FLOAT_TOLERANCE = 1e-9


def suggest_pairs(
    facts: DataFrame,
    min_shared: int = MIN_SHARED_COUNTRY_YEARS,
    max_distance: float = MAX_DISTANCE,
    block_patches: int = SEGMENTS_PER_BLOCK,
) -> DataFrame:
    """Return all matching indicator pairs with their `n_shared` country-years and `distance`.

    The distance is the mean absolute log ratio over the shared country-years. A match must share at least
    `min_shared` country-years, and at least half of those the DHS indicator covers.
    """
    log_values = materialise(compute_log_values(facts))
    dhs_values, who_values = (
        log_values.where(F.col("source") == source.upper()).select(
            F.col("indicator").alias(f"{source}_indicator"),
            *_COUNTRY_YEAR_KEY,
            F.col("value").alias(f"{source}_level"),
        )
        for source in ("dhs", "who")
    )
    return (
        find_candidate_pairs(log_values, min_shared, max_distance, block_patches)
        .join(dhs_values, "dhs_indicator")
        .join(who_values, ["who_indicator", *_COUNTRY_YEAR_KEY])
        .groupBy(*_MATCH_KEY, "needed")
        .agg(
            F.count("*").alias("n_shared"),
            F.avg(F.abs(F.col("dhs_level") - F.col("who_level"))).alias("distance"),
        )
        .where(
            (F.col("n_shared") >= F.col("needed")) & (F.col("distance") <= max_distance)
        )
        .drop("needed")
    )


def flag_existing_pairs(suggestions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `is_listed`, which is true if a suggested match is already a series pair."""
    existing_pairs = pairs.select(
        *_MATCH_KEY, F.lit(True).alias("is_listed")
    ).distinct()
    return suggestions.join(existing_pairs, _MATCH_KEY, "left").fillna(
        False, ["is_listed"]
    )


def compute_log_values(facts: DataFrame) -> DataFrame:
    """Return the natural log of each yearly value, using only positive DHS and WHO facts."""
    positive_facts = facts.where(
        F.col("source").isin("DHS", "WHO") & (F.col("value") > 0)
    )
    return get_yearly_values(positive_facts).withColumn("value", F.log("value"))


def find_candidate_pairs(
    log_values: DataFrame,
    min_shared: int,
    max_distance: float,
    block_patches: int = SEGMENTS_PER_BLOCK,
) -> DataFrame:
    """Return the indicator pairs that share at least `needed` country-years and may be within `max_distance`.

    `log_values` is the output of `compute_log_values`.
    """
    year_bit = F.expr(f"shiftleft(1, pmod(year, {_SEGMENT_YEARS}))")
    segment_id = F.xxhash64(
        "country_iso3", F.floor(F.col("year") / _SEGMENT_YEARS)
    ).alias("patch")
    sketches = materialise(
        log_values.groupBy("source", "indicator", segment_id).agg(
            F.bit_or(year_bit).alias("years"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    segment_counts = dict(sketches.groupBy("source").count().collect())
    n_blocks = {
        source: max(1, math.ceil(segment_counts.get(source.upper(), 0) / block_patches))
        for source in ("dhs", "who")
    }
    n_blocks["dhs"] = max(
        n_blocks["dhs"],
        math.ceil(
            log_values.sparkSession.sparkContext.defaultParallelism / n_blocks["who"]
        ),
    )

    # Hash each sketch to one block of its own source and replicate it across every block of the other source.
    for source, count in n_blocks.items():
        own_block = F.when(
            F.col("source") == source.upper(),
            F.array(F.pmod(F.hash("indicator"), count)),
        )
        sketches = sketches.withColumn(
            f"{source}_block", F.explode(own_block.otherwise(F.lit(list(range(count)))))
        )

    def search_block_pair(block_pair: pa.Table) -> pa.Table:
        dhs_sketches, who_sketches = (
            block_pair.filter(pc.field("source") == source) for source in ("DHS", "WHO")
        )
        candidates = list(
            _filter_by_distance_bound(
                dhs_sketches, who_sketches, min_shared, max_distance
            )
        )
        return pa.Table.from_pylist(
            candidates,
            pa.schema({**dict.fromkeys(_MATCH_KEY, pa.string()), "needed": pa.int64()}),
        )

    block_pairs = sketches.repartition(
        get_cpu_bound_partition_count(log_values.sparkSession), *_BLOCK_PAIR_KEY
    ).groupBy(*_BLOCK_PAIR_KEY)
    return block_pairs.applyInArrow(
        search_block_pair, "dhs_indicator string, who_indicator string, needed bigint"
    )


def _filter_by_distance_bound(
    dhs_sketches: pa.Table, who_sketches: pa.Table, min_shared: int, max_distance: float
) -> Iterator[dict]:
    """Yield the indicator pairs with enough overlap and a distance lower bound within `max_distance`.

    Each DHS indicator's segments are looked up in the WHO block, and the bounds are summed per WHO indicator.
    """
    columns = ["patch", "years", "low", "high"]
    who_sorted = who_sketches.sort_by("patch")
    who_indicators = who_sorted["indicator"].combine_chunks().dictionary_encode()
    who_ids = who_indicators.indices.to_numpy()
    who_segments, who_years, who_lows, who_highs = (
        who_sorted[column].to_numpy() for column in columns
    )
    for dhs_indicator, sketch in dhs_sketches.to_pandas().groupby("indicator"):
        dhs_segments, dhs_years, dhs_lows, dhs_highs = (
            sketch[column].to_numpy() for column in columns
        )
        starts = np.searchsorted(who_segments, dhs_segments)
        stops = np.searchsorted(who_segments, dhs_segments, "right")
        dhs_idx = np.repeat(np.arange(len(starts)), stops - starts)
        who_idx = np.arange(len(dhs_idx)) + (stops - np.cumsum(stops - starts))[dhs_idx]

        overlap = np.bitwise_count(dhs_years[dhs_idx] & who_years[who_idx])
        range_gap = np.maximum(
            dhs_lows[dhs_idx] - who_highs[who_idx],
            who_lows[who_idx] - dhs_highs[dhs_idx],
        ).clip(min=0)
        n_shared = np.bincount(who_ids[who_idx], overlap)
        lower_bound_sum = np.bincount(who_ids[who_idx], overlap * range_gap)
        n_required = max(min_shared, (int(np.bitwise_count(dhs_years).sum()) + 1) // 2)
        for who_id in np.flatnonzero(
            (n_shared >= n_required)
            & (lower_bound_sum <= (max_distance + _FLOAT_TOLERANCE) * n_shared)
        ):
            yield {
                "dhs_indicator": dhs_indicator,
                "who_indicator": who_indicators.dictionary[who_id].as_py(),
                "needed": n_required,
            }

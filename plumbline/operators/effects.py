"""Decompose the corrected gap into series pair, country and year effects.

The model is `gap = mean + pair + country + year`, fitted by least squares with a unit ridge penalty, which
makes the effects unique and shrinks those with few observations.

The number of pairs grows with the catalogue, but each pair effect has a closed form given the country and year
effects. Eliminating the pair effects leaves one equation per country and per year, solved by matrix-free conjugate
gradient: each iteration is one pass over the gaps on the executors and transfers one value per country and per year.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.numeric import array_sum
from plumbline.operators.large_groups import with_global_row_number
from plumbline.runtime import materialise

FACTORS = {"pair": "pair_id", "country": "country_iso3", "year": "survey_year"}
_SHARED_FACTORS = ("country", "year")

# No eigenvalue of the system is below 1, so the norm of the residual bounds the error of every effect.
_RESIDUAL_NORM = 1e-3


def fit_country_year_effects(
    corrected: DataFrame, tolerance: float = _RESIDUAL_NORM
) -> DataFrame:
    """Return one row per factor and level, with its gap count `n` and fitted `effect` in percentage points."""
    gaps = materialise(
        corrected.filter(F.isnotnull("pct")).select(*FACTORS.values(), "pct")
    )
    level_counts = (
        gaps.select(F.explode(F.array(*map(_level, _SHARED_FACTORS))).alias("level"))
        .groupBy("level")
        .count()
    )
    numbered_levels = with_global_row_number(level_counts, ["level"])
    levels = materialise(
        numbered_levels.selectExpr("level.*", "count AS n", "int(position - 1) AS slot")
    )
    indexed_gaps = gaps.withColumn(
        "pct", F.col("pct") - F.lit(gaps.agg(F.avg("pct")).first()[0])
    )
    for factor in _SHARED_FACTORS:
        indexed_gaps = indexed_gaps.join(
            levels.select(FACTORS[factor], F.col("slot").alias(factor)), FACTORS[factor]
        )
    pairs = materialise(_aggregate_pair_cells(indexed_gaps))

    preconditioner = (
        levels.select("slot", "n").toArrow().sort_by("slot")["n"].to_numpy() + 1
    )
    rhs = _sum_residuals(pairs, np.zeros(len(preconditioner)), observed=1)
    effects = _solve_conjugate_gradient(
        lambda vector: vector - _sum_residuals(pairs, vector, observed=0),
        rhs,
        preconditioner,
        tolerance,
    )

    effects_col = F.lit(effects)
    explained = F.transform(
        "cells",
        lambda cell: cell["n"]
        * (effects_col[cell["country"]] + effects_col[cell["year"]]),
    )
    pair_effect = (array_sum(F.col("cells.total")) - array_sum(explained)) / (
        F.col("n") + 1
    )
    pair_effects = pairs.select(
        F.lit("pair").alias("factor"), "pair_id", "n", pair_effect.alias("effect")
    )
    shared_effects = levels.withColumn("effect", effects_col[F.col("slot")]).drop(
        "slot"
    )
    return shared_effects.unionByName(pair_effects, allowMissingColumns=True)


def _level(factor: str) -> Column:
    """Return a row's level of `factor` as a struct in which the other factors' columns are null."""
    columns = [
        F.when(F.lit(name == factor), F.col(column)).alias(column)
        for name, column in FACTORS.items()
    ]
    return F.struct(F.lit(factor).alias("factor"), *columns)


def _aggregate_pair_cells(indexed_gaps: DataFrame) -> DataFrame:
    """Return one row per pair with its gap count and an array of gap counts and sums by country and year."""
    cells = indexed_gaps.groupBy("pair_id", *_SHARED_FACTORS).agg(
        F.count("*").alias("n"), F.sum("pct").alias("total")
    )
    cell_array = F.collect_list(F.struct(*_SHARED_FACTORS, "n", "total")).alias("cells")
    return cells.groupBy("pair_id").agg(F.sum("n").alias("n"), cell_array)


def _sum_residuals(pairs: DataFrame, effects: np.ndarray, observed: int) -> np.ndarray:
    """Sum the residuals per country and per year, given `effects` and the corresponding optimal pair effects.

    Passing `observed=0` treats the gaps as zero, leaving only the term that is linear in the effects.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(effects))
        for batch in batches:
            pair_index = batch["cells"].value_parent_indices().to_numpy()
            country, year, n, total = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            residuals = observed * total - n * (effects[country] + effects[year])
            residuals -= (
                n
                * (
                    np.bincount(pair_index, residuals)
                    / (np.bincount(pair_index, n) + 1)
                )[pair_index]
            )
            sums += np.bincount(country, residuals, len(sums)) + np.bincount(
                year, residuals, len(sums)
            )
        yield pa.record_batch({"slot": np.flatnonzero(sums), "part": sums[sums != 0]})

    result = np.zeros(len(effects))
    for index, total in (
        pairs.mapInArrow(sum_partition, "slot bigint, part double")
        .groupBy("slot")
        .sum("part")
        .collect()
    ):
        result[index] = total
    return result


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve the positive definite system `matvec(x) = rhs`, where `preconditioner` approximates its diagonal."""
    solution = np.zeros_like(rhs)
    direction = np.zeros_like(rhs)
    residual = rhs
    prev_rho = np.inf
    while np.linalg.norm(residual) > tolerance:
        rho = residual @ (residual / preconditioner)
        direction = residual / preconditioner + rho / prev_rho * direction
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_rho = rho
    return solution

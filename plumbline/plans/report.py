"""Build the WHO/DHS discrepancy report without modifying the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators import gaps
from plumbline.operators.align import WINDOW_YEARS, align
from plumbline.plans.outcome import Outcome, finish_job
from plumbline.sources.warehouse import Warehouse


def report(
    facts: DataFrame,
    pairs: DataFrame,
    warehouse: Warehouse,
    window_years: int = WINDOW_YEARS,
) -> Outcome:
    """Overwrite the `discrepancy_report` table and return it sorted by pair, section and position."""
    stored = warehouse.table("discrepancy_report").replace(
        gaps.discrepancy_report(align(facts, pairs, window_years))
    )
    section_order = F.array_position(F.lit(gaps.SECTIONS), F.col("section"))
    return finish_job(
        warehouse, "report", stored.orderBy("pair_id", section_order, "position")
    )

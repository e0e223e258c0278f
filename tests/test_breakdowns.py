"""Tests for validating totals against their breakdowns across many series."""

from plumbline.operators import breakdowns, harmonise
from tests.build import create_df, who_row
from tests.compare import rows, task_sizes


def test_comparing_many_cells_stays_below_task_row_limit(spark, rows_per_task):
    cell_rows = [
        who_row(value=9.0),
        who_row(
            sex_dimension=harmonise.SEXES[0], dim3=harmonise.WEALTH_BANDS[0], value=99.0
        ),
    ]
    cell_rows += [
        who_row(sex_dimension=sex, value=1.0 + index)
        for index, sex in enumerate(harmonise.SEXES)
    ]
    cell_rows += [
        who_row(dim3=band, value=10.0 + index)
        for index, band in enumerate(harmonise.WEALTH_BANDS)
    ]
    staged_rows = [
        row | {"indicator": str(indicator_id)}
        for indicator_id in range(300)
        for row in cell_rows
    ]
    inconsistent_df = breakdowns.find_inconsistent_totals(
        create_df(spark, "who_rows", staged_rows)
    )
    assert max(task_sizes(inconsistent_df)) < rows_per_task
    counts_df = inconsistent_df.groupBy(
        "breakdown", "total_value", "member_min", "member_max"
    ).count()
    assert rows(counts_df) == [("sex", 9, 1, 2, 300), ("wealth", 9, 10, 14, 300)]

"""Year validation, era bucketing and UTC formatting of provenance timestamps."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive range of plausible observation years.
MIN_VALID_YEAR = 1930
MAX_VALID_YEAR = 2030


@dataclass(frozen=True)
class Eras:
    """Consecutive year ranges. `starts` holds the start year of each era after the first, so `labels` is one longer."""

    starts: tuple[int, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.starts) + 1 or list(self.starts) != sorted(
            set(self.starts)
        ):
            raise ValueError(
                "Eras need rising start years and one more label than starts."
            )

    def label(self, year_col: str) -> Column:
        """Return the label of the era that contains the year."""
        cases = [
            F.when(F.col(year_col) < start, name)
            for start, name in zip(self.starts, self.labels)
        ]
        return F.coalesce(*cases, F.lit(self.labels[-1])).alias("era")


ERAS = Eras(starts=(2000, 2010), labels=("pre-2000", "2000s", "2010+"))


def is_valid_year(year_col: str = "year") -> Column:
    """Return whether the year is within the valid range, or null for null input."""
    return F.col(year_col).between(MIN_VALID_YEAR, MAX_VALID_YEAR)


def utc_date(timestamp_col: str) -> Column:
    """Format a timestamp as a UTC date (yyyy-MM-dd), which is used to identify a run."""
    return _format_in_utc(timestamp_col, "yyyy-MM-dd")


def utc_iso(timestamp_col: str) -> Column:
    """Format a timestamp as a fixed-width ISO-8601 UTC string, so that the strings sort chronologically."""
    return _format_in_utc(timestamp_col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def _format_in_utc(timestamp_col: str, pattern: str) -> Column:
    # date_format uses the session time zone, whereas to_csv accepts an explicit one.
    formatted = F.to_csv(
        F.struct(timestamp_col), {"timeZone": "UTC", "timestampFormat": pattern}
    )
    return F.when(F.col(timestamp_col).isNotNull(), formatted)

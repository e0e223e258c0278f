"""Seed catalogue: six countries, twelve indicators and the one series that both publishers measure.

Every job takes its catalogue as DataFrames, so these values are only defaults.
"""

from pyspark.sql import DataFrame, SparkSession

from plumbline import schemas

# ISO3 code (used by WHO), DHS code, name.
COUNTRIES = [
    ("NGA", "NG", "Nigeria"),
    ("GHA", "GH", "Ghana"),
    ("KEN", "KE", "Kenya"),
    ("SEN", "SN", "Senegal"),
    ("EGY", "EG", "Egypt"),
    ("ZAF", "ZA", "South Africa"),
]

# DHS recall period labels. Point-in-time measures use an empty string, which is distinct from None (no recall filter).
RECALL_THREE_YEARS = "Three years preceding the survey"
RECALL_FIVE_YEARS = "Five years preceding the survey"
RECALL_POINT_IN_TIME = ""

# Name, publisher, publisher's indicator code, recall label to filter facts on, whether values are percentages.
INDICATORS = [
    ("life_expectancy_at_birth", "who", "WHOSIS_000001", None, False),
    ("maternal_mortality_ratio", "who", "MDG_0000000026", None, False),
    ("under_five_mortality_rate", "who", "MDG_0000000007", None, False),
    ("dtp3_immunization_coverage", "who", "WHS4_100", None, True),
    ("health_expenditure_per_capita_usd", "who", "GHED_CHE_pc_US_SHA2011", None, False),
    ("antenatal_care_4plus_visits", "dhs", "RH_ANCN_W_N4P", RECALL_THREE_YEARS, True),
    ("delivery_in_health_facility", "dhs", "RH_DELP_C_DHF", RECALL_THREE_YEARS, True),
    ("skilled_birth_attendance", "dhs", "RH_DELA_C_SKP", RECALL_THREE_YEARS, True),
    ("basic_vaccination_coverage", "dhs", "CH_VACC_C_BAS", RECALL_POINT_IN_TIME, True),
    ("child_stunting_rate", "dhs", "CN_NUTS_C_HA2", RECALL_POINT_IN_TIME, True),
    ("under_five_mortality_rate_dhs", "dhs", "CM_ECMR_C_U5M", RECALL_FIVE_YEARS, False),
    ("modern_contraceptive_use", "dhs", "FP_CUSA_W_MOD", RECALL_POINT_IN_TIME, True),
]

SERIES_PAIRS = [(1, "under_five_mortality_rate_dhs", "under_five_mortality_rate")]


def create_seed_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Return the seed catalogue as DataFrames, keyed by input table name."""
    seed_rows = {
        "countries": COUNTRIES,
        "indicators": INDICATORS,
        "series_pairs": SERIES_PAIRS,
    }
    return {
        name: spark.createDataFrame(rows, schemas.INPUT_SCHEMAS[name])
        for name, rows in seed_rows.items()
    }

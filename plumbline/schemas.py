"""Explicit schemas and keys. Schemas are never inferred, so upstream changes cannot alter a column's type."""

COUNTRIES_SCHEMA = "country_iso3 string, country_dhs string, country_name string"

INDICATORS_SCHEMA = "indicator_name string, source string, indicator_code string, recall_kept string, is_percent boolean"

SERIES_PAIRS_SCHEMA = "pair_id bigint, dhs_indicator string, who_indicator string"

API_RESPONSES_SCHEMA = (
    "response_id bigint, run_started_at timestamp, source string, indicator_code string, page int, "
    "attempt int, received_at timestamp, status int, body string"
)

SNAPSHOT_FILES_SCHEMA = "file_path string, modified_at timestamp, content string"

WHO_ROWS_SCHEMA = (
    "indicator string, country_iso3 string, spatial_type string, year int, sex_dimension string, "
    "dim2_type string, dim2 string, dim3_type string, dim3 string, "
    "value double, value_low double, value_high double, ingested_at string, run_date string"
)

DHS_ROWS_SCHEMA = (
    "indicator string, country_dhs string, country_name string, year int, survey_id string, "
    "characteristic string, recall_period string, value double, ingested_at string, run_date string"
)

FACTS_SCHEMA = (
    "country_iso3 string, country_name string, year int, indicator string, source string, "
    "value double, value_low double, value_high double, recall_period string, ingested_at string"
)

SAMPLING_ERRORS_SCHEMA = "indicator string, survey_id string, characteristic string, recall_period string, std_error double, sample_size int"

FLAT_ROWS_SCHEMA = (
    "source string, indicator string, country string, year int, breakdown string, "
    "value double, low double, high double"
)

INPUT_SCHEMAS = {
    "countries": COUNTRIES_SCHEMA,
    "indicators": INDICATORS_SCHEMA,
    "series_pairs": SERIES_PAIRS_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
    "snapshot_files": SNAPSHOT_FILES_SCHEMA,
    "who_rows": WHO_ROWS_SCHEMA,
    "dhs_rows": DHS_ROWS_SCHEMA,
    "stored_facts": FACTS_SCHEMA,
    "sampling_errors": SAMPLING_ERRORS_SCHEMA,
}
CATALOGUE_TABLES = ("countries", "indicators", "series_pairs")

FACT_COLUMNS = [field.split()[0] for field in FACTS_SCHEMA.split(",")]
FACT_KEY = ["country_iso3", "year", "indicator", "source"]

# Publisher names are lowercase in raw data and the catalogue, and uppercase in facts.
PUBLISHERS = ("who", "dhs")

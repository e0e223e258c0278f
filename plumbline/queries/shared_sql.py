"""Common table expressions and helpers shared by the SQL queries."""


def era(year: str) -> str:
    return f"CASE WHEN {year} < 2000 THEN 'pre-2000' WHEN {year} < 2010 THEN '2000s' ELSE '2010+' END"


def pct(value: str, baseline: str) -> str:
    return f"100 * ({value} - {baseline}) / nullif({baseline}, 0)"


def rounded(value: str) -> str:
    """Build SQL that rounds to one decimal place; adding zero normalises -0.0 to 0.0."""
    return f"round({value}, 1) + 0.0"


def json_text(document: str, field: str) -> str:
    return f"""CASE WHEN json_type({document}, '$."{field}"') = 'VARCHAR' THEN {document} ->> '$."{field}"' END"""


def json_integer(document: str, field: str) -> str:
    return f"""CASE WHEN json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast({document} ->> '$.{field}' AS BIGINT) END"""


def json_number(document: str, field: str) -> str:
    return f"""CASE WHEN json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN try_cast({document} ->> '$.{field}' AS DOUBLE) END"""


def json_kind(duckdb_type: str) -> str:
    return f"""CASE WHEN {duckdb_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    WHEN {duckdb_type} = 'VARCHAR' THEN 'string' ELSE lower({duckdb_type}) END"""


def cast_double(field: str) -> str:
    """Build SQL that casts a field of `element` to double using the staging rules."""
    return rf"""CASE WHEN json_type(element, '$.{field}') = 'BOOLEAN' THEN ((element ->> '$.{field}') = 'true')::INT
                     WHEN regexp_full_match(lower(element ->> '$.{field}'),
                                            '\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\s*')
                     THEN try_cast(element ->> '$.{field}' AS DOUBLE) END"""


def cast_year(field: str) -> str:
    """Build SQL that casts a field of `element` to an integer year using the staging rules."""
    return rf"""CASE WHEN json_type(element, '$.{field}') <> 'VARCHAR'
                       OR regexp_full_match(element ->> '$.{field}', '\s*[+-]?\d+\s*')
                     THEN try_cast(trunc({cast_double(field)}) AS INT) END"""


OBSERVED_CTE = """
observed AS (
    SELECT * FROM stored_facts WHERE country_iso3 IS NOT NULL AND year IS NOT NULL AND isfinite(value)
)"""

YEARLY_CTE = f"""{OBSERVED_CTE},
yearly AS (SELECT indicator, source, country_iso3, year, max(value) AS value FROM observed GROUP BY ALL)"""

PAIR_INPUTS_CTE = f"""{OBSERVED_CTE},
surveys AS (
    SELECT pair_id, dhs_indicator, country_iso3, country_name, year AS survey_year, value AS dhs_value
    FROM series_pairs JOIN observed ON source = 'DHS' AND indicator = dhs_indicator
),
estimates AS (
    SELECT pair_id, country_iso3, year::BIGINT AS year, value AS who_value, value_low, value_high
    FROM series_pairs JOIN observed ON source = 'WHO' AND indicator = who_indicator
)"""

ALIGNED_CTE = f"""{PAIR_INPUTS_CTE},
shifted AS (
    SELECT *, try_cast(survey_year - year AS INT) AS shift_years, {era("survey_year")} AS era,
           dhs_value - who_value AS diff, {pct("dhs_value", "who_value")} AS pct
    FROM surveys JOIN estimates USING (pair_id, country_iso3)
    WHERE survey_year - year BETWEEN 0 AND 4
),
windowed AS (
    SELECT s.*, list_sum(list(who_value ORDER BY year)) / 5 AS who_window,
           count_if(isfinite(value_low) AND isfinite(value_high) AND value_low <= value_high) AS n_bounded,
           avg(value_low) AS low, avg(value_high) AS high
    FROM (SELECT DISTINCT * FROM surveys) s JOIN estimates USING (pair_id, country_iso3)
    WHERE survey_year - year BETWEEN 0 AND 4
    GROUP BY ALL HAVING count(*) = 5
),
corrected AS (
    SELECT *, {era("survey_year")} AS era, dhs_value - who_window AS diff, {pct("dhs_value", "who_window")} AS pct
    FROM windowed
)"""

GAP_SUMMARY_COLUMNS = f"""count(diff) AS n, {rounded("avg(diff)")} AS mean_diff, {rounded("avg(pct)")} AS mean_pct,
       sum((diff > 0)::INT)::BIGINT AS dhs_higher"""

IS_SEX_TOTAL = "coalesce(sex_dimension, 'SEX_BTSX') = 'SEX_BTSX'"
IS_WEALTH_TOTAL = "coalesce(dim3, 'WEALTHQUINTILE_TOTL') = 'WEALTHQUINTILE_TOTL'"

FACT_COLUMNS = "country_iso3, country_name, year, indicator, source, value, value_low, value_high, recall_period, ingested_at"


def run_facts(who_table: str = "who_rows", dhs_table: str = "dhs_rows") -> str:
    """Build a CTE of the facts for every run in the two staging tables, keeping all staged columns."""
    return f"""
run_facts AS (
    SELECT staged.*, country_name, 'WHO' AS source
    FROM {who_table} staged JOIN countries USING (country_iso3)
    WHERE spatial_type = 'COUNTRY' AND {IS_SEX_TOTAL} AND {IS_WEALTH_TOTAL} AND value IS NOT NULL
    UNION ALL BY NAME
    SELECT staged.* EXCLUDE (country_name), country_iso3, countries.country_name, 'DHS' AS source
    FROM {dhs_table} staged JOIN countries USING (country_dhs)
    JOIN indicators ON indicator_name = indicator AND recall_kept = recall_period
    WHERE characteristic = 'Total' AND value IS NOT NULL
)"""


RUN_FACTS_CTE = run_facts()

RUNS_CTE = "runs AS (SELECT run_date FROM who_rows UNION SELECT run_date FROM dhs_rows)"

RUN_VALUES_CTE = f"""{RUN_FACTS_CTE},
run_values AS (
    SELECT run_date, country_iso3, year, indicator, source, max(value) AS value
    FROM run_facts WHERE year IS NOT NULL AND isfinite(value) GROUP BY ALL
)"""

IS_BAD_PERCENT = """(indicator IN (SELECT indicator_name FROM indicators WHERE is_percent)
                     AND (value < 0 OR value > 100 OR isnan(value)))"""

ENVELOPES_CTE = rf"""
documents AS (
    SELECT file_path, content, nullif(regexp_extract(file_path, '^raw/([^/]+)/', 1), '') AS run_date,
           nullif(regexp_extract(file_path, '^raw/[^/]+/(who|dhs)/[^/]*\.json$', 1), '') AS folder,
           CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{{') THEN content::JSON END AS document
    FROM snapshot_files
),
envelopes AS (
    SELECT *, {json_text("document", "source")} AS source,
           {json_text("document", "indicator_code")} AS indicator_code,
           {json_text("document", "indicator_name")} AS indicator,
           {json_text("document", "ingested_at")} AS ingested_at,
           CASE WHEN json_type(document, '$.rows') = 'ARRAY' AND indicator || ingested_at IS NOT NULL
                THEN json_array_length(document, '$.rows')::BIGINT END AS n_rows,
           run_date = (SELECT max(run_date) FROM documents) AS is_latest
    FROM documents
)"""

ELEMENTS_CTE = f"""{ENVELOPES_CTE},
elements AS (
    SELECT * EXCLUDE (content, document), unnest(range(1, n_rows + 1))::INT AS row_pos,
           unnest(json_extract(document, '$.rows[*]')) AS element
    FROM envelopes WHERE n_rows > 0 AND run_date IS NOT NULL AND file_path LIKE '%.json'
)"""


def staged(*extra_columns: str) -> str:
    """Build both staging CTEs from `elements`, which must have run_date, folder, indicator, ingested_at and element."""
    passthrough_columns = ", ".join(["ingested_at", "run_date", *extra_columns])
    return f"""
staged_who AS (
    SELECT indicator, element ->> '$.SpatialDim' AS country_iso3, element ->> '$.SpatialDimType' AS spatial_type,
           {cast_year("TimeDim")} AS year, element ->> '$.Dim1' AS sex_dimension,
           element ->> '$.Dim2Type' AS dim2_type, element ->> '$.Dim2' AS dim2,
           element ->> '$.Dim3Type' AS dim3_type, element ->> '$.Dim3' AS dim3,
           {cast_double("NumericValue")} AS value, {cast_double("Low")} AS value_low,
           {cast_double("High")} AS value_high, {passthrough_columns}
    FROM elements WHERE folder = 'who'
),
staged_dhs AS (
    SELECT indicator, element ->> '$.DHS_CountryCode' AS country_dhs, element ->> '$.CountryName' AS country_name,
           {cast_year("SurveyYear")} AS year, element ->> '$.SurveyId' AS survey_id,
           element ->> '$.CharacteristicLabel' AS characteristic, element ->> '$.ByVariableLabel' AS recall_period,
           {cast_double("Value")} AS value, {passthrough_columns}
    FROM elements WHERE folder = 'dhs'
)"""


STAGED_CTE = staged()

FLAT_CTE = f"""{ELEMENTS_CTE},
flat AS (
    SELECT file_path, row_pos, run_date, is_latest, 'WHO' AS source, indicator,
           element ->> '$.SpatialDim' AS country, {cast_year("TimeDim")} AS year,
           element ->> '$.Dim1' AS breakdown, {cast_double("NumericValue")} AS value,
           {cast_double("Low")} AS low, {cast_double("High")} AS high
    FROM elements WHERE source = 'who'
    UNION ALL
    SELECT file_path, row_pos, run_date, is_latest, 'DHS', indicator, element ->> '$.CountryName',
           {cast_year("SurveyYear")}, element ->> '$.CharacteristicLabel', {cast_double("Value")}, NULL, NULL
    FROM elements WHERE source IS DISTINCT FROM 'who'
)"""

EXTRACT_ORDER = "source, flat.indicator, coalesce(flat.country, 'None'), coalesce(year, 0), file_path, row_pos"

# Follows each fetch's pagination recursively, so the statement must start with WITH RECURSIVE.
FETCHES_CTE = rf"""
answers AS (
    SELECT run_started_at, source, indicator_code, page, received_at, try_cast(body AS JSON) AS document
    FROM api_responses
    WHERE attempt <= 3 AND status < 400 AND json_valid(body) AND regexp_matches(body, '^\s*\{{')
    QUALIFY row_number() OVER (
        PARTITION BY run_started_at, source, indicator_code, page ORDER BY attempt, response_id) = 1
),
answered_pages AS (
    SELECT *, if(source = 'who', json_extract(document, '$.value[*]'), json_extract(document, '$.Data[*]')) AS items,
           source = 'dhs' AND len(items) > 0 AND {json_number("document", "TotalPages")} > page AS leads_on
    FROM answers
),
needed AS (
    SELECT DISTINCT run_started_at, source, indicator_code, 1 AS page
    FROM api_responses WHERE source IN ('who', 'dhs')
    UNION ALL
    SELECT run_started_at, source, indicator_code, page + 1
    FROM needed JOIN answered_pages USING (run_started_at, source, indicator_code, page) WHERE leads_on
),
walked AS (
    SELECT *, bool_and(document IS NOT NULL) OVER (PARTITION BY run_started_at, source, indicator_code) AS succeeded
    FROM needed LEFT JOIN answered_pages USING (run_started_at, source, indicator_code, page)
),
fetches AS (
    SELECT run_started_at, source, indicator_code, succeeded, count(document)::INT AS pages, max(page) AS end_page,
           coalesce(sum(len(items)), 0)::BIGINT AS n_rows, arg_max(received_at, page) AS ingested_at,
           max(received_at) AS last_received_at, arg_min(document, page) AS first_page
    FROM walked GROUP BY ALL
),
fetched AS (
    SELECT run_started_at, source, indicator_code, page, unnest(range(1, len(items) + 1))::INT AS row_pos,
           unnest(items) AS element
    FROM walked WHERE succeeded
)"""

LANDED_CTE = f"""{FETCHES_CTE},
manifest AS (
    SELECT strftime(make_timestamp(epoch_us(run_started_at)), '%Y-%m-%d') AS run_date, indicator_name, fetches.*
    FROM fetches JOIN indicators USING (source, indicator_code)
    QUALIFY row_number() OVER (PARTITION BY run_date, indicator_name ORDER BY succeeded DESC, run_started_at DESC) = 1
),
landed AS (
    SELECT run_date, source, indicator_code, indicator_name, n_rows AS row_count, page, row_pos, element,
           strftime(make_timestamp(epoch_us(ingested_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ingested_at
    FROM manifest JOIN fetched USING (run_started_at, source, indicator_code)
)"""

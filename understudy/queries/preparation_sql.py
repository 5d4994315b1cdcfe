"""DuckDB reference SQL for the preparation queries."""

from understudy.queries.inputs_sql import FEED_CELLS, SSN

FEED_VALIDATION = f"""
WITH {FEED_CELLS}
SELECT field_name, field_name = 'event_year' AS required,
    count(*) FILTER (text = '') AS n_empty,
    count(*) FILTER (text <> '' AND CASE
        WHEN field_name IN ('data_id', 'time_precision', 'geo_precision', 'fatalities') THEN whole IS NULL
        WHEN field_name IN ('event_date', 'updated_at') THEN moment IS NULL END) AS n_unreadable,
    count(*) - n_empty - n_unreadable AS n_valid,
    count(*) FILTER (cell <> text) AS n_padded,
    n_unreadable = 0 AND NOT (required AND n_empty > 0) AS passes
FROM feed_cells GROUP BY field_name"""

REJECTED_LINES = f"""
WITH {FEED_CELLS}
SELECT * EXCLUDE line, 'event_year' AS empty_fields FROM feed
WHERE line IN (SELECT line FROM trimmed WHERE field_name = 'event_year' AND text = '')"""

NORMALISED_IDENTITY_NUMBERS = rf"""
SELECT id,
    {SSN.format("ssn")} AS ssn_number,
    regexp_replace(printf('%09d', ssn_number), '(...)(..)(....)', '\1-\2-\3') AS ssn_text,
    {SSN.format("spouse_ssn")} AS spouse_number,
    regexp_replace(printf('%09d', spouse_number), '(...)(..)(....)', '\1-\2-\3') AS spouse_text
FROM census_extract"""

EXPORTED_CASES = """
SELECT nullif(firstname, '') AS firstname, nullif(lastname, '') AS lastname, nullif(address, '') AS address,
    nullif(gender, '') AS gender, nullif(race, '') AS race, age, prior_cases, severity,
    nullif(disposition, '') AS disposition, nullif(description, '') AS description
FROM case_records"""

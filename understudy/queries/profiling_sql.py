"""DuckDB reference SQL for the profiling queries."""

from understudy.queries.inputs_sql import (
    CENSUS_CELLS,
    PARSE_DATE,
    INCIDENT_CELLS,
    IS_NUMBER,
    LEDGER_CTES,
    SSN,
)

COLUMN_STATISTICS = f"""
WITH {INCIDENT_CELLS},
modes AS (
    SELECT column_name, CASE WHEN number IS NULL THEN text END AS mode_text, number::DOUBLE AS mode_number
    FROM incident_cells WHERE text IS NOT NULL GROUP BY column_name, text, number
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, number, text) = 1
)
SELECT column_name, fields.data_type AS field_type, count(text) AS n_values, mode_text, mode_number,
    avg(number) AS mean, median(number) AS median, max(number)::DOUBLE AS max_value,
    min(number)::DOUBLE AS min_value, sum(number)::DOUBLE AS total, stddev_samp(number) AS std,
    var_samp(number) AS variance, quantile_cont(number, 0.1) AS p10, quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50, quantile_cont(number, 0.75) AS p75
FROM fields LEFT JOIN incident_cells USING (column_name) LEFT JOIN modes USING (column_name)
GROUP BY ALL"""

_TYPE_INFERENCE_CTES = f"""
{CENSUS_CELLS},
parsed AS (
    SELECT *, CASE WHEN {IS_NUMBER.format("text")} AND isfinite(try_cast(text AS DOUBLE))
        THEN try_cast(text AS DOUBLE) END AS number
    FROM census_cells
),
types AS (
    SELECT column_name, CASE count(text)
        WHEN 0 THEN 'String'
        WHEN count(*) FILTER (number = floor(number)) THEN 'Integer'
        WHEN count(number) THEN 'Float'
        WHEN count({PARSE_DATE.format("text")}) THEN 'DateTime'
        WHEN count({SSN.format("text")}) THEN 'SocialSecurityNumber'
        ELSE 'String' END AS data_type, count(text) AS n_values
    FROM parsed GROUP BY column_name
)"""

COLUMN_TYPES = f"WITH {_TYPE_INFERENCE_CTES} FROM types"

COLUMN_ROLES = f"""
WITH {_TYPE_INFERENCE_CTES}
SELECT column_name, data_type,
    CASE WHEN data_type IN ('Integer', 'Float') THEN count(DISTINCT number) ELSE count(DISTINCT text) END AS n_distinct,
    (count(*) - count(text)) / count(*) AS missing_rate,
    n_distinct <= 20 AS is_categorical,
    n_distinct = count(text) AND count(*) - count(text) <= 1 AS is_candidate_key,
    data_type = 'String' AND NOT is_categorical AS is_free_text,
    NOT is_candidate_key AND NOT is_free_text AND n_distinct > 0 AS in_network
FROM parsed JOIN types USING (column_name) GROUP BY column_name, data_type"""

GENDER_BY_OUTCOME = """
SELECT coalesce(gender, '') AS gender, coalesce(disposition, '') AS disposition, count(*) AS n
FROM case_records GROUP BY 1, 2"""

AUTOMATIC_HISTOGRAMS = f"""
WITH {LEDGER_CTES},
finite AS (
    FROM raw_numbers WHERE kind = 'real' AND x IS NOT NULL AND column_name NOT IN ('trans_id', 'account_id')
),
grids AS (
    SELECT column_name, count(*) AS total, min(x) AS low, max(x) - min(x) AS span,
        quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
        CASE WHEN iqr = 0 THEN 1 ELSE ceil(span / (2 * iqr * pow(total, -1 / 3))) END::BIGINT AS n_bins
    FROM finite GROUP BY column_name
),
binned AS (
    SELECT grids.*,
        CASE WHEN span = 0 THEN 0 ELSE least(n_bins - 1, floor(n_bins * (x - low) / span)) END::BIGINT AS bin
    FROM finite JOIN grids USING (column_name)
)
SELECT column_name, bin, n_bins, low + bin * span / n_bins AS left_edge, count(*) AS n,
    count(*) / max(total) AS probability
FROM binned GROUP BY ALL"""

PEARSON_CORRELATIONS = f"""
WITH {INCIDENT_CELLS},
cells AS (FROM incident_cells WHERE data_type <> 'String')
SELECT a.column_name AS column_a, b.column_name AS column_b, regr_count(a.number, b.number)::BIGINT AS n_pairs,
    nullif(corr(a.number, b.number), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (id) GROUP BY ALL"""

CRAMERS_V = f"""
WITH {INCIDENT_CELLS},
cells AS (SELECT id, column_name, coalesce(text, '') AS label FROM incident_cells WHERE is_categorical),
margins AS (SELECT column_name, label, count(*) AS n FROM cells GROUP BY ALL),
observed AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.label AS x, b.label AS y, count(*) AS seen
    FROM cells a JOIN cells b USING (id) GROUP BY ALL
),
expected AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.label AS x, b.label AS y,
        a.n * b.n / (SELECT count(*) FROM incidents) AS e
    FROM margins a JOIN margins b ON a.column_name < b.column_name
),
tests AS (
    SELECT column_a, column_b, sum(pow(coalesce(seen, 0) - e, 2) / e) AS chi_square, sum(seen) AS n,
        count(DISTINCT x) - 1 AS r, count(DISTINCT y) - 1 AS k,
        least(r - r * r / (n - 1), k - k * k / (n - 1)) AS smaller
    FROM expected LEFT JOIN observed USING (column_a, column_b, x, y) GROUP BY column_a, column_b
)
SELECT column_a, column_b, chi_square,
    CASE WHEN n > 1 AND smaller > 0 THEN sqrt(greatest(0, chi_square / n - r * k / (n - 1)) / smaller) END AS cramers_v
FROM tests"""

LABEL_CODES = """
SELECT id,
    dense_rank() OVER (ORDER BY coalesce(firstname, '')) - 1 AS firstname,
    dense_rank() OVER (ORDER BY coalesce(lastname, '')) - 1 AS lastname,
    dense_rank() OVER (ORDER BY coalesce(address, '')) - 1 AS address,
    dense_rank() OVER (ORDER BY coalesce(gender, '')) - 1 AS gender,
    dense_rank() OVER (ORDER BY coalesce(race, '')) - 1 AS race,
    dense_rank() OVER (ORDER BY age NULLS FIRST) - 1 AS age,
    dense_rank() OVER (ORDER BY prior_cases NULLS FIRST) - 1 AS prior_cases,
    dense_rank() OVER (ORDER BY severity NULLS FIRST) - 1 AS severity,
    dense_rank() OVER (ORDER BY coalesce(disposition, '')) - 1 AS disposition,
    dense_rank() OVER (ORDER BY coalesce(description, '')) - 1 AS description
FROM case_records"""

"""Shared DuckDB SQL fragments: expression templates and common table expressions."""

NUMERIC_COLUMNS = [
    "trans_id",
    "account_id",
    "trans_amount",
    "balance_after_trans",
    "trans_date",
]
CATEGORICAL_COLUMNS = ["trans_type", "trans_operation", "trans_k_symbol"]
LEDGER_COLUMNS = ", ".join(
    [*NUMERIC_COLUMNS[:4], *CATEGORICAL_COLUMNS, NUMERIC_COLUMNS[4]]
)

# In these templates, "{0}" is a placeholder for a SQL expression.
IS_NUMBER = (
    r"regexp_full_match({0}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
)
PARSE_DATE = """CASE
    WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
        THEN try_strptime({0}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S'])
    WHEN regexp_full_match({0}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN coalesce(try_strptime({0}, '%m/%d/%Y'), try_strptime({0}, '%d/%m/%Y'))
    WHEN regexp_full_match({0}, '[0-9]{{1,2}} [A-Za-z]+ [0-9]{{4}}') THEN try_strptime({0}, '%d %B %Y')
    END"""
SSN = """CASE WHEN regexp_full_match(replace(ltrim({0}, ' '), '-', ''), '0*[1-9][0-9]{{0,8}}')
    THEN replace(ltrim({0}, ' '), '-', '')::BIGINT END"""
SNAP_TO_ZERO = "CASE WHEN abs({0}) < 1e-12 THEN 0.0 ELSE {0} END"
ENTROPY = (
    "CASE WHEN count(*) > 1 THEN ln(sum(n)) - fsum(n * ln(n)) / sum(n) ELSE 0.0 END"
)

FEED_CELLS = rf"""
feed AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM incident_feed),
trimmed AS (
    SELECT *, regexp_replace(coalesce(cell, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text
    FROM feed UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (line, id))))
),
amounts AS (
    SELECT *, translate(text, '$,', '') AS bare,
        CASE WHEN {IS_NUMBER.format("bare")} THEN try_cast(bare AS DOUBLE) END AS amount
    FROM trimmed
),
feed_cells AS (
    SELECT *, try_cast(CASE WHEN isfinite(amount) THEN round_even(amount, 0) END AS BIGINT) AS whole,
        coalesce({PARSE_DATE.format("text")},
            CASE WHEN regexp_full_match(text, '[0-9]{{9,10}}') THEN epoch_ms(text::BIGINT * 1000) END) AS moment
    FROM amounts
)"""

CENSUS_CELLS = """
census_cells AS (
    SELECT id, column_name,
        CASE WHEN ltrim(cell, ' ') NOT IN ('', 'NULL', 'N/A', 'NA', 'NaN', 'nan', '<NULL>')
            THEN ltrim(cell, ' ') END AS text
    FROM census_extract UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
)"""

INCIDENT_CELLS = """
fields(column_name, data_type, is_categorical) AS (VALUES
    ('data_id', 'Integer', false), ('race', 'String', true), ('gender', 'String', true),
    ('event_date', 'DateTime', false), ('in_country', 'String', true), ('event_year', 'String', true),
    ('time_precision', 'Integer', false), ('geo_precision', 'Integer', true), ('fatalities', 'Integer', false),
    ('updated_at', 'DateTime', false), ('iso3', 'String', true)
),
incident_texts AS (
    SELECT id, COLUMNS(* EXCLUDE id)::VARCHAR FROM (
        SELECT * REPLACE (epoch(event_date)::BIGINT AS event_date, epoch(updated_at)::BIGINT AS updated_at)
        FROM incidents
    )
),
incident_cells AS MATERIALIZED (
    SELECT id, fields.*, nullif(cell, '') AS text,
        CASE WHEN data_type <> 'String' THEN try_cast(cell AS BIGINT) END AS number
    FROM incident_texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    JOIN fields USING (column_name)
)"""

ALIGNED_TRIALS = """
SELECT id, run_name,
    try_cast(trunc(out_id) AS BIGINT) AS trans_id, try_cast(trunc(out_account) AS BIGINT) AS account_id,
    CASE WHEN isfinite(out_amount) THEN out_amount END AS trans_amount,
    CASE WHEN isfinite(out_balance) THEN out_balance END AS balance_after_trans,
    out_type AS trans_type, out_operation AS trans_operation, out_symbol AS trans_k_symbol,
    try_cast(trunc(out_day) AS BIGINT) AS trans_date
FROM trial_transactions"""

_SELECT_REAL = "SELECT 'real' AS kind, * FROM real_transactions"
_SELECT_SYNTHETIC = "SELECT 'fake' AS kind, * FROM fake_transactions"
_SELECT_TRIALS = (
    f"SELECT 'trial:' || run_name AS kind, * EXCLUDE run_name FROM ({ALIGNED_TRIALS})"
)

_IMPUTED_CTES = f"""
raw_numbers AS (
    SELECT kind, id, column_name, CASE WHEN isfinite(x) THEN x END AS x
    FROM (SELECT kind, id, {", ".join(f"{name}::DOUBLE AS {name}" for name in NUMERIC_COLUMNS)} FROM stacked)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN ({", ".join(NUMERIC_COLUMNS)}))
),
means AS MATERIALIZED (
    SELECT kind, column_name, coalesce(CASE WHEN min(x) = max(x) THEN min(x) ELSE favg(x) END, 0) AS mean
    FROM raw_numbers GROUP BY ALL
),
numbers AS MATERIALIZED (
    SELECT kind, id, column_name, coalesce(x, mean) AS x, mean FROM raw_numbers JOIN means USING (kind, column_name)
),
labels AS MATERIALIZED (
    SELECT kind, id, column_name, coalesce(label, '[NAN]') AS label
    FROM stacked UNPIVOT INCLUDE NULLS (label FOR column_name IN ({", ".join(CATEGORICAL_COLUMNS)}))
)"""

LEDGER_CTES = (
    f"stacked AS ({_SELECT_REAL} UNION ALL {_SELECT_SYNTHETIC}), {_IMPUTED_CTES}"
)
TRIAL_CTES = f"stacked AS ({_SELECT_REAL} UNION ALL {_SELECT_TRIALS}), {_IMPUTED_CTES}"
LEDGER_AND_TRIAL_CTES = f"stacked AS ({_SELECT_REAL} UNION ALL {_SELECT_SYNTHETIC} UNION ALL {_SELECT_TRIALS}), {_IMPUTED_CTES}"

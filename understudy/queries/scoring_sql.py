"""DuckDB reference SQL for the encoding and distance queries. Distances use a brute-force all-pairs search."""

from understudy.queries.inputs_sql import LEDGER_COLUMNS, LEDGER_CTES, NUMERIC_COLUMNS

_NUMERIC_COLUMNS_SQL = ", ".join(NUMERIC_COLUMNS)

_ONE_HOT_CTES = """
layout AS (
    FROM (SELECT DISTINCT column_name, label FROM labels WHERE kind = 'real')
    QUALIFY count(*) OVER (PARTITION BY column_name) > 2 OR rank() OVER (PARTITION BY column_name ORDER BY label) = 2
),
indicated AS (
    SELECT kind, id, coalesce(list((labels.label = layout.label)::INT ORDER BY column_name, layout.label)
        FILTER (layout.label IS NOT NULL), []) AS indicators
    FROM labels LEFT JOIN layout USING (column_name) GROUP BY kind, id
)"""

_SCALED_CTES = f"""
varied AS (SELECT column_name FROM numbers WHERE kind = 'real' GROUP BY ALL HAVING count(DISTINCT x) > 2),
scaled AS (
    FROM (
        SELECT kind, id, column_name, CASE WHEN column_name IN (FROM varied)
            THEN coalesce((x - mean) / nullif(stddev_samp(x) OVER (PARTITION BY kind, column_name), 0), 0)
            ELSE x END AS z
        FROM numbers
    ) PIVOT (max(z) FOR column_name IN ({_NUMERIC_COLUMNS_SQL}))
)"""

_NEAREST_NEIGHBOUR_CTES = f"""
{_ONE_HOT_CTES}, {_SCALED_CTES},
points AS MATERIALIZED (
    SELECT kind, id, [{_NUMERIC_COLUMNS_SQL}] || indicators::DOUBLE[] AS point FROM scaled JOIN indicated USING (kind, id)
),
nearest AS NOT MATERIALIZED (
    SELECT kind, id, if(exact < 1e-6, 0, exact) AS distance FROM (
        SELECT a.kind, a.id, min(list_distance(a.point, b.point)) AS exact
        FROM points a LEFT JOIN points b ON b.kind = if(a.kind = 'real', 'fake', 'real') GROUP BY a.kind, a.id
    )
)"""

ENCODED_ROWS = f"""
WITH {LEDGER_CTES}, {_ONE_HOT_CTES}
FROM (SELECT * EXCLUDE mean FROM numbers) PIVOT (max(x) FOR column_name IN ({_NUMERIC_COLUMNS_SQL}))
JOIN indicated USING (kind, id)"""

INDICATOR_POSITIONS = f"""
WITH {LEDGER_CTES}, {_ONE_HOT_CTES}
SELECT row_number() OVER (ORDER BY column_name, label) - 1 AS position, * FROM layout"""

STANDARDISED_ROWS = f"WITH {LEDGER_CTES}, {_SCALED_CTES} FROM scaled"

DISTANCES_TO_SYNTHETIC = f"WITH {LEDGER_CTES}, {_NEAREST_NEIGHBOUR_CTES} SELECT id, distance FROM nearest WHERE kind = 'real'"

DISCLOSURE_METRICS = f"""
WITH {LEDGER_CTES}, {_NEAREST_NEIGHBOUR_CTES},
equals AS (
    SELECT kind, id, count(*) OVER (PARTITION BY kind, {LEDGER_COLUMNS}) AS own,
        count(*) OVER (PARTITION BY {LEDGER_COLUMNS}) AS everywhere
    FROM stacked
)
SELECT kind, count(*) AS n_rows, count(*) FILTER (own > 1) AS duplicates, count(*) FILTER (everywhere > own) AS shared,
    min(distance) AS nearest_min, avg(distance) AS nearest_mean, stddev_pop(distance) AS nearest_std
FROM equals JOIN nearest USING (kind, id) GROUP BY kind"""

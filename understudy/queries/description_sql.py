"""DuckDB reference SQL for the noise-free description queries."""

from understudy.queries.inputs_sql import (
    CENSUS_CELLS,
    ENTROPY,
    INCIDENT_CELLS,
    SNAP_TO_ZERO,
)

_BINNED_CTES = f"""
{INCIDENT_CELLS},
ranges AS (
    SELECT column_name, min(number) AS low, max(number) - min(number) AS span
    FROM incident_cells WHERE NOT is_categorical AND number IS NOT NULL GROUP BY ALL
),
bins AS MATERIALIZED (
    SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY number, text) - 1)::INT AS bin,
        text AS label, NULL::DOUBLE AS left_edge
    FROM incident_cells WHERE is_categorical AND text IS NOT NULL GROUP BY column_name, number, text
    UNION ALL
    SELECT column_name, bin::INT, NULL, low + bin * span / 20 FROM ranges JOIN range(20) t(bin) ON span > 0 OR bin = 0
),
sizes AS (SELECT column_name, count(bin) AS n_bins FROM fields LEFT JOIN bins USING (column_name) GROUP BY ALL),
binned AS MATERIALIZED (
    SELECT id, c.column_name, CASE
        WHEN text IS NULL THEN n_bins WHEN is_categorical THEN bins.bin WHEN span = 0 THEN 0
        ELSE least(19, 20 * (number - low) // span) END::INT AS bin
    FROM incident_cells c JOIN sizes USING (column_name) LEFT JOIN ranges USING (column_name)
    LEFT JOIN bins ON bins.column_name = c.column_name AND label = text
),
domains AS (SELECT column_name, bin FROM bins UNION SELECT column_name, bin FROM binned)"""

# Joint entropy of every set of up to {largest} columns. Each set is represented as a sorted list of column names.
_JOINT_ENTROPY_CTES = f"""
wide AS MATERIALIZED (SELECT list(bin ORDER BY column_name) AS cells FROM binned GROUP BY id),
places AS (SELECT column_name, row_number() OVER (ORDER BY column_name) AS place FROM fields),
sets(members, at_) AS (
    SELECT [column_name], [place] FROM places
    UNION ALL
    SELECT members || [column_name], at_ || [place] FROM sets JOIN places ON place > at_[-1] AND len(at_) < {{largest}}
),
entropies AS MATERIALIZED (
    SELECT members, {ENTROPY} AS h FROM (
        SELECT members, count(*) AS n FROM wide, sets
        GROUP BY members, cells[at_[1]], cells[at_[2]], cells[at_[3]], cells[at_[4]]
    ) GROUP BY members
),
scores AS MATERIALIZED (
    SELECT c.members[1] AS child, p.members AS parents, {SNAP_TO_ZERO.format("c.h + p.h - j.h")} AS mutual_information
    FROM entropies c JOIN entropies p ON len(c.members) = 1 AND NOT list_contains(p.members, c.members[1])
    JOIN entropies j ON j.members = list_sort(c.members || p.members)
)"""

# Greedy network search. The "chosen" table supplies the degree (maximum number of parents).
_NETWORK_SEARCH_CTE = """
search(step, placed, child, parents, mutual_information) AS (
    SELECT 0, ['data_id'], NULL::VARCHAR, NULL::VARCHAR, NULL::DOUBLE
    UNION ALL (
        FROM (
            SELECT step + 1, placed || [s.child], s.child, array_to_string(s.parents, ',') AS parents,
                s.mutual_information
            FROM search, chosen, scores s
            WHERE NOT list_contains(placed, s.child) AND list_has_all(placed, s.parents)
                AND len(s.parents) = least(degree, len(placed))
            QUALIFY s.mutual_information >= max(s.mutual_information) OVER () - 1e-12
        ) ORDER BY child, parents LIMIT 1
    )
)"""

_ONE_PARENT_NETWORK_CTES = f"{_BINNED_CTES}, {_JOINT_ENTROPY_CTES.format(largest=2)}, chosen AS (SELECT 1 AS degree), {_NETWORK_SEARCH_CTE}"

DOMAINS = f"""
WITH {INCIDENT_CELLS},
distinct_cells AS (SELECT * EXCLUDE id, count(*) AS n FROM incident_cells GROUP BY ALL)
SELECT column_name, data_type, is_categorical,
    min(coalesce(number, length(text))) AS min_value, max(coalesce(number, length(text))) AS max_value,
    coalesce(sum(n) FILTER (text IS NULL) / sum(n), 0) AS missing_rate,
    CASE WHEN is_categorical THEN coalesce(list(text ORDER BY number, text) FILTER (text IS NOT NULL), []) END
        AS categories
FROM fields LEFT JOIN distinct_cells USING (column_name, data_type, is_categorical) GROUP BY 1, 2, 3"""

DISTRIBUTIONS = f"""
WITH {_BINNED_CTES}
SELECT bins.*, count(id) AS n, n / sum(n) OVER (PARTITION BY column_name) AS probability
FROM bins LEFT JOIN binned USING (column_name, bin) GROUP BY column_name, bin, label, left_edge"""

DECLARED_DISTRIBUTIONS = f"""
WITH {INCIDENT_CELLS},
labels AS (
    SELECT column_name, text, number, 1 AS n FROM incident_cells
    WHERE column_name IN ('gender', 'geo_precision') AND text IS NOT NULL
    UNION ALL SELECT 'gender', unnest(['F', 'M', 'U', 'X']), NULL, 0
    UNION ALL SELECT 'geo_precision', range::VARCHAR, range, 0 FROM range(1, 6)
),
counts AS (
    SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY number, text) - 1)::INT AS bin,
        text AS label, NULL::DOUBLE AS left_edge, sum(n)::BIGINT AS n
    FROM labels GROUP BY column_name, number, text
    UNION ALL
    SELECT 'fatalities', bin::INT, NULL, 5 * bin, count(id)
    FROM range(20) t(bin) LEFT JOIN incidents ON fatalities BETWEEN 0 AND 100 AND bin = least(19, fatalities // 5)
    GROUP BY bin
)
SELECT *, coalesce(n / nullif(sum(n) OVER w, 0), 1 / count(*) OVER w) AS probability
FROM counts WINDOW w AS (PARTITION BY column_name)"""

TEXT_LENGTHS = """
WITH lengths AS (
    SELECT column_name, length(text) AS x
    FROM case_records UNPIVOT (text FOR column_name IN (firstname, lastname, address, description)) WHERE text <> ''
),
ranges AS (SELECT column_name, min(x) AS low, max(x) AS high, count(*) AS total FROM lengths GROUP BY ALL),
counts AS (
    SELECT column_name, CASE WHEN low = high THEN 0 ELSE least(19, 20 * (x - low) // (high - low)) END AS bin,
        count(*) AS found
    FROM lengths JOIN ranges USING (column_name) GROUP BY ALL
)
SELECT column_name, bin::INT AS bin, low AS min_length, high AS max_length, low + bin * (high - low) / 20 AS left_edge,
    coalesce(found, 0) AS n, n / total AS probability
FROM ranges JOIN range(20) t(bin) ON low < high OR bin = 0 LEFT JOIN counts USING (column_name, bin)"""

BIN_INDICES = f"""
WITH {_BINNED_CTES}
FROM binned PIVOT (max(bin) FOR column_name IN (
    data_id, race, gender, event_date, in_country, event_year, time_precision, geo_precision, fatalities,
    updated_at, iso3
))"""

JOINT_COUNTS = f"""
WITH {_BINNED_CTES},
counts AS (
    SELECT iso3, event_date, fatalities, count(*) AS n
    FROM binned PIVOT (max(bin) FOR column_name IN (iso3, event_date, fatalities)) GROUP BY ALL
)
SELECT a.bin AS iso3_bin, b.bin AS event_date_bin, c.bin AS fatalities_bin, coalesce(n, 0) AS n
FROM domains a JOIN domains b ON b.column_name = 'event_date' JOIN domains c ON c.column_name = 'fatalities'
LEFT JOIN counts ON iso3 = a.bin AND event_date = b.bin AND fatalities = c.bin
WHERE a.column_name = 'iso3'"""

PARENT_SCORES = f"""
WITH RECURSIVE {_BINNED_CTES}, {_JOINT_ENTROPY_CTES.format(largest=3)}
SELECT child, array_to_string(parents, ',') AS parents, len(parents)::INT AS n_parents, mutual_information
FROM scores"""

ONE_PARENT_NETWORK = f"""
WITH RECURSIVE {_ONE_PARENT_NETWORK_CTES}
SELECT step, child, parents AS parent, mutual_information FROM search WHERE step > 0"""

AUTOMATIC_DEGREE_NETWORK = f"""
WITH RECURSIVE {_BINNED_CTES}, {_JOINT_ENTROPY_CTES.format(largest=4)},
chosen AS (
    SELECT coalesce(nullif(min(k), 0), 3)::INT AS degree FROM range(4) t(k)
    WHERE 0.1 * (SELECT count(*) FROM incidents) / ((11 - k) * pow(2, k + 3)) <= 4
),
{_NETWORK_SEARCH_CTE}
SELECT step, degree, child, parents, mutual_information FROM search, chosen WHERE step > 0"""

CONDITIONAL_PROBABILITIES = f"""
WITH RECURSIVE {_ONE_PARENT_NETWORK_CTES},
edges AS (SELECT coalesce(child, 'data_id') AS child, coalesce(parents, '') AS parent FROM search),
counts AS (
    SELECT child, coalesce(p.bin, -1) AS parent_bin, c.bin AS child_bin, count(*) AS n
    FROM edges JOIN binned c ON c.column_name = child LEFT JOIN binned p ON p.column_name = parent AND p.id = c.id
    GROUP BY ALL
),
cells AS (
    SELECT child, parent, coalesce(p.bin, -1) AS parent_bin, c.bin AS child_bin
    FROM edges JOIN domains c ON c.column_name = child LEFT JOIN domains p ON p.column_name = parent
)
SELECT cells.*, coalesce(coalesce(n, 0) / sum(n) OVER w, 1 / count(*) OVER w) AS probability
FROM cells LEFT JOIN counts USING (child, parent_bin, child_bin) WINDOW w AS (PARTITION BY child, parent_bin)"""

EDGE_PROBABILITIES = f"""
WITH {CENSUS_CELLS},
singles AS (
    SELECT column_name, {ENTROPY} AS h, count(*) <= 2 AS is_binary, sum(n)::DOUBLE AS total
    FROM (SELECT column_name, count(*) AS n FROM census_cells GROUP BY column_name, text) GROUP BY column_name
),
pairs AS (
    SELECT child, parent, {ENTROPY} AS h FROM (
        SELECT c.column_name AS child, p.column_name AS parent, count(*) AS n
        FROM census_cells c JOIN census_cells p USING (id)
        WHERE c.column_name IN ('marital_status', 'occupation', 'income_band', 'interview_day')
            AND p.column_name IN ('sex', 'education')
        GROUP BY c.column_name, p.column_name, c.text, p.text
    ) GROUP BY child, parent
),
candidates AS (
    SELECT child, parent, {SNAP_TO_ZERO.format("c.h + p.h - pairs.h")} AS mutual_information, c.total AS n,
        CASE WHEN c.is_binary OR p.is_binary THEN ln(n) / n + (n - 1) / n * ln(n / (n - 1))
            ELSE 2 / n * ln((n + 1) / 2) + (n - 1) / n * ln((n + 1) / (n - 1)) END AS sensitivity,
        mutual_information * 0.05 / (2 * 5 * sensitivity) AS exponent
    FROM pairs JOIN singles c ON c.column_name = child JOIN singles p ON p.column_name = parent
),
weighted AS (SELECT * EXCLUDE n, exp(exponent - max(exponent) OVER ()) AS weight FROM candidates)
SELECT * EXCLUDE weight, {SNAP_TO_ZERO.format("weight / sum(weight) OVER ()")} AS probability FROM weighted"""

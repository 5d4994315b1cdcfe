"""DuckDB reference SQL for the streaming queries' output after all input is processed."""

from understudy.queries.comparison_sql import WITH_REAL_MATCHES
from understudy.queries.inputs_sql import INCIDENT_CELLS, LEDGER_CTES
from understudy.queries.text_sql import PARSED_SAMPLE_CTES

RELEASED_ROWS = f"""
WITH {LEDGER_CTES}
SELECT * EXCLUDE (kind, real_matches) FROM ({WITH_REAL_MATCHES}) WHERE kind = 'fake' AND real_matches = 0"""

MODEL_YIELDS = f"""
WITH {PARSED_SAMPLE_CTES}
SELECT run_name, count(DISTINCT sample_id) AS n_samples, count(*) FILTER (len(lines) = 3) AS n_kept,
    count(*) FILTER (len(lines) <> 3) AS n_dropped, max(sampled_at) AS last_sampled_at
FROM samples LEFT JOIN pieces USING (sample_id, run_name) GROUP BY run_name"""

COLUMN_MOMENTS = f"""
WITH {INCIDENT_CELLS}
SELECT column_name, count(number) AS n_values, count(*) - count(number) AS n_missing,
    min(number)::DOUBLE AS min_value, max(number)::DOUBLE AS max_value, sum(number)::DOUBLE AS total,
    avg(number) AS mean, stddev_samp(number) AS std, var_samp(number) AS variance
FROM incident_cells WHERE data_type <> 'String' GROUP BY column_name"""

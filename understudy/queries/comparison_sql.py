"""DuckDB reference SQL for the comparison queries."""

from understudy.queries.inputs_sql import (
    ENTROPY,
    CATEGORICAL_COLUMNS,
    LEDGER_COLUMNS,
    LEDGER_CTES,
    LEDGER_AND_TRIAL_CTES,
    NUMERIC_COLUMNS,
    SNAP_TO_ZERO,
    TRIAL_CTES,
)

# Joint and marginal entropies for each column pair. {cells} is a table of (kind, id, column_name, label).
_PAIR_ENTROPIES = f"""
joint AS MATERIALIZED (
    SELECT kind, column_a, column_b, {ENTROPY} AS h FROM (
        SELECT kind, a.column_name AS column_a, b.column_name AS column_b, count(*) AS n
        FROM {{cells}} a JOIN {{cells}} b USING (kind, id) GROUP BY 1, 2, 3, a.label, b.label
    ) GROUP BY 1, 2, 3
),
entropies AS (
    SELECT j.*, a.h AS h_a, b.h AS h_b FROM joint j
    JOIN joint a ON (a.kind, a.column_a, a.column_b) = (j.kind, j.column_a, j.column_a)
    JOIN joint b ON (b.kind, b.column_a, b.column_b) = (j.kind, j.column_b, j.column_b)
)"""
_THEILS_U = "CASE WHEN h_a = 0 THEN 1.0 ELSE (h_a + h_b - h) / h_a END"

_MATRIX = f"""
{_PAIR_ENTROPIES.format(cells="labels")},
ratios AS (
    SELECT kind, label_column, number_column,
        coalesce(sqrt(sum(n * shift * shift) / nullif(sum(squares), 0)), 0) AS value
    FROM (
        SELECT kind, l.column_name AS label_column, y.column_name AS number_column, count(*) AS n,
            favg(x - mean) AS shift, sum(pow(x - mean, 2)) AS squares
        FROM labels l JOIN numbers y USING (kind, id) GROUP BY 1, 2, 3, label
    ) GROUP BY ALL
),
one_way(kind, a, b, value, measure) AS MATERIALIZED (
    SELECT kind, a.column_name, b.column_name,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) ELSE 0 END, 'pearson'
    FROM numbers a JOIN numbers b USING (kind, id) WHERE a.column_name < b.column_name GROUP BY 1, 2, 3
    UNION ALL SELECT *, 'correlation_ratio' FROM ratios
),
measured(kind, column_a, column_b, value, measure) AS MATERIALIZED (
    FROM one_way
    UNION ALL SELECT kind, b, a, value, measure FROM one_way
    UNION ALL SELECT kind, column_name, column_name, 1, 'self' FROM means
    UNION ALL SELECT kind, column_a, column_b, {_THEILS_U}, if(column_a = column_b, 'self', 'theils_u') FROM entropies
),
matrix AS MATERIALIZED (
    SELECT f.kind, column_a, column_b, measure, {SNAP_TO_ZERO.format("r.value")} AS real_value,
        {SNAP_TO_ZERO.format("f.value")} AS fake_value, {SNAP_TO_ZERO.format("abs(real_value - fake_value)")} AS difference
    FROM measured r JOIN measured f USING (column_a, column_b, measure) WHERE r.kind = 'real' AND f.kind <> 'real'
),
off_diagonal AS (FROM matrix WHERE measure <> 'self')"""

# Spearman correlation as (kind, spearman) rows. {pairs} is a table of (kind, real_value, fake_value).
_SPEARMAN = """
SELECT kind, CASE WHEN count(real_value + fake_value) = count(*) THEN nullif(corr(r, f), 'NaN'::DOUBLE) END AS spearman
FROM (
    SELECT *,
        rank() OVER (PARTITION BY kind ORDER BY real_value) + count(*) OVER (PARTITION BY kind, real_value) / 2 AS r,
        rank() OVER (PARTITION BY kind ORDER BY fake_value) + count(*) OVER (PARTITION BY kind, fake_value) / 2 AS f
    FROM {pairs}
) GROUP BY kind"""

_STATISTICS = f"""
figures AS MATERIALIZED (
    FROM (
        SELECT kind, column_name, mean, median(x) AS median, stddev_samp(x) AS std, var_samp(x) AS variance
        FROM numbers GROUP BY ALL
    ) UNPIVOT INCLUDE NULLS (value FOR statistic IN (mean, median, std, variance))
),
paired_figures AS (
    SELECT f.kind, column_name, statistic, r.value AS real_value, f.value AS fake_value
    FROM figures r JOIN figures f USING (column_name, statistic) WHERE r.kind = 'real' AND f.kind <> 'real'
),
figure_scores AS ({_SPEARMAN.format(pairs="paired_figures")})"""

# Pair real and synthetic values of column {value} in {cells}: one (kind, column_name, r, f) row per sorted position.
_SORTED_PAIRS = """
WITH sorted AS MATERIALIZED (
    SELECT kind, column_name, {value} AS value, row_number() OVER (w ORDER BY {value}) - 1 AS place,
        count(*) OVER w AS size
    FROM {cells} WINDOW w AS (PARTITION BY kind, column_name)
),
lengths AS (SELECT DISTINCT kind, column_name, size FROM sorted),
places AS MATERIALIZED (
    SELECT kind, column_name, i * real_size // longer AS real_place, i * fake_size // longer AS fake_place FROM (
        SELECT f.kind, column_name, r.size AS real_size, f.size AS fake_size, greatest(r.size, f.size) AS longer,
            unnest(range(longer)) AS i
        FROM lengths r JOIN lengths f USING (column_name) WHERE r.kind = 'real' AND f.kind <> 'real'
    )
),
halves AS MATERIALIZED (
    SELECT p.*, value AS r
    FROM places p JOIN sorted s ON s.kind = 'real' AND s.column_name = p.column_name AND place = real_place
)
SELECT h.kind, h.column_name, r, value AS f
FROM halves h JOIN sorted s ON s.kind = h.kind AND s.column_name = h.column_name AND place = fake_place"""

_SORTED_LABELS = f"""
sorted_labels AS (
    SELECT kind, column_name, {_THEILS_U} AS correlation FROM (
        SELECT kind, column_name, entropy(r) AS h_a, entropy(f) AS h_b, entropy([r, f]) AS h
        FROM ({_SORTED_PAIRS.format(cells="labels", value="label")}) GROUP BY ALL
    )
)"""

_COLUMNS = f"""
{_SORTED_LABELS},
column_scores AS (
    SELECT *, avg(correlation) OVER (PARTITION BY kind) AS mean_correlation FROM (
        SELECT kind, column_name, 'theils_u' AS measure, correlation FROM sorted_labels
        UNION ALL
        SELECT kind, column_name, 'pearson', CASE WHEN min(r) < max(r) AND min(f) < max(f) THEN corr(r, f) ELSE 0 END
        FROM ({_SORTED_PAIRS.format(cells="numbers", value="x")}) GROUP BY kind, column_name
    )
)"""

WITH_REAL_MATCHES = f"""
SELECT *, count(*) FILTER (kind = 'real') OVER (PARTITION BY {LEDGER_COLUMNS}) AS real_matches FROM stacked"""

FILLED_ROWS = f"""
WITH {LEDGER_CTES}
SELECT kind, id, {LEDGER_COLUMNS}
FROM (SELECT * EXCLUDE mean FROM numbers) PIVOT (max(x) FOR column_name IN ({", ".join(NUMERIC_COLUMNS)}))
JOIN (FROM labels PIVOT (max(label) FOR column_name IN ({", ".join(CATEGORICAL_COLUMNS)}))) USING (kind, id)"""

CATEGORY_SHARES = f"""
WITH {LEDGER_CTES}
SELECT column_name, label, count(*) FILTER (kind = 'real') AS real_n, count(*) FILTER (kind = 'fake') AS fake_n,
    real_n / (SELECT nullif(count(*), 0) FROM real_transactions) AS real_share,
    fake_n / (SELECT nullif(count(*), 0) FROM fake_transactions) AS fake_share
FROM labels GROUP BY column_name, label"""

DENSITY_HISTOGRAMS = f"""
WITH {LEDGER_CTES},
finite AS (FROM raw_numbers WHERE x IS NOT NULL),
own AS (SELECT kind, column_name, count(*) AS total, min(x) AS a, max(x) AS b FROM finite GROUP BY ALL),
grids AS (
    SELECT *, if(a = b, a - 0.5, a) AS lo, if(a = b, b + 0.5, b) AS hi FROM (
        SELECT 'own' AS scope, * FROM own
        UNION ALL
        SELECT 'shared', kind, column_name, total, min(a) OVER w, max(b) OVER w FROM own
        WINDOW w AS (PARTITION BY column_name)
    )
),
counts AS (
    SELECT scope, kind, column_name, least(14, floor(15 * (x - lo) / (hi - lo)))::INT AS bin, count(*) AS found
    FROM finite JOIN grids USING (kind, column_name) GROUP BY ALL
)
SELECT scope, kind, column_name, bin, lo + bin * ((hi - lo) / 15) AS left_edge, (hi - lo) / 15 AS width,
    coalesce(found, 0) AS n, n / (total * width) AS density
FROM (SELECT *, unnest(range(15))::INT AS bin FROM grids) LEFT JOIN counts USING (scope, kind, column_name, bin)"""

CUMULATIVE_SHARES = f"""
WITH {LEDGER_CTES},
counts AS (
    SELECT kind, column_name, x AS number_value, NULL::VARCHAR AS text_value, count(*) AS n FROM numbers GROUP BY ALL
    UNION ALL SELECT kind, column_name, NULL, label, count(*) FROM labels GROUP BY ALL
)
SELECT kind, column_name, row_number() OVER w AS step, number_value, text_value, n,
    sum(n) OVER w / sum(n) OVER (PARTITION BY kind, column_name) AS fraction
FROM counts WINDOW w AS (PARTITION BY kind, column_name ORDER BY number_value, text_value)"""

LOG_MOMENTS = f"""
WITH {LEDGER_AND_TRIAL_CTES}
SELECT kind AS source, column_name, mean, stddev_samp(x) AS std,
    ln(abs(mean) + 0.00001) AS log_mean, ln(std + 0.00001) AS log_std
FROM numbers GROUP BY kind, column_name, mean"""

PAIRED_STATISTICS = f"""
WITH {LEDGER_CTES}, {_STATISTICS} SELECT * EXCLUDE kind FROM paired_figures JOIN figure_scores USING (kind)"""

SORTED_COLUMN_SCORES = (
    f"WITH {LEDGER_CTES}, {_COLUMNS} SELECT * EXCLUDE kind FROM column_scores"
)

SORTED_LABEL_CRAMERS_V = f"""
WITH {LEDGER_CTES},
cells AS (
    SELECT column_name, r, f, count(*) AS seen, sum(seen) OVER (PARTITION BY column_name, r) AS row_total,
        sum(seen) OVER (PARTITION BY column_name, f) AS column_total
    FROM ({_SORTED_PAIRS.format(cells="labels", value="label")}) GROUP BY column_name, r, f
),
tests AS (
    SELECT column_name, sum(seen / row_total * seen / column_total) - 1 AS phi, sum(seen) - 1 AS m,
        count(DISTINCT r) - 1 AS a, count(DISTINCT f) - 1 AS b
    FROM cells GROUP BY column_name
)
SELECT column_name, 'cramers_v' AS measure,
    sqrt(greatest(0, phi - a * b / m) / nullif(least(a - a * a / m, b - b * b / m), 0)) AS correlation,
    avg(correlation) OVER () AS mean_correlation
FROM tests"""

DUPLICATE_ROWS = f"""
WITH {LEDGER_CTES}
SELECT *, count(*) OVER (PARTITION BY kind, {LEDGER_COLUMNS}) AS group_size FROM stacked QUALIFY group_size > 1"""

COPIED_ROWS = f"""
WITH {LEDGER_CTES} SELECT * EXCLUDE kind FROM ({WITH_REAL_MATCHES}) WHERE kind = 'fake' AND real_matches > 0"""

PAIRED_MUTUAL_INFORMATION = f"""
WITH {LEDGER_CTES},
cells AS (
    FROM (
        SELECT kind, id, COLUMNS(* EXCLUDE (kind, id))::VARCHAR FROM (
            SELECT * REPLACE (trans_amount + 0 AS trans_amount, balance_after_trans + 0 AS balance_after_trans)
            FROM stacked
        )
    ) UNPIVOT INCLUDE NULLS (label FOR column_name IN ({LEDGER_COLUMNS}))
),
{_PAIR_ENTROPIES.format(cells="cells")},
scores AS (SELECT *, if(h_a + h_b = 0, 1, (h_a + h_b - h) / ((h_a + h_b) / 2)) AS nmi FROM entropies)
SELECT column_a, column_b, {SNAP_TO_ZERO.format("r.nmi")} AS real_nmi, {SNAP_TO_ZERO.format("f.nmi")} AS fake_nmi,
    {SNAP_TO_ZERO.format("real_nmi - fake_nmi")} AS difference
FROM scores r JOIN scores f USING (column_a, column_b) WHERE r.kind = 'real' AND f.kind = 'fake'"""

ASSOCIATIONS = f"WITH {LEDGER_CTES}, {_MATRIX} SELECT * EXCLUDE kind FROM matrix"

RUN_ASSOCIATIONS = f"""
WITH {TRIAL_CTES}, {_MATRIX}
SELECT kind[7:] AS run_name, column_a, column_b, real_value, fake_value AS run_value, difference FROM matrix"""

ASSOCIATION_DISTANCES = f"""
WITH {LEDGER_CTES}, {_MATRIX}
SELECT sqrt(sum(difference ** 2)) AS euclidean, avg(difference) AS mae, sqrt(avg(difference ** 2)) AS rmse,
    1 - sum(real_value * fake_value) / sqrt(sum(real_value ** 2) * sum(fake_value ** 2)) AS cosine_distance
FROM matrix"""

ASSOCIATION_CORRELATIONS = f"""
WITH {LEDGER_CTES}, {_MATRIX},
signs AS (
    SELECT sign(a.real_value - b.real_value) AS r, sign(a.fake_value - b.fake_value) AS f
    FROM off_diagonal a, off_diagonal b
)
SELECT (SELECT nullif(corr(real_value, fake_value), 'NaN'::DOUBLE) FROM off_diagonal) AS pearson,
    (SELECT spearman FROM ({_SPEARMAN.format(pairs="off_diagonal")})) AS spearman,
    (SELECT sum(r * f) / nullif(sqrt(sum(r * r) * sum(f * f)), 0) FROM signs) AS kendall"""

NAME_TABLE_SCORES = f"""
WITH records AS (
    SELECT 'real' AS kind, id, firstname, lastname, description FROM case_records
    UNION ALL SELECT 'fake', id, firstname, lastname, description FROM donor_cases
),
labels AS (
    SELECT kind, id, column_name, coalesce(label, '[NAN]') AS label
    FROM records UNPIVOT INCLUDE NULLS (label FOR column_name IN (firstname, lastname, description))
),
{_PAIR_ENTROPIES.format(cells="labels")}, {_SORTED_LABELS},
scores AS (SELECT *, {_THEILS_U} AS u FROM entropies)
SELECT column_a, column_b, r.u AS real_u, f.u AS fake_u, correlation AS sorted_u
FROM scores r JOIN scores f USING (column_a, column_b)
LEFT JOIN sorted_labels ON column_name = column_a AND column_name = column_b
WHERE r.kind = 'real' AND f.kind = 'fake'"""

RUN_RANKING = f"""
WITH {TRIAL_CTES}, {_STATISTICS}, {_MATRIX}, {_COLUMNS},
counts AS (
    SELECT kind, count(*) AS n_rows, count(*) FILTER (real_matches > 0) AS copies
    FROM ({WITH_REAL_MATCHES}) GROUP BY kind
),
agreement AS (SELECT kind, nullif(corr(real_value, fake_value), 'NaN'::DOUBLE) AS r FROM off_diagonal GROUP BY kind)
SELECT kind[7:] AS run_name, n_rows, spearman AS statistics_score, r AS association_score,
    mean_correlation AS column_score, (spearman + r + mean_correlation) / 3 AS score, copies,
    (row_number() OVER (ORDER BY score DESC NULLS LAST, run_name))::INT AS place
FROM counts JOIN figure_scores USING (kind) JOIN agreement USING (kind)
JOIN (SELECT DISTINCT kind, mean_correlation FROM column_scores) USING (kind)"""

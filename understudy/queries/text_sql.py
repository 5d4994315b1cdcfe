"""DuckDB reference SQL for the text queries."""

TRANSCRIPTS = """
SELECT id, concat('<|startoftext|>', chr(10), firstname, chr(10), lastname, chr(10), description, chr(10),
    '<|endoftext|>', chr(10)) AS transcript
FROM case_records"""

PARSED_SAMPLE_CTES = r"""
samples AS (
    SELECT DISTINCT *, string_split(
        regexp_extract_all(sample_text, '(?s)<\|startoftext\|>\n(.*)\n<\|endoftext\|>', 1)[1],
        chr(10) || '<|endoftext|>' || chr(10) || '<|startoftext|>' || chr(10)) AS parts
    FROM text_samples
),
pieces AS (
    SELECT sample_id, run_name, generate_subscripts(parts, 1) - 1 AS record_no,
        string_split(unnest(parts), chr(10)) AS lines
    FROM samples
)"""

VALID_RECORDS = f"""
WITH {PARSED_SAMPLE_CTES}
SELECT sample_id, record_no::INT AS record_no, run_name,
    lines[1] AS firstname, lines[2] AS lastname, lines[3] AS description
FROM pieces WHERE len(lines) = 3"""

RECORDS_FOR_ANALYSIS = """
SELECT id, row_number() OVER (ORDER BY id) - 1 AS record_no, 'case_records_description' AS index_name,
    index_name || '_' || record_no || '.txt' AS file_name, index_name || '_' || id AS doc_key,
    coalesce(description, '') AS body
FROM case_records"""

ENTITY_TOTALS = """
WITH latest AS (
    FROM entity_documents QUALIFY row_number() OVER (PARTITION BY index_name, doc_key ORDER BY doc_version DESC) = 1
),
totals AS (
    SELECT index_name, entity.entity_type, count(DISTINCT doc_key) AS n_documents,
        coalesce(sum(entity.mentions), 0)::BIGINT AS total
    FROM (SELECT index_name, doc_key, unnest(entity_count) AS entity FROM latest)
    WHERE entity.entity_type IS NOT NULL GROUP BY ALL
)
SELECT *,
    coalesce(round_even(100 * total / nullif(sum(total) OVER (PARTITION BY index_name), 0), 0), 0)::BIGINT AS percent
FROM totals"""

ENTITY_SHARES = f"""
SELECT index_name, entity_type, upper(index_name) AS report_key, total, "percent" FROM ({ENTITY_TOTALS})"""

COPIED_RECORDS = """
SELECT d.id, d.firstname, d.lastname, d.description, count(*) AS real_matches, min(c.id) AS first_case_id
FROM donor_cases d JOIN case_records c
    ON d.firstname IS NOT DISTINCT FROM c.firstname AND d.lastname IS NOT DISTINCT FROM c.lastname
    AND d.description IS NOT DISTINCT FROM c.description
GROUP BY ALL"""

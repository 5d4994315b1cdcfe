"""DuckDB reference implementations of the corpus queries expressible in SQL, using all-pairs comparison."""

_VECTORS = """
    vectors AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x <> 0)) > 0
    )
"""

COSINE_GROUPS = f"""
    WITH RECURSIVE {_VECTORS},
    links AS (
        SELECT a.vec_id AS one, b.vec_id AS other FROM vectors a JOIN vectors b USING (label)
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
    ),
    reached AS (
        SELECT vec_id, vec_id AS other FROM embeddings
        UNION SELECT vec_id, links.other FROM reached JOIN links ON links.one = reached.other
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
           min(other) AS component_id, vec_id = min(other) AS kept
    FROM reached GROUP BY vec_id
"""

SHINGLE_GROUPS = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 2, 2)), lambda i: array_to_string(words[i:i + 3], ' ')
        )) AS shingle
        FROM worded WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    links AS (
        SELECT one, other
        FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
              FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 85 * (a.size + b.size - common)
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
    )
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id, count(*) AS component_size
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

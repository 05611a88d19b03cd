"""DuckDB reference queries that independently compute the exact expected results of the corpus queries."""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY squeezed) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(squeezed) AS text_sha256
FROM texts
WINDOW ranked AS (PARTITION BY squeezed ORDER BY length DESC, doc_id NULLS LAST)
"""

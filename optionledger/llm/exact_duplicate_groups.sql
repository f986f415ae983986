SELECT doc_id,
       first(doc_id) OVER (same ORDER BY length(text) DESC, doc_id) AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = keep_id AS kept,
       sha256(normalised) AS text_sha256
FROM (
    SELECT *, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
)
WINDOW same AS (PARTITION BY normalised)

WITH members AS (
    SELECT source, json_key, list_contains(known, json_key) AS expected,
           '/' || replace(replace(json_key, '~', '~0'), '/', '~1') AS pointer,
           json_type(doc, pointer) IN ('ARRAY', 'OBJECT') AS nested,
           nullif(regexp_extract(json_extract_string(doc, pointer), '[^\n]+'), '') AS line
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS json_key FROM {{raw_documents}})
)
SELECT source, json_key, expected, count(*) AS row_count, count(*) - count(line) AS empty_rows,
       CASE WHEN count(line) = 0 THEN 'none'
            WHEN bool_or(nested) THEN 'nested'
            WHEN count(line) = count(TRY_CAST(line AS BIGINT))
                               FILTER (line SIMILAR TO ' *[+-]?\d+ *')
                THEN 'bigint'
            WHEN count(line) = count(TRY_CAST(line AS DECIMAL(38, 9)))
                               FILTER (line SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN 'decimal'
            ELSE 'string' END AS value_type
FROM members
GROUP BY source, json_key, expected

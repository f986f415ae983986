WITH cells AS (
    SELECT field, value, value IS NULL AS is_null,
           nullif(regexp_extract(value, '[^\n]+'), '') AS line,
           regexp_replace(line, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS clean
    FROM base_data UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*)))
)
SELECT field,
       count(*) FILTER (is_null) AS null_rows,
       count(value) - count(line) AS empty_rows,
       count(*) FILTER (clean = '') AS blank_rows,
       count(*) FILTER (clean <> '' AND clean <> line) AS padded_rows,
       count(*) FILTER (regexp_matches(value, '[^\n]\n+[^\n]')) AS cut_rows,
       count(DISTINCT clean) AS distinct_values,
       max(length(value))::INTEGER AS max_length
FROM (VALUES ('vin'), ('option_quantities'), ('options_code'),
             ('option_desc'), ('model_text'), ('sales_price')) fields(field)
LEFT JOIN cells USING (field)
GROUP BY field

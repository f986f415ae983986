SELECT source, count(content) AS raw_rows,
       count(*) FILTER (kept) AS structured_rows,
       count(*) FILTER (reported) AS error_rows,
       count(*) FILTER (kept AND reported) AS in_both,
       count(*) FILTER (NOT kept AND NOT reported) AS in_neither,
       raw_rows - count(DISTINCT content) AS repeated_rows,
       error_rows / nullif(raw_rows, 0) AS error_share
FROM (VALUES ('base_data'), ('options_data'), ('vehicle_line_mapping')) sources(source)
LEFT JOIN (
    SELECT *, len(faults) > 0 AS reported, source = 'options_data' OR NOT reported AS kept
    FROM {{raw_faults}}
) USING (source)
GROUP BY source

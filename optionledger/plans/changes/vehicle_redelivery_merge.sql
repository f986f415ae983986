WITH newest AS (
    FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM {{feed_sales}} WHERE vin <> '')
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY vin)
)
SELECT *, NULL::TIMESTAMP AS extracted_at FROM {{sales}} ANTI JOIN newest USING (vin)
UNION ALL BY NAME
SELECT * EXCLUDE (row_id, content) FROM newest

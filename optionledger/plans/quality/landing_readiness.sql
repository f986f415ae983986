WITH found AS (
    SELECT delivery_id, source,
           count(*) FILTER (starts_with(file_name, source)) AS candidates,
           max(landed_at) FILTER (file_name = source || '.csv') AS landed_at
    FROM (SELECT *, unnest(['base_data', 'options_data', 'vehicle_line_mapping']) AS source
          FROM landing_files)
    GROUP BY ALL
)
SELECT delivery_id, source,
       CASE WHEN landed_at IS NOT NULL THEN 'ready' WHEN candidates > 0 THEN 'misnamed'
            ELSE 'missing' END AS status,
       candidates, landed_at,
       CASE WHEN count(landed_at) OVER delivery = 3
            THEN max(landed_at) OVER delivery END AS complete_at
FROM found
WINDOW delivery AS (PARTITION BY delivery_id)

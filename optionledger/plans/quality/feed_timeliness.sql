WITH delivered AS (
    SELECT *, landed_at - extracted_at AS delay,
           row_number() OVER (PARTITION BY source, row_id, extracted_at, content
                              ORDER BY landed_at) = 1 AS is_first
    FROM (SELECT 'base_data_feed' AS source, * FROM base_data_feed
          UNION ALL
          SELECT 'options_data_feed', * FROM options_data_feed)
)
SELECT source, extracted_at::DATE AS extracted_on,
       count(*) FILTER (is_first) AS records, count(*) FILTER (NOT is_first) AS redeliveries,
       count(*) FILTER (is_first AND delay < INTERVAL 0 HOUR) AS before_extract,
       count(*) FILTER (is_first AND delay <= INTERVAL 1 HOUR) AS within_1_hours,
       count(*) FILTER (is_first AND delay <= INTERVAL 48 HOUR) AS within_48_hours,
       count(*) FILTER (is_first AND delay <= INTERVAL 168 HOUR) AS within_168_hours,
       count(*) FILTER (is_first AND delay <= INTERVAL 336 HOUR) AS within_336_hours,
       max(landed_at) FILTER (is_first) AS complete_at
FROM delivered
GROUP BY ALL

WITH placed AS (
    SELECT route, time_bucket(INTERVAL 6 HOUR, landed_at) - to_hours(unnest([0, 6, 12, 18]))
           AS window_start
    FROM {{routed_feed}}
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS row_count,
       count(*) FILTER (route = 'missing_field') AS missing_rows,
       count(*) FILTER (route = 'unreadable_number') AS unreadable_rows,
       (missing_rows + unreadable_rows) / row_count AS error_rate,
       row_count >= 20 AND (missing_rows + unreadable_rows) * 10 > row_count AS alert
FROM placed
GROUP BY window_start

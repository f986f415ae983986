SELECT DISTINCT row_id, extracted_at, content
FROM base_data_feed
WHERE landed_at <= extracted_at + INTERVAL 336 HOUR

WITH sales AS (SELECT * EXCLUDE (landed_at, content) FROM {{feed_sales}}), costs AS {{costs}}
SELECT * EXCLUDE (rule) FROM {{cost_rule}}

SELECT landed_at::DATE AS landed_on, route, count(*) AS row_count, sum(sales_price) AS revenue
FROM {{feed_structured_with_quarantine}}
GROUP BY ALL

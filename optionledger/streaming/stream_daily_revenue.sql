SELECT extracted_at::DATE AS extracted_on, model_text,
       count(*) FILTER (NOT late) AS sale_count,
       coalesce(sum(sales_price) FILTER (NOT late), 0) AS revenue,
       count(*) FILTER (late) AS late_sales,
       coalesce(sum(sales_price) FILTER (late), 0) AS late_revenue
FROM (SELECT *, landed_at > extracted_at + INTERVAL 48 HOUR AS late FROM {{feed_sales}})
WHERE extracted_at IS NOT NULL
GROUP BY ALL

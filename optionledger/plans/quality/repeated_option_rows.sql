WITH sales AS (FROM {{sales}} WHERE vin <> '' AND options_code <> ''),
once AS (
    SELECT vin, options_code, count(*) AS distinct_sales, sum(sales_price) AS revenue
    FROM (SELECT DISTINCT * FROM sales)
    GROUP BY ALL
)
SELECT vin, options_code, count(*) AS sale_count, distinct_sales,
       min(sales_price) AS min_price, max(sales_price) AS max_price,
       sum(sales_price) - any_value(revenue) AS repeated_revenue
FROM sales JOIN once USING (vin, options_code)
GROUP BY ALL
HAVING count(*) > 1

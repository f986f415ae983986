WITH paid AS (
    FROM {{sales}} WHERE sales_price > 0 AND model_text IS NOT NULL AND options_code IS NOT NULL
),
medians AS (
    SELECT model_text, options_code, count(*) AS group_sales,
           list_sort(list(sales_price))[(count(*) + 1) // 2] AS median_price
    FROM paid
    GROUP BY ALL
)
SELECT vin, model_text, options_code, sales_price, median_price, group_sales,
       if(sales_price > median_price, 'high', 'low') AS direction
FROM paid JOIN medians USING (model_text, options_code)
WHERE group_sales >= 5 AND (sales_price > 3 * median_price OR 3 * sales_price < median_price)

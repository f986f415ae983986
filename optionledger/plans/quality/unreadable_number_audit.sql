WITH sales AS (FROM {{checked_sales_feed}} WHERE vin IS NOT NULL AND sales_price IS NOT NULL),
unread(source, field, bad_text, landed_at) AS (
    SELECT 'base_data_feed', 'Option_Quantities', option_quantities, landed_at
    FROM sales WHERE quantity IS NULL
    UNION ALL
    SELECT 'base_data_feed', 'Sales_Price', sales_price, landed_at FROM sales WHERE price IS NULL
    UNION ALL
    SELECT 'options_data_feed', 'Material_Cost', material_cost, landed_at
    FROM {{checked_cost_feed}} WHERE amount IS NULL
)
SELECT source, field, bad_text, count(*) AS row_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM unread
WHERE bad_text IS NOT NULL
GROUP BY ALL

WITH costs AS {{costs}},
sold AS (
    SELECT model_text, options_code, count(*) AS sale_count,
           count(DISTINCT nullif(vin, '')) AS vehicles, sum(sales_price) AS revenue
    FROM {{sales}}
    WHERE sales_price > 0
    GROUP BY ALL
)
SELECT model_text, options_code,
       CASE WHEN options_code IS NULL THEN 'no_code'
            WHEN EXISTS (FROM costs WHERE model = model_text AND option_code = options_code)
                THEN 'cost_empty'
            WHEN EXISTS (FROM costs WHERE option_code = options_code) THEN 'other_models'
            ELSE 'unknown_code' END AS gap,
       sale_count, vehicles, revenue
FROM sold
ANTI JOIN (FROM costs WHERE material_cost IS NOT NULL)
    ON model = model_text AND option_code = options_code

WITH conflicts AS (
    SELECT model, option_code, count(*) AS cost_rows,
           count(DISTINCT material_cost) AS distinct_costs,
           min(material_cost) AS min_cost, max(material_cost) AS max_cost
    FROM {{costs}}
    WHERE model IS NOT NULL AND option_code IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT conflicts.*, count(vin) AS sale_count, count(vin) * max(cost_rows - 1) AS extra_rows,
       coalesce(sum(sales_price * (cost_rows - 1)), 0) AS extra_revenue
FROM conflicts LEFT JOIN {{sales}} ON model = model_text AND option_code = options_code
GROUP BY ALL

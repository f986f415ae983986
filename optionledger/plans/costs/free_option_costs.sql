WITH costs AS {{costs}},
given AS (
    SELECT model_text, options_code, count(*) AS sale_count, sum(sales_price) AS revenue
    FROM {{sales}}
    WHERE sales_price <= 0
    GROUP BY ALL
)
SELECT given.*, coalesce(p.mean_cost, c.mean_cost) AS unit_cost,
       unit_cost * sale_count AS hidden_cost
FROM given
LEFT JOIN {{pair_means}} p ON p.model = model_text AND p.option_code = options_code
LEFT JOIN {{code_means}} c ON c.option_code = options_code

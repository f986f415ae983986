WITH costs AS {{costs}}
SELECT s.*,
       if(sales_price <= 0, 0, coalesce(p.mean_cost, c.mean_cost, round(sales_price * 0.45, 9)))
           AS production_costs,
       sales_price - production_costs AS profit,
       CASE WHEN sales_price <= 0 THEN 'not_positive'
            WHEN p.mean_cost IS NOT NULL THEN 'matched'
            WHEN c.mean_cost IS NOT NULL THEN 'code_average'
            ELSE 'price_share' END AS rule,
       profit * coalesce(option_quantities, 1) AS extended_profit
FROM {{sales}} s
LEFT JOIN {{pair_means}} p ON p.model = model_text AND p.option_code = options_code
LEFT JOIN {{code_means}} c ON c.option_code = options_code

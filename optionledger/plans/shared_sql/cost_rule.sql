-- The relation `sales` costed from the relation `costs`, one row per match.
SELECT * EXCLUDE (material_cost, mean_cost),
       CASE rule WHEN 'not_positive' THEN 0
                 WHEN 'matched' THEN material_cost
                 WHEN 'code_average' THEN mean_cost
                 WHEN 'price_share' THEN round(sales_price * 0.45, 9)
       END::DECIMAL(38, 9) AS production_costs,
       sales_price - production_costs AS profit
FROM (
    SELECT s.*, c.material_cost, a.mean_cost,
           CASE WHEN s.sales_price <= 0 THEN 'not_positive'
                WHEN c.model IS NOT NULL THEN 'matched'
                WHEN a.option_code IS NOT NULL THEN 'code_average'
                WHEN s.options_code <> ALL (SELECT option_code FROM costs) THEN 'price_share'
                ELSE 'no_rule' END AS rule
    FROM sales s
    LEFT JOIN costs c ON c.model = s.model_text AND c.option_code = s.options_code
    LEFT JOIN {{code_means}} a ON a.option_code = s.options_code
)

WITH periods AS {{cost_history_intervals}},
basket AS (
    SELECT model_text, options_code, production_costs, count(*) AS n
    FROM {{profit_one_row_per_sale}}
    WHERE rule = 'matched'
    GROUP BY ALL
),
daily AS (
    SELECT model AS model_text, option_code AS options_code, valid_from::DATE AS index_on,
           arg_max(material_cost, valid_from) AS revised_cost
    FROM periods
    GROUP BY ALL
)
SELECT model_text, index_on, sum(n)::BIGINT AS sale_count,
       coalesce(sum(n) FILTER (revised_cost IS NOT NULL), 0)::BIGINT AS revised_sales,
       sum(production_costs * n) AS base_cost,
       sum(coalesce(revised_cost, production_costs) * n) AS basket_cost,
       100 * (basket_cost::DOUBLE / nullif(base_cost, 0)) AS cost_index
FROM (FROM basket, (SELECT DISTINCT index_on FROM daily))
ASOF LEFT JOIN daily USING (model_text, options_code, index_on)
GROUP BY model_text, index_on

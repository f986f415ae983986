WITH costs AS {{costs}},
latest AS (
    WITH texts AS (FROM price_list)
    FROM {{typed_list_prices}}
    WHERE list_price > 0
    QUALIFY row_number() OVER (PARTITION BY model, option_code
                               ORDER BY period DESC NULLS LAST, list_price DESC) = 1
),
priced AS (
    SELECT s.*, period, list_price, coalesce(p.mean_cost, c.mean_cost) AS unit_cost
    FROM {{sales}} s
    LEFT JOIN latest l ON l.model = model_text AND l.option_code = options_code
    LEFT JOIN {{pair_means}} p ON p.model = model_text AND p.option_code = options_code
    LEFT JOIN {{code_means}} c ON c.option_code = options_code
    WHERE sales_price > 0
)
SELECT model_text, options_code, period, list_price, unit_cost,
       list_price - unit_cost AS list_profit, count(*) AS sale_count, sum(sales_price) AS revenue,
       sum(list_price - sales_price) AS discount,
       discount::DOUBLE / sum(list_price) AS discount_rate
FROM priced
GROUP BY model_text, options_code, period, list_price, unit_cost

SELECT model_text, options_code, count(*) AS row_count,
       count(*) FILTER (profit < 0) AS loss_rows, sum(profit) FILTER (profit < 0) AS loss,
       sum(profit) AS net_profit, max(production_costs) AS break_even_price,
       bool_and(profit < 0) AS always_loses
FROM {{profit_rows}}
WHERE sales_price > 0 AND production_costs IS NOT NULL
GROUP BY ALL
HAVING bool_or(profit < 0)

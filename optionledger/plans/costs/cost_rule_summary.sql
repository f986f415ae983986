SELECT model_text, rule, count(*) AS row_count,
       count(*) - count(production_costs) AS uncosted_rows, sum(sales_price) AS revenue,
       sum(production_costs) AS production_costs, sum(profit) AS profit
FROM {{profit_rows}}
GROUP BY ALL

WITH sold AS (
    SELECT *, count(*) OVER (PARTITION BY vin, model_text) AS votes
    FROM {{profit_rows}}
    WHERE vin <> ''
)
SELECT vin,
       first(s.model_text ORDER BY votes DESC, s.model_text) FILTER (s.model_text <> '')
           AS model_text,
       count(DISTINCT nullif(s.model_text, '')) AS models,
       count(*) AS row_count, count(*) - count(s.profit) AS uncosted_rows,
       sum(sales_price) AS revenue, sum(s.production_costs) AS production_costs,
       sum(s.profit) AS profit,
       sum(s.profit)::DOUBLE / nullif(sum(sales_price) FILTER (s.profit IS NOT NULL), 0) AS margin
FROM sold s
GROUP BY vin

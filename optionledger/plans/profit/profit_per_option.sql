WITH sold AS (
    SELECT *, count(*) OVER (PARTITION BY options_code, option_desc) AS votes FROM {{profit_rows}}
)
SELECT options_code,
       first(s.option_desc ORDER BY votes DESC, s.option_desc) FILTER (s.option_desc <> '')
           AS option_desc,
       count(*) AS row_count, count(*) - count(s.profit) AS uncosted_rows,
       count(DISTINCT nullif(vin, '')) AS vehicles,
       sum(sales_price) AS revenue, sum(s.production_costs) AS production_costs,
       sum(s.profit) AS profit,
       sum(s.profit)::DOUBLE / nullif(sum(sales_price) FILTER (s.profit IS NOT NULL), 0) AS margin
FROM sold s
GROUP BY options_code

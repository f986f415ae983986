WITH placed AS (
    SELECT p.*, coalesce(COLUMNS(['brand', 'platform']), '(unmapped)')
    FROM {{profit_rows}} p LEFT JOIN {{vehicle_lines}} ON nameplate_code = model_text
)
SELECT CASE grouping(brand, platform, model_text)
           WHEN 0 THEN 'model' WHEN 1 THEN 'platform' WHEN 3 THEN 'brand' ELSE 'total'
       END AS level,
       brand, platform, model_text, count(*) AS row_count,
       count(DISTINCT nullif(vin, '')) AS vehicles, sum(sales_price) AS revenue,
       sum(production_costs) AS production_costs, sum(profit) AS profit
FROM placed
GROUP BY ROLLUP (brand, platform, model_text)
HAVING count(*) > 0

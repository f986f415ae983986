WITH sales AS (FROM {{sales}} WHERE vin <> '' AND model_text <> ''),
models AS (SELECT model_text, count(DISTINCT vin) AS model_vehicles FROM sales GROUP BY ALL)
SELECT model_text, options_code, count(DISTINCT vin) AS vehicles,
       count(DISTINCT vin) FILTER (sales_price > 0) AS paid_vehicles,
       model_vehicles, vehicles / model_vehicles AS take_rate
FROM sales JOIN models USING (model_text)
WHERE options_code <> ''
GROUP BY model_text, options_code, model_vehicles

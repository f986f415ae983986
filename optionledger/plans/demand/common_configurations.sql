WITH fleet AS (
    SELECT model_text, vin, sum(sales_price) AS prices,
           string_agg(DISTINCT options_code, '+' ORDER BY options_code) AS configuration,
           count(*) OVER (PARTITION BY model_text) AS model_vehicles
    FROM {{sales}}
    WHERE vin <> '' AND model_text <> '' AND options_code <> ''
    GROUP BY model_text, vin
)
SELECT model_text, configuration, count(*) AS vehicles,
       count(*) / max(model_vehicles) AS share, sum(prices) AS revenue
FROM fleet
GROUP BY ALL
HAVING count(*) > 1

WITH known AS (SELECT DISTINCT * FROM {{costs}}),
tried AS (
    SELECT model_text, sales_price::DOUBLE * 0.45 AS price_share,
           (SELECT avg(material_cost) FROM known
            WHERE option_code = options_code AND model = model_text) AS actual,
           (SELECT avg(material_cost) FROM known
            WHERE option_code = options_code AND model IS DISTINCT FROM model_text) AS code_average
    FROM {{sales}}
    WHERE sales_price > 0
)
SELECT model_text, rule, count(*) AS cases, avg(actual) AS mean_actual,
       avg(estimate) AS mean_estimate, avg(abs(estimate - actual)) AS mean_absolute_error
FROM (FROM tried WHERE actual IS NOT NULL AND code_average IS NOT NULL)
     UNPIVOT (estimate FOR rule IN (code_average, price_share))
GROUP BY ALL

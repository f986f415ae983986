WITH vehicles AS (
    SELECT vin, min(nullif(model_text, '')) AS model_text,
           count(*) AS sale_count, sum(sales_price) AS revenue
    FROM {{sales}}
    WHERE vin <> ''
    GROUP BY vin
),
drawn AS (
    SELECT *, count(*) OVER (PARTITION BY model_text) AS n,
           least(n, greatest((n + 99) // 100, 5)) AS k,
           row_number() OVER (PARTITION BY model_text ORDER BY sha256(vin)) AS place
    FROM vehicles
)
SELECT vin, model_text, n AS model_vehicles, n / k AS weight, sale_count, revenue
FROM drawn
WHERE place <= k

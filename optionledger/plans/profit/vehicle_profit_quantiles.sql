WITH per_vehicle AS (
    SELECT model_text, vin, sum(profit) AS total
    FROM {{profit_rows}}
    WHERE profit IS NOT NULL AND vin <> ''
    GROUP BY ALL
)
SELECT model_text, n AS vehicles, p[1] AS min_profit,
       p[(n * 10 + 99) // 100] AS p10, p[(n * 50 + 99) // 100] AS p50,
       p[(n * 90 + 99) // 100] AS p90, p[(n * 99 + 99) // 100] AS p99, p[n] AS max_profit
FROM (SELECT model_text, count(*) AS n, list_sort(list(total)) AS p FROM per_vehicle GROUP BY ALL)

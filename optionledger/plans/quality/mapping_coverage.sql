WITH sold AS (
    SELECT model_text AS model, count(*) AS n, count(DISTINCT nullif(vin, '')) AS vins,
           sum(sales_price) AS prices
    FROM {{sales}}
    GROUP BY ALL
),
listed AS (
    SELECT nameplate_code AS model, count(*) AS master_rows
    FROM (SELECT DISTINCT * FROM {{nameplates}})
    GROUP BY ALL
)
SELECT model,
       CASE WHEN master_rows IS NULL THEN 'unmapped' WHEN n IS NULL THEN 'unsold'
            WHEN master_rows > 1 THEN 'ambiguous' ELSE 'mapped' END AS status,
       coalesce(master_rows, 0) AS variants, coalesce(n, 0) AS sale_count,
       coalesce(vins, 0) AS vehicles, coalesce(prices, 0) AS revenue
FROM sold FULL JOIN listed USING (model)

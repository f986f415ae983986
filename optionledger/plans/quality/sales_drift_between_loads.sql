WITH loads AS (
    SELECT 1 AS old, 0 AS new, * FROM {{base_data_structured}}
    UNION ALL
    SELECT 0, 1, * FROM {{sales}}
),
grouped AS (
    SELECT *, sum(old) OVER whole AS n0, sum(new) OVER whole AS n1
    FROM (SELECT 'model' AS level, * FROM loads
          UNION ALL
          SELECT 'total', * REPLACE (NULL AS model_text) FROM loads)
    WINDOW whole AS (PARTITION BY level, model_text)
),
gaps AS (
    SELECT level, model_text, n0, n1,
           abs(sum(old) OVER cheaper * n1 - sum(new) OVER cheaper * n0) AS price_gap,
           CASE WHEN row_number() OVER same_code = 1
                THEN abs(sum(old) OVER same_code * n1 - sum(new) OVER same_code * n0)
           END AS code_gap
    FROM grouped
    WINDOW cheaper AS (PARTITION BY level, model_text ORDER BY sales_price),
           same_code AS (PARTITION BY level, model_text, options_code)
)
SELECT level, model_text, n0::BIGINT AS sales_before, n1::BIGINT AS sales_after,
       max(price_gap) / nullif(n0 * n1, 0) AS price_distance,
       sum(code_gap) / nullif(2 * n0 * n1, 0) AS mix_distance
FROM gaps
GROUP BY level, model_text, n0, n1

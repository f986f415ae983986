WITH pairs AS (
    SELECT model_text, options_code, sum(profit) AS profit
    FROM {{profit_rows}}
    WHERE model_text IS NOT NULL AND options_code IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER best AS position, sum(profit) OVER best AS cumulative_profit,
           sum(profit) OVER () AS total
    FROM pairs
    WHERE profit > 0
    WINDOW best AS (ORDER BY profit DESC, model_text, options_code)
)
SELECT * EXCLUDE (total), cumulative_profit::DOUBLE / total AS cumulative_share,
       CASE WHEN cumulative_profit - profit < total * 0.80 THEN 'A'
            WHEN cumulative_profit - profit < total * 0.95 THEN 'B' ELSE 'C' END AS band
FROM ranked

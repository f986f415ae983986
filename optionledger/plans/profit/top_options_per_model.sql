SELECT model_text,
       (row_number() OVER (PARTITION BY model_text ORDER BY profit DESC, options_code))::INTEGER
           AS position,
       options_code, row_count, revenue, profit
FROM (
    SELECT model_text, options_code, count(*) AS row_count,
           sum(sales_price) AS revenue, sum(profit) AS profit
    FROM {{profit_rows}}
    WHERE COLUMNS(['model_text', 'options_code', 'profit']) IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10

SELECT model_text, share_percent, count(*) FILTER (rule = 'price_share') AS affected_rows,
       sum(trial) AS profit, sum(trial - booked) AS profit_change
FROM (
    SELECT model_text, share_percent, rule, profit AS booked,
           if(rule = 'price_share',
              sales_price - round(sales_price * share_percent * 0.01, 9), profit) AS trial
    FROM (SELECT *, unnest([30, 35, 40, 45, 50, 55, 60]) AS share_percent FROM {{profit_rows}})
)
GROUP BY ALL

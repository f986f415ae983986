WITH documents AS (FROM base_data_feed), texts AS {{sale_texts}}
SELECT *,
       CASE WHEN option_quantities SIMILAR TO ' *[+-]?\d+ *'
            THEN TRY_CAST(option_quantities AS BIGINT) END AS quantity,
       CASE WHEN sales_price SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
            THEN TRY_CAST(sales_price AS DECIMAL(38, 9)) END AS price
FROM {{cleaned_sales}}

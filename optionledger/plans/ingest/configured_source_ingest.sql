WITH texts AS (
    SELECT record['Model'] AS model, record['Option_Code'] AS option_code,
           record['Period'] AS period, record['List_Price'] AS list_price
    FROM {{landed_records}}
    WHERE file_name = 'list_prices.csv'
)
FROM {{typed_list_prices}}

WITH documents AS (FROM base_data_raw), texts AS {{sale_texts}} FROM {{typed_sales}}

WITH texts AS (FROM base_data) FROM {{typed_sales}}

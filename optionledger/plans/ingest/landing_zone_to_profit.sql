WITH landed AS (SELECT file_name, to_json(record)::VARCHAR AS content FROM {{landed_records}}),
sales AS (
    WITH documents AS (FROM landed WHERE file_name = 'base_data.csv'), texts AS {{sale_texts}}
    FROM {{typed_sales}}
),
costs AS (
    WITH documents AS (FROM landed WHERE file_name = 'options_data.csv'), texts AS {{cost_texts}}
    FROM {{typed_costs}}
)
SELECT * EXCLUDE (rule) FROM {{cost_rule}}

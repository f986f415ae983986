WITH documents AS (FROM options_data_feed), texts AS {{cost_texts}}
SELECT *,
       CASE WHEN material_cost SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
            THEN TRY_CAST(material_cost AS DECIMAL(38, 9)) END AS amount
FROM {{cleaned_costs}}

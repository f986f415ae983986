WITH documents AS (FROM options_data_raw), texts AS {{cost_texts}} FROM {{typed_costs}}

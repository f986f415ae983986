WITH texts AS (FROM options_data) FROM {{typed_costs}}

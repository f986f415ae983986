WITH texts AS (FROM vehicle_line_mapping) FROM {{typed_nameplates}}

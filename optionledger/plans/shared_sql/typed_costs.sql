-- The cost rows of the relation `texts`.
SELECT model, option_code, option_desc, material_cost::DECIMAL(38, 9) AS material_cost
FROM {{cleaned_costs}}

WITH amounts AS (SELECT model, option_code, material_cost FROM (SELECT DISTINCT * FROM costs))
FROM {{mean_costs}}

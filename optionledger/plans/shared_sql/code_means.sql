WITH amounts AS (SELECT option_code, material_cost FROM (SELECT DISTINCT * FROM costs))
FROM {{mean_costs}}

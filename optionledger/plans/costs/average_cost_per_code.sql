WITH costs AS {{costs}}
SELECT option_code, count(*) AS cost_rows,
       count(DISTINCT (model, option_desc, material_cost)) AS distinct_rows,
       count(DISTINCT model) AS models, mean_cost AS average_cost,
       min(material_cost) AS min_cost, max(material_cost) AS max_cost
FROM costs JOIN {{code_means}} USING (option_code)
GROUP BY ALL

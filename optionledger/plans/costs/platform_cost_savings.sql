WITH costs AS (FROM {{costs}} WHERE material_cost > 0),
compared AS (
    SELECT platform, model, option_code, mean_cost AS unit_cost,
           first(model) OVER cheapest_first AS cheapest_model,
           first(mean_cost) OVER cheapest_first AS lowest_cost
    FROM {{pair_means}} JOIN {{vehicle_lines}} ON nameplate_code = model
    WHERE platform <> ''
    WINDOW cheapest_first AS (PARTITION BY platform, option_code ORDER BY mean_cost, model)
)
SELECT platform, model_text, options_code, unit_cost, cheapest_model, lowest_cost,
       count(*) AS sale_count, sum(unit_cost - lowest_cost) AS saving
FROM {{sales}} JOIN compared ON model = model_text AND option_code = options_code
WHERE unit_cost > lowest_cost
GROUP BY ALL

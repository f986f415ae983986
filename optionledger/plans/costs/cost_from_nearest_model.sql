WITH amounts AS (
    FROM (SELECT DISTINCT model, option_code, material_cost FROM {{costs}})
    WHERE COLUMNS(*) IS NOT NULL
),
listed AS {{mean_costs}},
ranges AS (SELECT model, list(option_code) AS codes FROM listed GROUP BY model),
likeness AS (
    SELECT a.model AS model_text, b.model AS donor_model,
           len(list_intersect(a.codes, b.codes)) / list_unique(a.codes || b.codes) AS similarity
    FROM ranges a JOIN ranges b ON a.model <> b.model
),
gaps AS (
    SELECT DISTINCT model_text, options_code
    FROM {{sales}} ANTI JOIN listed ON model = model_text AND option_code = options_code
    WHERE sales_price > 0
)
SELECT model_text, options_code, donor_model, similarity, mean_cost AS estimated_cost
FROM gaps
JOIN likeness USING (model_text)
JOIN listed ON model = donor_model AND option_code = options_code
QUALIFY row_number() OVER (PARTITION BY model_text, options_code
                           ORDER BY similarity DESC, donor_model) = 1

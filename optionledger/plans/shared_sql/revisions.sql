SELECT row_id, extracted_at, landed_at, model, option_code, option_desc, amount AS material_cost
FROM {{checked_cost_feed}}
WHERE COLUMNS(['extracted_at', 'model', 'option_code', 'amount']) IS NOT NULL

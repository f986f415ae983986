FROM {{revisions}}
QUALIFY row_number() OVER (PARTITION BY model, option_code, extracted_at
                           ORDER BY row_id DESC, material_cost DESC) = 1

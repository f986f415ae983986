WITH latest AS (
    SELECT model, option_code, option_desc, material_cost, extracted_at AS revised_at
    FROM {{revisions}}
    QUALIFY row_number() OVER (
        PARTITION BY model, option_code
        ORDER BY extracted_at DESC, row_id DESC, material_cost DESC, option_desc DESC NULLS LAST
    ) = 1
)
FROM latest
UNION ALL BY NAME
FROM {{costs}} ANTI JOIN latest USING (model, option_code)

WITH texts AS (
    SELECT v[1] AS nameplate_code, v[2] AS brand, v[3] AS platform, v[4] AS nameplate_display
    FROM (
        SELECT [
            CASE WHEN json_type(doc, k) NOT IN ('ARRAY', 'OBJECT')
                 THEN json_extract_string(doc, k) END
            FOR k IN known
        ] AS v
        FROM {{raw_documents}}
        WHERE source = 'vehicle_line_mapping'
    )
)
FROM {{typed_nameplates}}

-- The uncleaned cost fields of the relation `documents`.
SELECT * EXCLUDE (doc, v),
       v[1] AS model, v[2] AS option_code, v[3] AS option_desc, v[4] AS material_cost
FROM (
    SELECT *, [
        CASE WHEN json_type(doc, k) NOT IN ('ARRAY', 'OBJECT') THEN json_extract_string(doc, k) END
        FOR k IN ['Model', 'Option_Code', 'Option_Desc', 'Material_Cost']
    ] AS v
    FROM (SELECT *, TRY_CAST(content AS JSON) AS doc FROM documents)
)

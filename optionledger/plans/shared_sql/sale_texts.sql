-- The uncleaned sale fields of the relation `documents`.
SELECT * EXCLUDE (doc, v),
       v[1] AS vin, v[2] AS option_quantities, v[3] AS options_code,
       v[4] AS option_desc, v[5] AS model_text, v[6] AS sales_price
FROM (
    SELECT *, [
        CASE WHEN json_type(doc, k) NOT IN ('ARRAY', 'OBJECT') THEN json_extract_string(doc, k) END
        FOR k IN ['VIN', 'Option_Quantities', 'Options_Code',
                  'Option_Desc', 'Model_Text', 'Sales_Price']
    ] AS v
    FROM (SELECT *, TRY_CAST(content AS JSON) AS doc FROM documents)
)

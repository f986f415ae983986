-- The three raw tables together, with the keys that each source expects and requires.
SELECT *, CASE WHEN json_type(TRY_CAST(content AS JSON)) = 'OBJECT' THEN content END AS doc
FROM (
    SELECT 'base_data' AS source, content, ['VIN', 'Sales_Price'] AS required,
           required || ['Option_Quantities', 'Options_Code', 'Option_Desc', 'Model_Text'] AS known
    FROM base_data_raw
    UNION ALL
    SELECT 'options_data', content, [], ['Model', 'Option_Code', 'Option_Desc', 'Material_Cost']
    FROM options_data_raw
    UNION ALL
    SELECT 'vehicle_line_mapping', content,
           ['nameplate_code', 'brand', 'platform', 'nameplate_display'] AS required, required
    FROM vehicle_line_mapping_raw
)

WITH sources(source, known, required) AS (
    VALUES
        ('base_data',
         ['VIN', 'Option_Quantities', 'Options_Code', 'Option_Desc', 'Model_Text', 'Sales_Price'],
         ['VIN', 'Sales_Price']),
        ('options_data', ['Model', 'Option_Code', 'Option_Desc', 'Material_Cost'], []),
        ('vehicle_line_mapping',
         ['nameplate_code', 'brand', 'platform', 'nameplate_display'],
         ['nameplate_code', 'brand', 'platform', 'nameplate_display']),
        ('list_prices',
         ['Model', 'Option_Code', 'Period', 'List_Price'], ['Model', 'Option_Code', 'List_Price'])
),
layouts AS (
    SELECT source, known, required, lines[1] AS names, count(*) AS files,
           min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM {{split_files}} JOIN sources ON file_name = source || '.csv'
    WHERE len(lines) > 0
    GROUP BY ALL
)
SELECT source, names AS header, files, first_landed_at, last_landed_at,
       [k FOR k IN known IF k NOT IN names] AS missing_fields,
       [h FOR h, i IN names IF h NOT IN known AND list_position(names, h) = i] AS unknown_fields,
       NOT list_has_all(names, required) AS rejects_all
FROM layouts

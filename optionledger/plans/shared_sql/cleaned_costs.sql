-- The cost fields of the relation `texts`, cleaned. The cost is still text.
SELECT * EXCLUDE (model, option_code, option_desc),
       regexp_replace(COLUMNS(['model', 'option_code', 'option_desc']),
                      '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
FROM (
    SELECT * EXCLUDE (model, option_code, option_desc, material_cost),
           replace(option_desc, chr(10), ' ') AS option_desc,
           nullif(regexp_extract(COLUMNS(['model', 'option_code', 'material_cost']), '[^\n]+'), '')
    FROM texts
)

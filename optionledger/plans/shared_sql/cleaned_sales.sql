-- The sale fields of the relation `texts`, cleaned. Numbers are still text.
SELECT * EXCLUDE (vin, option_quantities, options_code, option_desc, model_text, sales_price),
       regexp_replace(
           nullif(regexp_extract(COLUMNS(['vin', 'options_code', 'option_desc', 'model_text']),
                                 '[^\n]+'), ''),
           '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
       nullif(regexp_extract(COLUMNS(['option_quantities', 'sales_price']), '[^\n]+'), '')
FROM texts

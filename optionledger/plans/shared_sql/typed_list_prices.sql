-- The complete list prices of the relation `texts`.
SELECT regexp_replace(COLUMNS(* EXCLUDE (list_price)),
                      '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
       list_price::DECIMAL(38, 9) AS list_price
FROM (SELECT nullif(regexp_extract(COLUMNS(*), '[^\n]+'), '') FROM texts)
WHERE COLUMNS(* EXCLUDE (period)) IS NOT NULL

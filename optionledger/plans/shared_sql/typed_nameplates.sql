-- The complete nameplates of the relation `texts`.
SELECT *
FROM (
    SELECT regexp_replace(nullif(regexp_extract(COLUMNS(*), '[^\n]+'), ''),
                          '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
    FROM texts
)
WHERE COLUMNS(*) IS NOT NULL

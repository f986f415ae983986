-- Each landed CSV file as a list of records, header first, each a list of values.
SELECT * EXCLUDE (text, unquoted), [
    [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(
            delimiter || r, '[' || delimiter || ']((?:"[^"]*"|[^"' || delimiter || '])*)', 1)
    ]
    FOR r IN regexp_extract_all(text, '(?:"[^"]*"|[^"\n])+')
] AS lines
FROM (
    SELECT *,
           regexp_replace(regexp_replace(body, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g') AS text,
           regexp_replace(split_part(text, chr(10), 1), '"[^"]*"', '', 'g') AS unquoted,
           CASE WHEN text <> ''
                THEN (regexp_extract(unquoted, '[,\t;|]') || regexp_extract(unquoted, ':')
                      || regexp_extract(unquoted, ' ') || ',')[1]
           END AS delimiter
    FROM landing_files
    WHERE ends_with(file_name, '.csv')
)

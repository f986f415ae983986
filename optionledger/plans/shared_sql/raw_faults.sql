-- Each raw row with the list of its faults, as pairs of field and cause.
SELECT source, content,
       CASE WHEN source = 'options_data'
                THEN if(contains(json_extract_string(doc, 'Option_Desc'), chr(10)),
                        [['Option_Desc', 'newline']], [])
            WHEN doc IS NULL THEN [['*', 'invalid_json']]
            ELSE [
                [k, CASE coalesce(json_type(doc, k), 'ABSENT')
                        WHEN 'ABSENT' THEN 'missing_key' WHEN 'NULL' THEN 'null_value'
                        WHEN 'VARCHAR' THEN 'empty' ELSE 'not_scalar' END]
                FOR k IN required
                IF json_type(doc, k) IN ('ARRAY', 'OBJECT')
                   OR coalesce(json_extract_string(doc, k), '') SIMILAR TO '\n*'
            ] END AS faults
FROM {{raw_documents}}

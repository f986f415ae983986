SELECT file_id, json_extract_string(doc, 'content') AS content
FROM (SELECT file_id, TRY_CAST(line AS JSON) AS doc FROM staged_lines
      WHERE line NOT SIMILAR TO '[ \t]*')
QUALIFY bool_and(json_type(doc, 'content') IS NOT DISTINCT FROM 'VARCHAR')
        OVER (PARTITION BY file_id)

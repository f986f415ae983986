-- Each landed record as a map from header names to values; the last of a repeated name wins.
SELECT file_name, map_from_entries([
    (h, fields[len(header) + 1 - list_position(list_reverse(header), h)])
    FOR h IN list_distinct(header)
]) AS record
FROM (SELECT file_name, lines[1] AS header, unnest(lines[2:]) AS fields FROM {{split_files}})

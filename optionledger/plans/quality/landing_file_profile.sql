SELECT file_id, file_name, starts_with(body, chr(65279)) AS has_bom, delimiter, header,
       len(data) AS records,
       len([r FOR r IN data IF len(r) < len(header)]) AS short_records,
       len([r FOR r IN data IF len(r) > len(header)]) AS long_records,
       len([r FOR r IN data IF len([f FOR f IN r IF contains(f, chr(10))]) > 0])
           AS multiline_records
FROM (SELECT *, coalesce(lines[1], []) AS header, coalesce(lines[2:], []) AS data
      FROM {{split_files}})

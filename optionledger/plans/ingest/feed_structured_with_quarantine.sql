SELECT row_id, extracted_at, landed_at, route,
       CASE WHEN route = 'valid'
            THEN COLUMNS(* EXCLUDE (row_id, extracted_at, landed_at, content, route)) END
FROM {{routed_feed}}

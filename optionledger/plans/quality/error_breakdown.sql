SELECT source, fault[1] AS field, fault[2] AS cause,
       count(*) AS row_count, count(*) FILTER (len(faults) = 1) AS sole_fault_rows
FROM (SELECT source, faults, unnest(faults) AS fault FROM {{raw_faults}})
GROUP BY ALL

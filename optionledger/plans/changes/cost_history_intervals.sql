WITH marked AS (
    SELECT *, material_cost IS DISTINCT FROM lag(material_cost) OVER timeline AS changed
    FROM {{counted_revisions}}
    WINDOW timeline AS (PARTITION BY model, option_code ORDER BY extracted_at)
),
dated AS (
    SELECT *, max(extracted_at) FILTER (changed) OVER timeline AS valid_from
    FROM marked
    WINDOW timeline AS (PARTITION BY model, option_code ORDER BY extracted_at)
)
SELECT model, option_code, valid_from,
       lead(valid_from) OVER (PARTITION BY model, option_code ORDER BY valid_from) AS valid_to,
       material_cost, count(*) AS revisions
FROM dated
GROUP BY model, option_code, valid_from, material_cost

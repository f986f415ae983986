SELECT model, option_code, material_cost, extracted_at AS revised_at,
       lag(material_cost) OVER timeline AS previous_cost,
       lag(extracted_at) OVER timeline AS previous_at
FROM {{counted_revisions}}
WINDOW timeline AS (PARTITION BY model, option_code ORDER BY extracted_at)
QUALIFY lead(extracted_at) OVER timeline IS NULL

WITH sets AS (
    SELECT is_new, model, option_code, list_sort(list_distinct(list(material_cost))) AS amounts
    FROM (SELECT false AS is_new, * FROM {{options_data_structured}}
          UNION ALL
          SELECT true, * FROM {{costs}})
    WHERE model IS NOT NULL AND option_code IS NOT NULL
    GROUP BY ALL
)
SELECT model, option_code,
       CASE WHEN o.amounts IS NULL THEN 'added' WHEN n.amounts IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.amounts[-1] AS old_cost, n.amounts[-1] AS new_cost, new_cost - old_cost AS difference
FROM (FROM sets WHERE NOT is_new) o FULL JOIN (FROM sets WHERE is_new) n USING (model, option_code)
WHERE o.amounts IS DISTINCT FROM n.amounts

WITH rebuilt AS (
    WITH sales AS {{sales}}, costs AS (SELECT * EXCLUDE (revised_at) FROM {{cost_revision_upsert}})
    FROM {{cost_rule}}
),
compared AS (
    SELECT model_text, options_code,
           count(*) FILTER (NOT revised) AS rows_before, count(*) FILTER (revised) AS rows_after,
           sum(profit) FILTER (NOT revised) AS profit_before,
           sum(profit) FILTER (revised) AS profit_after
    FROM (SELECT false AS revised, * FROM {{profit_rows}} UNION ALL SELECT true, * FROM rebuilt)
    GROUP BY ALL
)
SELECT *, coalesce(profit_after, 0) - coalesce(profit_before, 0) AS profit_change
FROM compared
WHERE rows_before <> rows_after OR profit_before IS DISTINCT FROM profit_after

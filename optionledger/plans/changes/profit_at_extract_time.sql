WITH fed AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM {{feed_sales}}),
dated AS (
    SELECT s.* EXCLUDE (content), r.extracted_at AS revised_at, r.material_cost
    FROM fed s
    LEFT JOIN {{counted_revisions}} r
        ON model = model_text AND option_code = options_code AND r.extracted_at <= s.extracted_at
    QUALIFY row_number() OVER (PARTITION BY s.row_id, s.extracted_at, s.content
                               ORDER BY r.extracted_at DESC) = 1
),
sales AS (SELECT * EXCLUDE (revised_at, material_cost) FROM dated WHERE revised_at IS NULL),
costs AS {{costs}}
SELECT * EXCLUDE (rule) FROM {{cost_rule}}
UNION ALL BY NAME
SELECT * EXCLUDE (material_cost), if(sales_price > 0, material_cost, 0) AS production_costs,
       sales_price - production_costs AS profit
FROM dated
WHERE revised_at IS NOT NULL

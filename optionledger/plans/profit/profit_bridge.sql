WITH pairs AS (
    SELECT model_text, count(profit) = count(*) AS costed,
           count(*) FILTER (NOT is_new) AS n0, count(*) FILTER (is_new) AS n1,
           sum(sales_price) FILTER (NOT is_new) AS r0, sum(sales_price) FILTER (is_new) AS r1,
           sum(profit) FILTER (NOT is_new) AS p0, sum(profit) FILTER (is_new) AS p1
    FROM (SELECT false AS is_new, * FROM {{raw_layer_to_profit}}
          UNION ALL
          SELECT true, * FROM {{production_cost_and_profit}})
    GROUP BY model_text, options_code
),
-- The old revenue and profit at the new number of rows, rounded in whole billionths.
scaled AS (
    SELECT *, [
        (sign(x) * (((abs(x) * 2000000000)::HUGEINT * nullif(n1, 0) + n0) // (2 * nullif(n0, 0)))
            * 0.000000001)::DECIMAL(38, 9)
        FOR x IN [r0, p0]
    ] AS s
    FROM pairs
)
SELECT model_text,
       coalesce(sum(p0), 0) AS profit_before,
       coalesce(sum(s[2] - p0) FILTER (costed), 0) AS volume_effect,
       coalesce(sum(r1 - s[1]) FILTER (costed), 0) AS price_effect,
       coalesce(sum((s[1] - s[2]) - (r1 - p1)) FILTER (costed), 0) AS cost_effect,
       coalesce(sum(coalesce(p1, 0) - coalesce(p0, 0))
                FILTER (n0 > 0 AND n1 > 0 AND NOT costed), 0) AS coverage_effect,
       coalesce(sum(p1) FILTER (n0 = 0), 0) AS added_options,
       coalesce(-sum(p0) FILTER (n1 = 0), 0) AS dropped_options,
       coalesce(sum(p1), 0) AS profit_after
FROM scaled
GROUP BY model_text

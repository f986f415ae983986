-- The mean `material_cost` of the relation `amounts` by its other columns. `avg` gives a double,
-- so the mean is taken in whole billionths, with halves going away from zero.
SELECT * EXCLUDE (total, n),
       (sign(total) * (((abs(total) * 2000000000)::HUGEINT + n) // (2 * n))
           * 0.000000001)::DECIMAL(38, 9) AS mean_cost
FROM (
    SELECT * EXCLUDE (material_cost), sum(material_cost) AS total,
           nullif(count(material_cost), 0) AS n
    FROM amounts
    GROUP BY ALL
)

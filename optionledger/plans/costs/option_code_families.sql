WITH RECURSIVE listed AS (SELECT DISTINCT * FROM {{costs}} WHERE option_code <> ''),
links AS (
    SELECT DISTINCT a.option_code AS code, b.option_code AS other
    FROM listed a JOIN listed b USING (option_desc)
    WHERE option_desc <> ''
),
reach(option_code, reached) AS (
    SELECT option_code, option_code FROM listed
    UNION
    SELECT option_code, other FROM reach JOIN links ON code = reached
),
families AS (
    SELECT option_code, min(reached) AS family, count(*) AS family_codes FROM reach GROUP BY ALL
),
amounts AS (SELECT family, material_cost FROM listed JOIN families USING (option_code))
SELECT option_code, family, family_codes, mean_cost AS family_cost
FROM families JOIN {{mean_costs}} USING (family)

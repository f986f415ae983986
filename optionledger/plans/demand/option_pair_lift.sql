WITH fitted AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS takers
    FROM (SELECT DISTINCT vin, options_code AS code FROM {{sales}} WHERE vin <> '' AND code <> '')
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS vehicles,
       a.takers AS vehicles_a, b.takers AS vehicles_b,
       vehicles * (SELECT count(DISTINCT vin) FROM fitted) / (a.takers * b.takers) AS lift
FROM fitted a JOIN fitted b ON a.vin = b.vin AND a.code < b.code
GROUP BY a.code, b.code, a.takers, b.takers
HAVING count(*) >= 5

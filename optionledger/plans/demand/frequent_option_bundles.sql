WITH RECURSIVE fitted AS MATERIALIZED (
    SELECT DISTINCT vin, options_code AS code FROM {{sales}} WHERE vin <> '' AND code <> ''
),
fleet AS MATERIALIZED (SELECT count(DISTINCT vin) AS n FROM fitted),
carried(vin, codes) AS (
    SELECT vin, [code] FROM fitted
    UNION ALL
    SELECT vin, list_append(codes, code)
    FROM carried JOIN fitted USING (vin)
    WHERE code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, code) >= (SELECT greatest(30, n / 1000) FROM fleet)
)
SELECT array_to_string(codes, '+') AS bundle, len(codes)::INTEGER AS bundle_size,
       count(*) AS vehicles, count(*) / (SELECT n FROM fleet) AS support
FROM carried
WHERE len(codes) > 1
GROUP BY codes

WITH sales AS {{sales}}, costs AS {{costs}},
broken AS (
    SELECT *, coalesce(nullif(model_text, ''), (
        SELECT if(count(DISTINCT o.model_text) = 1, min(o.model_text), NULL)
        FROM sales o
        WHERE o.vin = s.vin AND o.vin <> '' AND o.model_text <> ''
    )) AS repaired_model
    FROM sales s
    WHERE coalesce(model_text, '') = '' OR coalesce(options_code, '') = ''
)
SELECT *, coalesce(nullif(options_code, ''), (
    SELECT if(count(DISTINCT c.option_code) = 1, min(c.option_code), NULL)
    FROM costs c
    WHERE c.model = b.repaired_model AND c.option_desc = b.option_desc
      AND c.option_desc <> '' AND c.option_code <> ''
)) AS repaired_code
FROM broken b

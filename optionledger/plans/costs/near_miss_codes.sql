WITH listed AS (SELECT DISTINCT model, option_code FROM {{costs}} WHERE option_code <> ''),
unlisted AS (
    SELECT model_text, options_code, count(*) AS sale_count
    FROM {{sales}} ANTI JOIN listed ON option_code = options_code
    WHERE model_text <> '' AND options_code <> ''
    GROUP BY ALL
),
compared AS (
    SELECT *,
           [if(c BETWEEN 'a' AND 'z', upper(c), c) FOR c IN split(options_code, '')] AS a,
           [if(c BETWEEN 'a' AND 'z', upper(c), c) FOR c IN split(option_code, '')] AS b
    FROM unlisted JOIN listed ON model = model_text
    -- This distance counts bytes, so it can only narrow the search.
    WHERE levenshtein(lower(options_code), lower(option_code)) <= 4
)
SELECT model_text, options_code, option_code AS candidate_code,
       if(a = b, 0, 1) AS distance, sale_count
FROM compared
WHERE len([
    i FOR i IN range(len(a) + 1)
    IF a[:i] = b[:i]
       AND (a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:])
]) > 0

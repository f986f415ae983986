-- One nameplate row per code.
FROM {{nameplates}}
QUALIFY row_number() OVER (PARTITION BY nameplate_code ORDER BY brand, platform) = 1

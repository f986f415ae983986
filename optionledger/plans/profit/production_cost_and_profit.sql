SELECT * EXCLUDE (rule) FROM {{profit_rows}}

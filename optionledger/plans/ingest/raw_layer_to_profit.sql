WITH sales AS {{base_data_structured}}, costs AS {{options_data_structured}}
SELECT * EXCLUDE (rule) FROM {{cost_rule}}

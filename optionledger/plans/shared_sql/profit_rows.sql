WITH sales AS {{sales}}, costs AS {{costs}} FROM {{cost_rule}}

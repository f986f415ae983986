WITH sales AS {{vehicle_redelivery_merge}},
costs AS (SELECT * EXCLUDE (revised_at) FROM {{cost_revision_upsert}})
SELECT * EXCLUDE (rule, extracted_at), extracted_at FROM {{cost_rule}}

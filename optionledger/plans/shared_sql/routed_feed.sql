SELECT row_id, extracted_at, landed_at, content,
       CASE WHEN vin IS NULL OR f.sales_price IS NULL THEN 'missing_field'
            WHEN price IS NULL OR f.option_quantities IS NOT NULL AND quantity IS NULL
                THEN 'unreadable_number'
            ELSE 'valid' END AS route,
       vin, quantity AS option_quantities, options_code, option_desc, model_text,
       price AS sales_price
FROM {{checked_sales_feed}} f

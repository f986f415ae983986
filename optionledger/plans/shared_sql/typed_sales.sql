-- The complete sales of the relation `texts`.
SELECT vin, option_quantities::BIGINT AS option_quantities, options_code, option_desc, model_text,
       sales_price::DECIMAL(38, 9) AS sales_price
FROM {{cleaned_sales}}
WHERE vin IS NOT NULL AND sales_price IS NOT NULL

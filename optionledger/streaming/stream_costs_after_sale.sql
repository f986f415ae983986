SELECT DISTINCT s.row_id AS sale_row_id, r.row_id AS revision_row_id,
       s.extracted_at AS sold_at, r.extracted_at AS revised_at, vin, model, option_code,
       sales_price, material_cost, sales_price - material_cost AS revised_profit
FROM {{feed_sales}} s JOIN {{revisions}} r ON model = model_text AND option_code = options_code
WHERE sales_price > 0
  AND s.landed_at <= s.extracted_at + INTERVAL 168 HOUR
  AND r.landed_at <= r.extracted_at + INTERVAL 168 HOUR
  AND r.extracted_at > s.extracted_at
  AND r.extracted_at <= s.extracted_at + INTERVAL 168 HOUR

-- uses: staged_fields
SELECT f[1]::BIGINT AS order_detail_id, f[2]::BIGINT AS order_id, f[3]::BIGINT AS menu_item_id,
       f[4] AS discount_id, f[5]::BIGINT AS line_number, f[6]::BIGINT AS quantity,
       f[7]::DECIMAL(38, 4) AS unit_price, f[8]::DECIMAL(38, 4) AS price,
       f[9] AS order_item_discount_amount, file_path
FROM staged_fields WHERE table_name = 'order_detail' AND reason IS NULL

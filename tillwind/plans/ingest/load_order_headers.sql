-- uses: staged_fields
SELECT f[1]::BIGINT AS order_id, f[2]::BIGINT AS truck_id, f[3]::DOUBLE AS location_id,
       f[4]::BIGINT AS customer_id, f[5] AS discount_id, f[6]::BIGINT AS shift_id,
       f[7] AS shift_start_time, f[8] AS shift_end_time, f[9] AS order_channel,
       f[10][:26]::TIMESTAMP AS order_ts, f[11] AS served_ts, f[12] AS order_currency,
       f[13]::DECIMAL(38, 4) AS order_amount, f[14] AS order_tax_amount,
       f[15] AS order_discount_amount, f[16]::DECIMAL(38, 4) AS order_total, file_path
FROM staged_fields WHERE table_name = 'order_header' AND reason IS NULL

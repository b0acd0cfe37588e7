-- uses: staged_fields
SELECT f[1]::BIGINT AS customer_id, f[2] AS first_name, f[3] AS last_name, f[4] AS city,
       f[5] AS country, f[6] AS postal_code, f[7] AS preferred_language, f[8] AS gender,
       f[9] AS favourite_brand, f[10] AS marital_status, f[11] AS children_count,
       f[12]::DATE AS sign_up_date, f[13]::DATE AS birthday_date, f[14] AS e_mail,
       f[15] AS phone_number, file_path
FROM staged_fields WHERE table_name = 'customer_loyalty' AND reason IS NULL

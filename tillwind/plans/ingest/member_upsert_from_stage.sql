-- uses: staged_fields
WITH latest AS (
    SELECT f[1]::BIGINT AS customer_id, f
    FROM staged_fields
    WHERE table_name = 'customer_loyalty' AND reason IS NULL AND f[1] IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY f[1]::BIGINT ORDER BY staged_at DESC, file_path DESC, record_no DESC)
)
SELECT *, 'unchanged' AS outcome FROM customer_loyalty ANTI JOIN latest USING (customer_id)
UNION ALL
SELECT customer_id, f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12]::DATE,
       f[13]::DATE, f[14], f[15],
       if(customer_id IN (SELECT customer_id FROM customer_loyalty), 'updated', 'inserted')
FROM latest

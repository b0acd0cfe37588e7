WITH picked AS (
    SELECT DISTINCT order_id FROM order_header AS original
    WHERE order_id < 1000000000 AND NOT EXISTS (
        SELECT 1 FROM order_header WHERE order_id::HUGEINT - 1000000000 = original.order_id)
    ORDER BY order_id LIMIT 100
)
SELECT 'order_header' AS table_name, order_id + 1000000000 AS order_id,
       NULL::BIGINT AS order_detail_id, TIMESTAMP '2022-03-07' AS order_ts, order_total AS amount
FROM order_header JOIN picked USING (order_id)
UNION ALL
SELECT 'order_detail', order_id + 1000000000, order_detail_id + 1000000000, NULL, price
FROM order_detail JOIN picked USING (order_id)

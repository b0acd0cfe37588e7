-- uses: stream_new_orders
SELECT order_id, change_id, ingested_at, truck_id, order_ts, order_total
FROM stream_new_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, change_id) = 1

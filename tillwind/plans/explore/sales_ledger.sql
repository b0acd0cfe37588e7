-- uses: stream_new_orders
SELECT order_id, order_ts::DATE AS booked_on, order_total::DECIMAL(38, 2) AS amount
FROM (FROM order_header UNION ALL BY NAME FROM stream_new_orders)

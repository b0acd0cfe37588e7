SELECT order_ts, order_id, order_total FROM order_header ORDER BY order_ts DESC, order_id

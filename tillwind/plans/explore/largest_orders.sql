SELECT order_id, order_total FROM order_header ORDER BY order_total DESC, order_id LIMIT 100

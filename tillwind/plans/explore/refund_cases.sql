SELECT order_id, order_total, 'open' AS status, false AS is_overdue
FROM order_header WHERE order_total < 0

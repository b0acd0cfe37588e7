SELECT 'order' AS scope, order_id, discount_id FROM order_header WHERE discount_id IS NOT NULL
UNION ALL SELECT 'line', order_id, discount_id FROM order_detail WHERE discount_id IS NOT NULL

SELECT * FROM order_header
WHERE order_total < 0 OR (order_total >= 150 AND order_channel <> 'Counter')

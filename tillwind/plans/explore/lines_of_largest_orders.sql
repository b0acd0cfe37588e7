-- uses: largest_orders
SELECT * FROM order_detail WHERE order_id IN (SELECT order_id FROM largest_orders)

SELECT order_id, order_total, customer_id, city
FROM order_header JOIN customer_loyalty USING (customer_id)

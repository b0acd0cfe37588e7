SELECT order_id, preferred_language FROM order_header LEFT JOIN customer_loyalty USING (customer_id)

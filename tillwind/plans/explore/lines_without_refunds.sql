SELECT * FROM order_detail WHERE price >= 0 OR price IS NULL

SELECT * FROM order_header WHERE year(order_ts) = 2022 AND month(order_ts) = 2

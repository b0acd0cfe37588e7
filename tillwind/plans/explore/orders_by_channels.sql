SELECT * FROM order_header WHERE order_channel IN ('App', 'Counter')

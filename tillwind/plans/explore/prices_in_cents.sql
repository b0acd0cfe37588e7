SELECT order_detail_id, price, price::DECIMAL(37, 2) AS printed_price FROM order_detail

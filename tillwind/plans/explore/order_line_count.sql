SELECT count(*) AS lines FROM order_detail

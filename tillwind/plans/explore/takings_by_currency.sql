SELECT truck_id, order_channel, order_currency, sum(order_total) AS takings
FROM order_header GROUP BY ALL

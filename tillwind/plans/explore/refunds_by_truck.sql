SELECT truck_id, coalesce(-sum(order_total) FILTER (order_total < 0), 0) AS refunded
FROM order_header GROUP BY ALL

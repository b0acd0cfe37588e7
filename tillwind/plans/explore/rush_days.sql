SELECT truck_id, order_ts::DATE AS date, count(*) AS orders,
       avg(count(*)) OVER (PARTITION BY truck_id) AS usual_orders
FROM order_header WHERE truck_id IS NOT NULL AND order_ts IS NOT NULL
GROUP BY 1, 2 QUALIFY orders > 2 * usual_orders

-- uses: stream_new_orders
SELECT truck_id, count(*) AS orders, coalesce(sum(order_total), 0) AS sales
FROM (FROM order_header UNION ALL BY NAME FROM stream_new_orders)
WHERE truck_id IS NOT NULL GROUP BY ALL

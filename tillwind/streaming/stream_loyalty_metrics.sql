-- uses: stream_new_orders
SELECT customer_id, count(*) AS orders, sum(order_total) AS total_sales,
       max(order_ts) AS last_order_ts,
       list_sort(list_distinct(list(location_id))) AS visited_location_ids_array
FROM (FROM order_header UNION ALL BY NAME FROM stream_new_orders)
SEMI JOIN customer_loyalty USING (customer_id)
GROUP BY ALL
